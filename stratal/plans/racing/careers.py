"""Season reconciliation, careers with constructors, and publishable race documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratal.operators.clean import dedupe
from stratal.operators.ranking import order_strengths
from stratal.operators.windows import rank_by_levels
from stratal.plans.racing.analyses import unique_results


def _reconcile(entity: str, results: DataFrame, sprints: DataFrame, races: DataFrame, delivered: DataFrame) -> DataFrame:
    id_col, key = f"{entity}Id", f"{entity}StandingsId"
    season = races.select("raceId", "year", "round")

    def scored(df: DataFrame, wins: F.Column) -> DataFrame:
        return dedupe(df, ["resultId"]).select("raceId", F.col(id_col).alias("entity_id"), "points", wins.alias("won"))

    totals = (scored(results, F.coalesce(F.col("position") == F.lit("1"), F.lit(False)))
              .unionByName(scored(sprints, F.lit(False))).join(season, "raceId")
              .groupBy("year", "entity_id")
              .agg(F.sum("points").alias("computed_points"), F.count_if("won").alias("computed_wins")))
    score = ["computed_points", "computed_wins"]
    ranked = rank_by_levels(totals, ["year"], [F.col(c).desc_nulls_last() for c in score], score, "computed_rank")
    tied = totals.groupBy("year", *score).agg(F.count(F.lit(1)).alias("tied"))
    computed = ranked.alias("r").join(tied.alias("t"), [F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ["year", *score]]) \
        .select("r.*", "t.tied")
    # The last standings of a season: greatest round, then race, then row id.
    last = (delivered.join(season, "raceId").groupBy("year", F.col(id_col).alias("entity_id"))
            .agg(F.max(F.struct("round", "raceId", key, "points", "wins", "position")).alias("s"))
            .select("year", "entity_id", F.col("s.points").alias("delivered_points"),
                    F.col("s.wins").cast("bigint").alias("delivered_wins"), F.col("s.position").alias("delivered_position"),
                    F.lit(True).alias("delivered")))
    both = computed.join(last, ["year", "entity_id"], "full")
    outcome = (F.when(F.col("delivered").isNull(), "not_delivered").when(F.col("computed_rank").isNull(), "not_computed")
               .when((F.abs(F.col("computed_points") - F.col("delivered_points")) > 0.001)
                     | (F.col("computed_wins") != F.col("delivered_wins")), "differs").otherwise("match"))
    place = F.col("delivered_position")
    return both.select("year", F.lit(entity).alias("entity_type"), "entity_id", "computed_points", "delivered_points",
                       "computed_wins", "delivered_wins", "computed_rank", "delivered_position", outcome.alias("outcome"),
                       ((place >= F.col("computed_rank")) & (place < F.col("computed_rank") + F.col("tied"))).alias("position_agrees"))


def standings_reconciliation(results: DataFrame, sprint_results: DataFrame, races: DataFrame,
                             driver_standings: DataFrame, constructor_standings: DataFrame) -> DataFrame:
    """Championship tables computed from results beside those delivered, per season and driver or constructor."""
    return (_reconcile("driver", results, sprint_results, races, driver_standings)
            .unionByName(_reconcile("constructor", results, sprint_results, races, constructor_standings)))


def driver_team_spells(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every unbroken run of a driver's results for one constructor.

    A window holds one driver's career, which the number of races bounds.
    """
    career = Window.partitionBy("driverId").orderBy("year", "round", "raceId", "resultId")
    entries = (unique_results(results, "raceId", "driverId", "constructorId", "position", "points")
               .join(races.select("raceId", "year", "round"), "raceId"))
    moved = ~F.col("constructorId").eqNullSafe(F.lag("constructorId").over(career)) | (F.row_number().over(career) == 1)
    spells = entries.withColumn("moved", moved.cast("int")).withColumn("spell", F.sum("moved").over(career).cast("int"))
    order = F.struct("year", "round", "raceId", "resultId")
    return spells.groupBy("driverId", "spell").agg(
        F.first("constructorId").alias("constructorId"), F.min_by("raceId", order).alias("first_race"),
        F.max_by("raceId", order).alias("last_race"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("position") == F.lit("1")).alias("wins"), F.sum("points").alias("points"))


def race_documents(races: DataFrame, circuits: DataFrame, results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                   qualifying: DataFrame, lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """One nested document per race, with its entries in finishing order.

    Laps, stops and qualifying are first reduced to one row per race and driver, so
    the only lists gathered are a race's entries and a car's pit stops.
    """
    car = ["raceId", "driverId"]
    best = lap_times.groupBy(*car).agg(F.min("milliseconds").alias("best_lap_ms"))
    grid = qualifying.groupBy(*car).agg(F.min("position").alias("qualifying"))
    stops = (pit_stops.groupBy(*car).agg(F.sort_array(F.collect_list(F.struct("stop", "lap"))).alias("s"))
             .select(*car, F.col("s.lap").alias("pit_laps")))
    names = drivers.select("driverId", F.concat("forename", F.lit(" "), "surname").alias("driver"))
    teams = constructors.select("constructorId", F.col("name").alias("constructor"))
    entries = (unique_results(results).join(names, "driverId", "left").join(teams, "constructorId", "left")
               .join(grid, car, "left").join(best, car, "left").join(stops, car, "left")
               .withColumn("pit_laps", F.coalesce("pit_laps", F.array().cast("array<int>"))))
    fields = ["resultId", "driverId", "driver", "constructor", "grid", "position", "points", "laps", "qualifying", "best_lap_ms", "pit_laps"]
    listed = (entries.groupBy("raceId")
              .agg(F.sort_array(F.collect_list(F.struct("positionOrder", "resultId", F.struct(*fields).alias("entry")))).alias("e"))
              .select("raceId", F.col("e.entry").alias("entries")))
    place = circuits.select("circuitId", F.col("name").alias("circuit"))
    out = races.join(place, "circuitId", "left").join(listed, "raceId", "left")
    return out.select("raceId", "year", "round", "name", "date", "circuit",
                      F.coalesce("entries", F.array().cast(listed.schema["entries"].dataType)).alias("entries"))


def driver_strength(results: DataFrame) -> DataFrame:
    """(driverId, strength, races): all drivers of all eras on one scale, from whole finishing orders.

    A driver's chance of winning a race is their strength divided by that of all entered.  Of a driver's results in one race the best counts.
    """
    places = (unique_results(results, "raceId", "driverId", "positionOrder").dropna(subset=["raceId", "driverId"])
              .groupBy("raceId", "driverId").agg(F.min(F.struct("positionOrder", "resultId")).alias("place")))
    return order_strengths(places, "raceId", "driverId", "place")
