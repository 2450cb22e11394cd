"""What was known of a driver before each race, and how each car's pace changed during it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratal.operators.history import with_history
from stratal.operators.segments import stretches
from stratal.plans.racing.analyses import distinct_laps, unique_results

# Rounds of a season that share a time bucket.
ROUNDS = 64
# Results that the driver's form is taken from.
FORM = 5
# What another stretch of steady pace must save in squared milliseconds, about one lap that is 3.2 seconds off.
PACE_PENALTY = 10_000_000


def prerace_features(results: DataFrame, races: DataFrame, driver_standings: DataFrame) -> DataFrame:
    """Each result with its driver's latest standings, experience and form before the race.

    Races are ordered by year, round and id, across seasons.  Nothing from the race itself counts, so two results of a driver in
    one race get equal values.  Results without a race are left out, and so are standings without one.
    """
    calendar = races.select("raceId", "circuitId", F.struct("year", "round", "raceId").alias("at"),
                            F.struct("year", F.floor(F.col("round") / ROUNDS).alias("part")).alias("bucket"))
    entries = unique_results(results, "raceId", "driverId", "position", "positionOrder").join(calendar, "raceId")
    car = ["driverId", "raceId"]
    finishes = F.sort_array(F.collect_list(F.struct("resultId", "positionOrder")))
    driven = entries.groupBy(*car, "circuitId", "at", "bucket").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("position") == F.lit("1")).alias("wins"),
        finishes.getField("positionOrder").alias("orders"))
    career = with_history(driven, ["driverId"], "at", "bucket", sums=["starts", "wins"], recent=["orders"], keep=FORM)
    visits = with_history(driven.select(*car, "circuitId", "at", "bucket", "starts"), ["driverId", "circuitId"], "at", "bucket", sums=["starts"])

    # Races that a driver entered and races with standings stand in one order; the former look back to the latter.
    delivered = (driver_standings.join(calendar, "raceId").groupBy(*car, "at", "bucket")
                 .agg(F.max(F.struct("driverStandingsId", "raceId", "points", "position")).alias("standings")))
    moments = (driven.select(*car, "at", "bucket", F.lit(None).cast(delivered.schema["standings"].dataType).alias("standings"))
               .unionByName(delivered).groupBy(*car, "at", "bucket").agg(F.max("standings").alias("standings")))
    known = with_history(moments, ["driverId"], "at", "bucket", latest=["standings"]).select(*car, "before_standings")

    form = F.col("before_orders")
    total = F.aggregate(form, F.lit(0).cast("long"), lambda s, x: s + x)
    return (entries.select("resultId", *car)
            .join(career.select(*car, "before_starts", "before_wins", "before_orders"), car, "left")
            .join(visits.select(*car, F.col("before_starts").alias("visits")), car, "left").join(known, car, "left")
            .select("resultId", "raceId", "driverId", F.col("before_standings.raceId").alias("standings_race"),
                    F.col("before_standings.points").alias("standings_points"), F.col("before_standings.position").alias("standings_position"),
                    F.coalesce("before_starts", F.lit(0)).alias("starts"), F.coalesce("before_wins", F.lit(0)).alias("wins"),
                    F.coalesce("visits", F.lit(0)).alias("circuit_starts"),
                    F.when(F.size(form) > 0, total / F.size(form)).alias("recent_order")))


def pace_changes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Each car's race in stretches of steady pace, with the pit stops that fall in each.

    Missing laps do not end a stretch.  A series holds one car's laps in one race.
    """
    car = ["raceId", "driverId"]
    paces = stretches(distinct_laps(lap_times), car, "lap", "milliseconds", PACE_PENALTY)
    # A car's few stops travel as one list, so its laps are cut only once.
    stops = pit_stops.groupBy(*car).agg(F.collect_set(F.struct("stop", "lap")).alias("stops"))
    inside = F.filter("stops", lambda s: s["lap"].between(F.col("start"), F.col("end")))
    count = F.size(F.array_distinct(F.transform(inside, lambda s: s["stop"])))
    return paces.join(stops, car, "left").select(
        *car, "stretch", F.col("start").cast("int").alias("start_lap"), F.col("end").cast("int").alias("end_lap"), F.col("size").alias("laps"),
        F.col("mean").alias("mean_ms"), F.when(F.col("stops").isNull(), 0).otherwise(count).cast("long").alias("stops"))
