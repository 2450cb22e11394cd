"""Season, race and lap analyses over the landed racing feeds.

Functions take the landed tables (native types, as delivered) and return
lazy DataFrames.  Results are deduplicated by ``resultId`` with the
deterministic survivor rule before they are counted; lap times drop exact
repeats (rows equal in race, driver and lap are copies).  Lap analyses are
keyed by (raceId, driverId): those groups are bounded by the laps of one car
in one race, so the hot driver spreads over as many groups as races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratal.functions.text import NA_TOKEN
from stratal.functions.times import gap_to_ms, lap_time_to_ms, race_time_to_ms
from stratal.operators.clean import deciding_columns, dedupe
from stratal.operators.graph import component_sizes, connected_components, star_edges
from stratal.operators.stats import ols_score, pearson_r
from stratal.operators.windows import chunked_running_sum, dealt, rank_by_levels, tasks_for

# A status counts as reaching the finish: "Finished", or lapped "+N Lap(s)".
FINISHED_STATUS = r"^(Finished|\+[0-9]+ Laps?)$"


def unique_results(results: DataFrame, *used: str) -> DataFrame:
    """Results with one deterministic survivor per resultId.

    Naming the columns ``used`` spares those behind them the shuffle.
    """
    return dedupe(deciding_columns(results, ["resultId"], used or results.columns), ["resultId"])


def distinct_laps(lap_times: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lap times without exact repeats, hash-partitioned by car so that the
    per-car aggregates that follow reuse this one shuffle."""
    car = ("raceId", "driverId")
    return (dealt(lap_times.repartition(*car), tasks or tasks_for(lap_times), *car)
            .dropDuplicates(["raceId", "driverId", "lap"]))


def decade(year_col) -> F.Column:
    return (year_col - F.pmod(year_col, F.lit(10))).cast("int")


def is_finished(status_col) -> F.Column:
    return status_col.rlike(FINISHED_STATUS)


# --------------------------------------------------------------------------
# Season tables
# --------------------------------------------------------------------------

def _season_results(results: DataFrame, races: DataFrame) -> DataFrame:
    used = ("raceId", "driverId", "constructorId", "position", "points")
    return unique_results(results, *used).join(races.select("raceId", "year", "round"), "raceId", "inner")


def season_driver_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    totals = (_season_results(results, races).groupBy("year", "driverId")
              .agg(F.sum("points").alias("points"),
                   F.count_if(F.col("position") == F.lit("1")).alias("wins")))
    ranked = rank_by_levels(totals, ["year"], [F.col("points").desc_nulls_last(), F.col("wins").desc()],
                            ["points", "wins"])
    return ranked.select("year", "driverId", "points", "wins", "rank")


def season_constructor_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    totals = (_season_results(results, races).groupBy("year", "constructorId")
              .agg(F.sum("points").alias("points"),
                   F.count_if(F.col("position") == F.lit("1")).alias("wins")))
    ranked = rank_by_levels(totals, ["year"], [F.col("points").desc_nulls_last(), F.col("wins").desc()],
                            ["points", "wins"])
    return ranked.select("year", "constructorId", "points", "wins", "rank")


def season_winners(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    wins = (_season_results(results, races).groupBy("year", "driverId")
            .agg(F.count_if(F.col("position") == F.lit("1")).alias("wins")))
    best = wins.groupBy("year").agg(F.max("wins").alias("_best"))
    top = wins.join(best, "year").where(F.col("wins") == F.col("_best"))
    names = drivers.select("driverId", "forename", "surname").dropDuplicates(["driverId"])
    return top.join(names, "driverId", "left").select("year", "driverId", "forename", "surname", "wins")


def driver_points_progression(results: DataFrame, races: DataFrame) -> DataFrame:
    rows = _season_results(results, races).select("year", "raceId", "round", "driverId", "points")
    out = chunked_running_sum(rows, ["driverId", "year"], ["round", "raceId"], "round",
                              "points", "points_to_date")
    return out.select("year", "raceId", "round", "driverId", "points", "points_to_date")


def driver_career_summary(drivers: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    res = (unique_results(results, "raceId", "driverId", "position", "points")
           .join(races.select("raceId", "year"), "raceId", "left"))
    totals = res.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position") == F.lit("1")).alias("wins"),
        F.count_if(F.col("position").isin("1", "2", "3")).alias("podiums"),
        F.sum("points").alias("points"),
        F.min("year").alias("first_season"),
        F.max("year").alias("last_season"),
    )
    ids = drivers.select("driverId").where(F.col("driverId").isNotNull()).distinct()
    out = ids.join(totals, "driverId", "left")
    return out.select(
        "driverId",
        F.coalesce("starts", F.lit(0)).cast("bigint").alias("starts"),
        F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
        F.coalesce("podiums", F.lit(0)).cast("bigint").alias("podiums"),
        F.coalesce("points", F.lit(0.0)).cast("double").alias("points"),
        "first_season", "last_season")


def grid_to_finish_gain(results: DataFrame) -> DataFrame:
    res = unique_results(results, "driverId", "grid", "position", "positionOrder").where(F.col("grid") > 0)
    gain = F.col("grid") - F.col("positionOrder")
    return res.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("starts"),
        F.avg(gain).alias("mean_gain"),
        F.max(gain).cast("int").alias("best_gain"),
        F.count_if(F.col("position").isNotNull() & (F.col("position") != F.lit(NA_TOKEN))
                   & F.col("position").rlike(r"^[0-9]+$")).alias("finishes"),
    )


def retirement_reasons(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    res = (unique_results(results)
           .join(races.select("raceId", "year"), "raceId", "inner")
           .join(status.select("statusId", "status"), "statusId", "inner"))
    retired = res.where(~is_finished(F.col("status"))).withColumn("decade", decade(F.col("year")))
    counts = retired.groupBy("decade", "status").agg(F.count(F.lit(1)).alias("retirements"))
    per_decade = Window.partitionBy("decade")
    return counts.select("decade", "status", "retirements",
                         (F.col("retirements") / F.sum("retirements").over(per_decade)).alias("share"))


def constructor_reliability(results: DataFrame, races: DataFrame, status: DataFrame) -> DataFrame:
    res = (unique_results(results)
           .join(races.select("raceId", "year"), "raceId", "inner")
           .join(status.select("statusId", "status"), "statusId", "inner"))
    agg = res.groupBy("year", "constructorId").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_finished(F.col("status"))).alias("finishes"))
    return agg.withColumn("finish_rate", F.col("finishes") / F.col("entries"))


def circuit_usage_by_decade(races: DataFrame, circuits: DataFrame) -> DataFrame:
    counts = (races.where(F.col("year").isNotNull())
              .groupBy(decade(F.col("year")).alias("decade"), "circuitId")
              .agg(F.count(F.lit(1)).alias("races")))
    names = circuits.select("circuitId", F.col("name").alias("circuit_name"), "country") \
        .dropDuplicates(["circuitId"])
    return counts.join(names, "circuitId", "left").select(
        "decade", "circuitId", "circuit_name", "country", "races")


def qualifying_vs_race(qualifying: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    q = qualifying.where(F.col("position").isNotNull()).select(
        "raceId", "driverId", F.col("position").alias("q_pos"))
    r = unique_results(results, "raceId", "driverId", "position", "positionOrder").select(
        "raceId", "driverId", "positionOrder", F.col("position").alias("r_pos"))
    pairs = q.join(r, ["raceId", "driverId"]).join(races.select("raceId", "year"), "raceId")
    return pairs.groupBy("year").agg(
        F.count(F.lit(1)).alias("pairs"),
        pearson_r(F.col("positionOrder").cast("double"), F.col("q_pos").cast("double")).alias("r"),
        F.count_if(F.col("q_pos") == 1).alias("poles"),
        F.count_if((F.col("q_pos") == 1) & (F.col("r_pos") == F.lit("1"))).alias("pole_wins"),
    ).select("year", "pairs", "r", "poles", "pole_wins")


def sprint_weekend_summary(sprint_results: DataFrame, results: DataFrame) -> DataFrame:
    s = dedupe(sprint_results, ["resultId"]).select(
        "raceId", "driverId", F.col("positionOrder").alias("sprint_order"),
        F.col("points").alias("sprint_points"))
    r = unique_results(results, "raceId", "driverId", "positionOrder", "points").select(
        "raceId", "driverId", F.col("positionOrder").alias("race_order"),
        F.col("points").alias("race_points"))
    both = s.join(r, ["raceId", "driverId"])
    return both.select("raceId", "driverId", "sprint_order", "race_order", "sprint_points",
                       "race_points", (F.col("sprint_points") + F.col("race_points")).alias("total_points"))


def qualifying_duplicates_effect(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    q = dedupe(qualifying, ["qualifyId"])
    repeated = (q.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("qualifying_rows"))
                .where(F.col("qualifying_rows") >= 2))
    r = unique_results(results, "raceId", "driverId").select("resultId", "raceId", "driverId")
    return r.join(repeated, ["raceId", "driverId"]).select(
        "resultId", "raceId", "driverId", "qualifying_rows")


def race_time_parse(results: DataFrame) -> DataFrame:
    res = unique_results(results, "raceId", "time", "milliseconds").where(F.col("time") != F.lit(NA_TOKEN))
    winner = ~F.col("time").startswith("+")
    parsed = res.select(
        "resultId", "raceId", winner.alias("is_winner"),
        F.when(winner, race_time_to_ms(F.col("time"))).otherwise(gap_to_ms(F.col("time"))).alias("time_ms"),
        F.col("milliseconds").try_cast("bigint").alias("total_ms"))
    winners = (parsed.where(F.col("is_winner") & F.col("time_ms").isNotNull())
               .groupBy("raceId").agg(F.min("total_ms").alias("_winner_ms")))
    out = parsed.join(winners, "raceId", "left")
    consistent = F.when(
        F.col("is_winner"), F.col("total_ms") == F.col("time_ms")
    ).otherwise((F.col("total_ms") - F.col("_winner_ms")) == F.col("time_ms"))
    return out.select("resultId", "raceId", "is_winner", "time_ms", "total_ms",
                      F.coalesce(consistent, F.lit(False)).alias("consistent"))


def finish_from_grid_fit(results: DataFrame, races: DataFrame, split_year: int = 2014) -> DataFrame:
    rows = (unique_results(results, "raceId", "grid", "positionOrder").join(races.select("raceId", "year"), "raceId")
            .where(F.col("grid") > 0).select("year", "grid", "positionOrder"))
    train = rows.where(F.col("year") <= split_year)
    test = rows.where(F.col("year") > split_year)
    return ols_score(train, test, "grid", "positionOrder")


# --------------------------------------------------------------------------
# Qualifying and pit stops
# --------------------------------------------------------------------------

def qualifying_best_times(qualifying: DataFrame) -> DataFrame:
    best = F.least(*[lap_time_to_ms(F.col(c)) for c in ("q1", "q2", "q3")])
    q = qualifying.select("qualifyId", "raceId", "driverId", best.alias("best_ms"))
    pole = q.groupBy("raceId").agg(F.min("best_ms").alias("_pole"))
    return q.join(pole, "raceId", "left").select(
        "qualifyId", "raceId", "driverId", "best_ms",
        (F.col("best_ms") - F.col("_pole")).alias("gap_to_pole_ms"))


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    return pit_stops.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count_distinct("driverId").alias("cars"),
        F.avg("milliseconds").alias("mean_ms"),
        F.min("milliseconds").alias("fastest_ms"),
        F.max("milliseconds").alias("longest_ms"))


def stint_lengths(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    cars = unique_results(results, "raceId", "driverId", "laps").groupBy("raceId", "driverId").agg(F.max("laps").alias("total"))
    pits = (pit_stops.select("raceId", "driverId", "lap").where(F.col("lap").isNotNull()).distinct()
            .join(cars.select("raceId", "driverId"), ["raceId", "driverId"], "left_semi"))
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    inner = pits.select(
        "raceId", "driverId",
        F.row_number().over(w).cast("int").alias("stint"),
        F.coalesce(F.lag("lap").over(w) + 1, F.lit(1)).cast("int").alias("start_lap"),
        F.col("lap").cast("int").alias("end_lap"))
    last = pits.groupBy("raceId", "driverId").agg(F.max("lap").alias("_last"), F.count(F.lit(1)).alias("_n"))
    final = (cars.join(last, ["raceId", "driverId"], "left")
             .select("raceId", "driverId",
                     (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("stint"),
                     (F.coalesce("_last", F.lit(0)) + 1).cast("int").alias("start_lap"),
                     F.col("total").cast("int").alias("end_lap"))
             .where(F.col("end_lap") >= F.col("start_lap")))
    stints = inner.unionByName(final)
    return stints.withColumn("laps", (F.col("end_lap") - F.col("start_lap") + 1).cast("int"))


# --------------------------------------------------------------------------
# Lap times
# --------------------------------------------------------------------------

def lap_time_summary(lap_times: DataFrame) -> DataFrame:
    laps = distinct_laps(lap_times)
    return laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("fastest_ms"),
        F.avg("milliseconds").alias("mean_ms"),
        F.median("milliseconds").cast("double").alias("median_ms"),
        F.sum("milliseconds").alias("total_ms"))


def _fastest_laps(lap_times: DataFrame) -> DataFrame:
    """The fastest laps of every race, several if times are equal.

    A minimum of plain numbers is hashed before the shuffle; one of whole rows would sort all laps.
    """
    best = lap_times.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    return lap_times.join(best, ["raceId", "milliseconds"])


def fastest_lap_per_race(lap_times: DataFrame, drivers: DataFrame) -> DataFrame:
    best = _fastest_laps(lap_times).groupBy("raceId").agg(
        F.min(F.struct("milliseconds", "driverId", "lap", "time")).alias("b"))
    names = drivers.select("driverId", "forename", "surname").dropDuplicates(["driverId"])
    out = best.select("raceId", F.col("b.driverId").alias("driverId"), F.col("b.lap").alias("lap"),
                      F.col("b.milliseconds").alias("milliseconds"), F.col("b.time").alias("lap_time"))
    return out.join(names, "driverId", "left").select(
        "raceId", "driverId", "lap", "milliseconds", "lap_time", "forename", "surname")


def circuit_lap_records(lap_times: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    per_race = (_fastest_laps(lap_times).groupBy("raceId")
                .agg(F.min(F.struct("milliseconds", "driverId", "lap")).alias("b")))
    with_circuit = per_race.join(races.select("raceId", "circuitId", "year"), "raceId")
    best = with_circuit.groupBy("circuitId").agg(
        F.min(F.struct(F.col("b.milliseconds").alias("ms"), F.col("raceId"),
                       F.col("b.driverId").alias("driverId"), F.col("b.lap").alias("lap"),
                       F.col("year"))).alias("r"))
    names = circuits.select("circuitId", F.col("name").alias("circuit_name")).dropDuplicates(["circuitId"])
    return best.join(names, "circuitId", "left").select(
        "circuitId", "circuit_name", F.col("r.ms").alias("record_ms"), F.col("r.raceId").alias("raceId"),
        F.col("r.driverId").alias("driverId"), F.col("r.lap").alias("lap"), F.col("r.year").alias("year"))


def overtakes_per_race(lap_times: DataFrame) -> DataFrame:
    laps = distinct_laps(lap_times)
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev_lap, prev_pos = F.lag("lap").over(w), F.lag("position").over(w)
    steps = laps.select("raceId", "driverId",
                        F.when((prev_lap == F.col("lap") - 1) & prev_pos.isNotNull()
                               & F.col("position").isNotNull(),
                               F.greatest(prev_pos - F.col("position"), F.lit(0))).alias("gain"))
    return steps.groupBy("raceId").agg(
        F.coalesce(F.sum("gain"), F.lit(0)).cast("bigint").alias("places_gained"),
        F.count_distinct(F.when(F.col("gain") > 0, F.col("driverId"))).alias("drivers_gaining"))


def laps_led(lap_times: DataFrame) -> DataFrame:
    led = distinct_laps(lap_times).where(F.col("position") == 1)
    return led.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps_led"), F.min("lap").cast("int").alias("first_lap_led"))


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    tasks = tasks_for(lap_times)
    laps = distinct_laps(lap_times, tasks)
    w_car = Window.partitionBy("raceId", "driverId").orderBy("lap")
    elapsed = laps.select("raceId", "driverId", "lap",
                          F.sum("milliseconds").over(w_car).alias("elapsed_ms"))
    w_lap = Window.partitionBy("raceId", "lap")
    return dealt(elapsed, tasks, "raceId", "lap").select("raceId", "driverId", "lap", "elapsed_ms",
                          (F.col("elapsed_ms") - F.min("elapsed_ms").over(w_lap)).alias("gap_ms"))


def lap_time_outliers(lap_times: DataFrame, factor: float = 1.5) -> DataFrame:
    laps = distinct_laps(lap_times)
    med = laps.groupBy("raceId", "driverId").agg(F.median("milliseconds").cast("double").alias("_med"))
    out = laps.join(med, ["raceId", "driverId"]).where(F.col("milliseconds") > F.lit(factor) * F.col("_med"))
    return out.select("raceId", "driverId", "lap", "milliseconds",
                      (F.col("milliseconds") / F.col("_med")).alias("ratio"))


def lap_time_consistency(lap_times: DataFrame) -> DataFrame:
    laps = distinct_laps(lap_times).where(F.col("lap") > 1)
    agg = laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
        F.stddev_samp("milliseconds").alias("stddev_ms"))
    return agg.where(F.col("laps") >= 2).withColumn("cv", F.col("stddev_ms") / F.col("mean_ms"))


def lap_time_quantiles_approx(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    laps = distinct_laps(lap_times)
    agg = laps.groupBy("raceId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("milliseconds", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("raceId", "laps", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"))


def distinct_drivers_approx(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    res = results.join(races.select("raceId", "year"), "raceId")
    return res.groupBy("year").agg(
        F.approx_count_distinct("driverId", rsd).alias("drivers"),
        F.approx_count_distinct("constructorId", rsd).alias("constructors"))


# --------------------------------------------------------------------------
# Teammate graph
# --------------------------------------------------------------------------

def teammate_components(results: DataFrame) -> DataFrame:
    """Drivers grouped into connected components of the teammate graph.

    Two drivers are linked when they have results for the same race and
    constructor.  Every driver in results is a vertex; isolated drivers form
    their own component.
    """
    cars = results.select("raceId", "constructorId", "driverId").where(F.col("driverId").isNotNull()).distinct()
    edges = star_edges(cars.where(F.col("raceId").isNotNull() & F.col("constructorId").isNotNull()),
                       ["raceId", "constructorId"], "driverId")
    vertices = cars.select(F.col("driverId").alias("id")).distinct()
    return component_sizes(connected_components(vertices, edges), "driverId")
