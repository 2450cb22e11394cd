"""Strengths of competitors from whole finishing orders, by the Plackett-Luce model.

The chance of an order is a product over its places: the strength of whoever took the place, divided by the summed
strengths of all who were still to finish.  The likeliest strengths are found by minorisation and maximisation: each pass divides a
competitor's places won by the chances they had at them, and never lowers the likelihood.  Passes need two running sums inside each
race, never a pair of competitors.

Plain passes close in slowly, so every pass starts from the blend of the last few that should leave the least change.  If a blend
lowers the likelihood, the search goes on from the plain pass before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from stratal.session import scratch_dir

# Passes that a blend may draw on.
REMEMBERED = 6
MOST_PASSES = 500


def _next_start(seen: dict, passes: int) -> list[float]:
    """Weights, adding up to one, of the remembered passes whose blended change is smallest."""
    products = np.array([[seen[f"p{min(i, j)}_{max(i, j)}"] for j in range(passes)] for i in range(passes)])
    system = np.ones((passes + 1, passes + 1))
    system[:passes, :passes] = products / np.trace(products)
    system[passes, passes] = 0
    return np.linalg.lstsq(system, np.eye(passes + 1)[passes], rcond=1e-14)[0][:passes].tolist()


def order_strengths(orders: DataFrame, race: str, competitor: str, place: str, tolerance: float = 0.005) -> DataFrame:
    """(competitor, strength, races) for everyone in ``orders``, one row per race and competitor.

    ``place`` sorts a race and must not repeat within it.  Everyone also won and lost one race of two against a made-up competitor of
    strength 1, which ties separate groups to one scale and keeps strengths finite.  The relative error is at most about
    ``tolerance``: since chances depend only on differences of log-strengths, none is further off than the largest slope of the
    likelihood divided by the curvature that the made-up races give.
    """
    spark = orders.sparkSession
    folder = scratch_dir(spark, "strengths")
    orders.select(F.col(race).alias("race"), F.col(competitor).alias("who"), F.col(place).alias("place")).write.parquet(f"{folder}/orders")
    entries = spark.read.parquet(f"{folder}/orders")
    from_last = Window.partitionBy("race").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    from_first = Window.partitionBy("race").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("x")

    def improved(state: DataFrame) -> DataFrame:
        """``state`` (who, x, passes) after one more pass, with the likelihood of ``x`` and the bound on its error."""
        # Whoever comes last had nobody left to beat.
        rated = (entries.join(state.select("who", "x"), "who")
                 .select("race", "who", "place", "x", F.sum(F.exp("x")).over(from_last).alias("left"), F.count("x").over(from_last).alias("runners"))
                 .withColumn("won", F.col("runners") > 1)
                 .withColumn("chances", F.sum(F.when(F.col("won"), 1 / F.col("left")).otherwise(0.0)).over(from_first)))
        sums = rated.groupBy("who").agg(F.count_if("won").alias("won"), F.sum("chances").alias("chances"), F.count("x").alias("races"),
                                        F.sum(F.when(F.col("won"), x - F.log("left")).otherwise(0.0)).alias("likelihood"))
        strength, won = F.exp("x"), F.col("won") + 1
        chances = F.col("chances") + 2 / (strength + 1)
        plain = F.log(won / chances)
        latest = F.struct((plain - x).alias("change"), plain.alias("plain"))
        # Remembered passes are wide, and copying them to every task in each pass would send them through the driver process.
        return state.hint("merge").join(sums, "who").select(
            "who", "x", F.slice(F.concat(F.array(latest), "passes"), 1, REMEMBERED).alias("passes"), "races",
            (F.col("likelihood") + x - 2 * F.log1p(strength)).alias("likelihood"),
            (F.abs(won - strength * chances) * (1 + strength) ** 2 / (2 * strength)).alias("off"))

    def change(i: int) -> Column:
        return F.get("passes", F.lit(i))["change"]

    products = [F.sum(change(i) * change(j)).alias(f"p{i}_{j}") for i in range(REMEMBERED) for j in range(i, REMEMBERED)]
    none_yet = F.array().cast("array<struct<change: double, plain: double>>")
    state = entries.select("who").distinct().select("who", F.lit(0.0).alias("x"), none_yet.alias("passes"))
    best, schema, kept = -np.inf, None, None
    for n in range(MOST_PASSES):
        found, path = Observation(), f"{folder}/pass-{n}"
        result = improved(state)
        schema = schema or result.schema
        result.observe(found, F.sum("likelihood").alias("likelihood"), F.max("off").alias("off"), F.max(F.size("passes")).alias("passes"),
                       *products).write.parquet(path)
        seen, result = found.get, spark.read.schema(schema).parquet(path)
        if seen["off"] is None or seen["off"] <= tolerance:
            return result.select(F.col("who").alias(competitor), F.exp("x").alias("strength"), "races")
        if seen["likelihood"] < best - 1e-11 * abs(best):
            state = kept.select("who", F.get("passes", F.lit(0))["plain"].alias("x"), none_yet.alias("passes"))
            continue
        best, kept = seen["likelihood"], result
        blend = sum(F.get("passes", F.lit(i))["plain"] * w for i, w in enumerate(_next_start(seen, seen["passes"])))
        state = result.select("who", blend.alias("x"), "passes")
    raise RuntimeError(f"strengths are still off by {seen['off']:.3g} after {MOST_PASSES} passes")
