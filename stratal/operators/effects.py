"""Least-squares effects of two categories that add up to a value.

The effects of one category follow from those of the other, which are sought by conjugate gradients: each step is one pass over the
pairs.  Where long chains connect the data, as careers connect eras, such steps alone carry news from one end to the other slowly.  So
neighbours are merged into a bounded number of parts, and the levels of all parts are solved for directly in every step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratal.operators.graph import component_stars
from stratal.session import checkpoint_root

# Parts solved for in the driver process; a matrix of this width takes 50 MB.
PARTS = 2500


def _parts(pairs: DataFrame, limit: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """((b, part) of every ``b``, the sorted parts, the inverse matrix of their levels).

    Neighbours merge until at most ``limit`` parts are linked to others.  The rest are whole connected groups, whose part is NULL.
    """
    members = pairs.select("b", F.col("b").alias("part")).distinct()
    while True:
        shares = pairs.join(members, "b").groupBy("a", "part").agg(F.sum("n").alias("n")).checkpoint()
        # The part in which an ``a`` weighs most is linked to its other parts.
        hubs = shares.groupBy("a").agg(F.max(F.struct("n", "part")).alias("hub"))
        links = shares.join(hubs, "a").where("part <> hub.part").select("part", F.col("hub.part").alias("other"), "n")
        nearest = (links.unionByName(links.select(F.col("other").alias("part"), F.col("part").alias("other"), "n"))
                   .groupBy("part", "other").agg(F.sum("n").alias("n"))
                   .groupBy("part").agg(F.max(F.struct("n", "other"))["other"].alias("other")).checkpoint())
        if nearest.count() <= limit:
            break
        merged = component_stars(nearest.select(F.col("part").alias("src"), F.col("other").alias("dst"))).withColumnRenamed("id", "part")
        members = members.join(merged, "part", "left").select("b", F.coalesce("component", "part").alias("part")).checkpoint()
    linked = nearest.select("part")
    held = shares.join(linked, "part").withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("a")))
    cells = (held.join(held.select("a", F.col("part").alias("other"), F.col("share").alias("rest")), "a").groupBy("part", "other")
             .agg(F.sum(F.when(F.col("part") == F.col("other"), F.col("n")).otherwise(0) - F.col("n") * F.col("rest")).alias("cell")).toArrow())
    parts = np.unique(cells["part"].to_numpy())
    levels = np.zeros((len(parts), len(parts)))
    levels[np.searchsorted(parts, cells["part"].to_numpy()), np.searchsorted(parts, cells["other"].to_numpy())] = cells["cell"].to_numpy()
    inverse = np.linalg.pinv((levels + levels.T) / 2, rcond=1e-13, hermitian=True) if len(parts) else levels
    return members.join(linked.withColumn("linked", F.col("part")), "part", "left").select("b", F.col("linked").alias("part")), parts, inverse


def additive_effects(pairs: DataFrame, error: float = 1e-7, limit: int = PARTS) -> DataFrame:
    """(b, n, effect) from one row per pair of integers ``a`` and ``b`` with its weight ``n`` and mean ``value``.

    An ``a``'s effect is the mean of ``value`` less ``b``'s effect over its pairs.  No ``b`` keeps a mean residual above ``error``.
    The effects of a connected group may all be shifted by a constant.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    members, parts, inverse = _parts(pairs, limit)
    same = Window.partitionBy("a")

    def pull(value: str) -> Column:
        return F.col("n") * (F.col(value) - F.sum(F.col("n") * F.col(value)).over(same) / F.sum("n").over(same))

    def sums(rows: list, name: str) -> np.ndarray:
        out = np.zeros(len(parts))
        for row in rows:
            if row["part"] is not None:
                out[np.searchsorted(parts, row["part"])] = row[name]
        return out

    def levelled(state: DataFrame, levels: np.ndarray) -> DataFrame:
        table = spark.createDataFrame(pa.table({"part": pa.array(parts, pa.int64()), "level": pa.array(levels, pa.float64())}))
        return state.join(F.broadcast(table), "part", "left").fillna(0.0, ["level"])

    state = (pairs.select("b", "n", pull("value").alias("pull")).groupBy("b").agg(F.sum("n").alias("weight"), F.sum("pull").alias("residual"))
             .join(members, "b").withColumn("effect", F.lit(0.0)).checkpoint())
    left = sums(state.groupBy("part").agg(F.sum("residual").alias("residual")).collect(), "residual")
    levels = inverse @ left
    # The first step only sets the levels; later ones go on from each other.
    size, first = left @ levels, True
    state = levelled(state, levels).withColumn("direction", F.col("level"))
    kept = ["part", "weight", "effect", "residual", "direction"]
    while True:
        state = (pairs.join(state, "b").select("b", *kept, pull("direction").alias("pull"))
                 .groupBy("b").agg(*[F.first(c).alias(c) for c in kept], F.sum("pull").alias("pull")).checkpoint())
        rows = state.groupBy("part").agg(*[F.expr(e) for e in (
            "max(abs(residual / weight)) worst", "sum(residual) residual", "sum(pull) pull", "sum(direction * pull) bend",
            "sum(residual * residual / weight) own", "sum(residual * pull / weight) along", "sum(pull * pull / weight) pulled")]).collect()
        if max(r["worst"] for r in rows) <= error:
            return state.select("b", F.col("weight").alias("n"), "effect")
        own, along, pulled, bend = (sum(r[c] for r in rows) for c in ("own", "along", "pulled", "bend"))
        length = float(size / bend) if bend > 0 else 0.0
        left = sums(rows, "residual") - length * sums(rows, "pull")
        levels = inverse @ left
        before, size = size, max(own - 2 * length * along + length * length * pulled, 0.0) + left @ levels
        turn = 0.0 if first else float(size / before)
        first = False
        state = levelled(state.select("b", "part", "weight", (F.col("effect") + length * F.col("direction")).alias("effect"),
                                      (F.col("residual") - length * F.col("pull")).alias("residual"), "direction"), levels)
        state = state.withColumn("direction", F.col("residual") / F.col("weight") + F.col("level") + turn * F.col("direction"))
