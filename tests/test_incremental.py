"""Merging, change capture, windows and components checked against brute force."""

from __future__ import annotations

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratal.operators import clean
from stratal.operators.changes import change_capture
from stratal.operators.graph import component_sizes, connected_components
from stratal.operators.windows import chunked_running_sum, rank_by_levels
from stratal.plans.racing import incremental
from stratal.plans.racing.jobs import fresh_layers
from stratal.plans.racing.tables import load_one, registry


def _silver_without_time(df):
    return sorted(tuple(r) for r in df.drop("processed_date").collect())


def test_merge_equals_full_rebuild_and_is_idempotent(spark, data_root):
    results = load_one(spark, os.path.join(data_root, "odd"), "results")
    cut = results.select(F.expr("percentile_approx(resultId, 0.7)")).collect()[0][0]
    first, second = results.where(F.col("resultId") <= cut), results.where(F.col("resultId") > cut)
    # Put some keys of the first batch into the second batch too, with other values.
    second = second.unionByName(first.orderBy("resultId").limit(20).withColumn("points", F.col("points") - 1))
    layers = fresh_layers(spark)
    table = f"{layers.silver}.results"
    incremental.create_silver_results(spark, table, first, width=50)
    incremental.merge_silver_results(spark, table, second, width=50)
    merged = _silver_without_time(incremental.read_silver(spark, table))
    full = clean.conform(first.unionByName(second), ["resultId"], [registry()["results"].sentinels[0]])
    assert merged == _silver_without_time(full)
    incremental.merge_silver_results(spark, table, second, width=50)
    assert _silver_without_time(incremental.read_silver(spark, table)) == merged


def test_change_capture_matches_brute_force(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (3, None), (4, "d")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (5, "e")], "k int, v string")
    got = {(r.k, r.change) for r in change_capture(old, new, ["k"]).collect()}
    assert got == {(2, "update"), (4, "delete"), (5, "insert")}


def test_chunked_running_sum_equals_plain_window(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 3), rng.randint(1, 40), rng.randint(1, 5), float(rng.randint(0, 9))) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, pos int, tie int, v double")
    got = chunked_running_sum(df, ["g"], ["pos", "tie"], "pos", "v", "total", chunk=4)
    w = Window.partitionBy("g").orderBy("pos", "tie")
    want = df.withColumn("total", F.sum("v").over(w))
    assert sorted(tuple(r) for r in got.select(*want.columns).collect()) == sorted(tuple(r) for r in want.collect())


def test_rank_by_levels_equals_rank(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 3), float(rng.randint(0, 6)), rng.randint(0, 2)) for _ in range(200)]
    df = spark.createDataFrame(rows, "g int, p double, w int")
    got = rank_by_levels(df, ["g"], [F.col("p").desc(), F.col("w").desc()], ["p", "w"])
    want = df.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy(F.col("p").desc(), F.col("w").desc())))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_components_on_a_long_chain(spark):
    n = 60
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, n - 1) if i != 29], "src long, dst long")
    vertices = spark.range(n).withColumnRenamed("id", "id")
    got = {r.v: (r.component, r.size) for r in
           component_sizes(connected_components(vertices, edges), "v").collect()}
    assert got[0] == (0, 30) and got[29] == (0, 30) and got[30] == (30, 30) and got[59] == (30, 30)
