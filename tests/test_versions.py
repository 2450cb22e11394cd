"""The history of a table, read as of any delivery, equals the table built from the deliveries up to it."""

from __future__ import annotations

import os
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratal.operators.versions import as_of, first_ranked, merge_history, read_history
from stratal.plans.racing import incremental
from stratal.plans.racing.gold import silver_table
from stratal.plans.racing.jobs import fresh_layers
from stratal.plans.racing.tables import load_one


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_as_of_every_delivery(spark, data_root):
    results = load_one(spark, os.path.join(data_root, "odd"), "results")
    # Deliveries 2 and 4 repeat some rows with other points, and a missing place comes back as its token, which cleans to the same.
    parts = {k: results.where(F.pmod(F.xxhash64(*results.columns), F.lit(3)) == k % 3) for k in (1, 2, 3)}
    parts[2] = parts[2].unionByName(parts[1].where("resultId % 2 = 0").withColumn("points", F.col("points") - 1))
    parts[4] = parts[1].withColumn("points", F.col("points") + F.when(F.col("resultId") % 3 == 0, -2).otherwise(2)).unionByName(
        parts[3].withColumn("position", F.coalesce("position", F.lit("\\N"))))
    table = f"{fresh_layers(spark).silver}.results_history"
    for number in (1, 4, 2, 4, 3):
        incremental.merge_results_history(spark, table, parts[number], number, width=500)
    history = incremental.results_history(spark, table).cache()
    for number in parts:
        upto = reduce(DataFrame.unionByName, [parts[k] for k in range(1, number + 1)])
        assert _rows(as_of(history, number)) == _rows(silver_table("results", upto).drop("processed_date", "is_valid")), number
    # Neighbouring periods of a key differ.
    values = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    assert history.groupBy(*values, "valid_from").count().where("count > 1").count() == 0
    a, b = history.alias("a"), history.alias("b")
    touching = a.join(b, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in values] + [F.col("a.valid_to") + 1 == F.col("b.valid_from")])
    assert touching.count() == 0


def test_merged_buckets_are_written_once(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("a merge copied its rows besides writing them")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)
    table = f"{fresh_layers(spark).silver}.kept"
    for number, rank in ((1, 5), (3, 1), (2, 3), (2, 3)):
        merge_history(spark, table, spark.createDataFrame([(7, f"v{number}", rank)], "id int, v string, _rank int"), number, ["id"])
    assert _rows(read_history(spark, table, ["id"])) == Counter({(7, "v1", 1, 1): 1, (7, "v2", 2, 2): 1, (7, "v3", 3, None): 1})


def test_rows_are_ranked_in_one_shuffle(spark):
    rows = spark.createDataFrame([(7, "a", 5, 1), (7, "b", 3, 2), (7, "c", 4, 2), (7, "d", 3, 3), (None, "e", 2, 1), (None, "f", 2, 1)],
                                 "id int, v string, _rank int, valid_from int")
    ranked = first_ranked(rows, ["id"])
    assert ranked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    kept = ranked.collect()
    assert {(r.v, r.valid_from) for r in kept if r.id == 7} == {("a", 1), ("b", 2)}
    assert [r._rank for r in kept if r.id is None] == [2]


def test_keys_that_repeat_or_are_null_have_one_row_per_delivery(spark):
    table = f"{fresh_layers(spark).silver}.repeated"
    deliveries = {1: [("p", 7, 5), ("q", 7, 4), ("n", None, 6), ("n", None, 6)], 2: [("r", 7, 4), ("m", None, 1), ("o", None, 2)], 3: []}

    def merge(number):
        merge_history(spark, table, spark.createDataFrame(deliveries[number], "v string, id int, _rank int"), number, ["id"])

    expected = Counter({("q", 7, 1, None): 1, ("n", None, 1, 1): 1, ("m", None, 2, None): 1})
    for number in (2, 1, 3):
        merge(number)
    assert _rows(read_history(spark, table, ["id"])) == expected
    places = sorted(spark.table(table).inputFiles())
    # A delivery that comes again replaces no bucket.
    merge(2)
    assert sorted(spark.table(table).inputFiles()) == places
    # Unless it brings a row that ranks first.
    deliveries[2] = [("s", 7, 2)]
    merge(2)
    assert _rows(read_history(spark, table, ["id"])) == Counter({("q", 7, 1, 1): 1, ("s", 7, 2, None): 1, ("n", None, 1, 1): 1, ("m", None, 2, None): 1})
