"""Cleaning operators: fill, sentinel recode, lower-casing, deduplication, stamp, conform."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratal.operators import clean
from stratal.specs import SentinelRule

NA = "\\N"
RULE = SentinelRule("position")


def test_fill_missing_turns_everything_into_text(spark):
    df = spark.createDataFrame(
        [(1, None, 2.5, dt.date(2020, 1, 2), NA), (None, "x", None, None, None)],
        "id int, s string, d double, day date, t string")
    out = clean.fill_missing(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string"] * 5
    assert [tuple(r) for r in out.collect()] == [
        ("1", "Unknown", "2.5", "2020-01-02", NA), ("Unknown", "x", "Unknown", "Unknown", "Unknown")]


def test_nested_columns_pass_through_and_booleans_become_text(spark):
    df = spark.createDataFrame([(True, (1, "a"), [1, 2])], "flag boolean, s struct<a:int,b:string>, xs array<int>")
    out = clean.fill_missing(df)
    assert out.schema["s"].dataType.simpleString() == "struct<a:int,b:string>"
    assert out.collect()[0].flag == "true"


def test_sentinel_rule_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([(None, NA), ("3", "4")], "position string, other string")
    out = clean.fill_missing(df, sentinels=[RULE]).collect()
    assert [tuple(r) for r in out] == [("DNF", NA), ("3", "4")]
    capital = spark.createDataFrame([(NA,), (None,)], "Position string")
    assert [r[0] for r in clean.fill_missing(capital, sentinels=[RULE]).collect()] == [NA, "Unknown"]


def test_normalize_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "Id int, ID int")
    with pytest.raises(ValueError, match="collide"):
        clean.normalize_columns(df)
    assert clean.normalize_columns(spark.createDataFrame([(1, 2)], "raceId int, Year int")).columns == ["raceid", "year"]


def test_dedupe_survivor_independent_of_partitioning(spark):
    rows = [(1, 5, "b"), (1, 3, None), (1, 3, "a"), (2, None, "z"), (2, 7, "y"), (3, 1, "q"), (3, 1, "q")]
    df = spark.createDataFrame(rows, "k int, a int, b string")
    expected = {(1, 3, "a"), (2, 7, "y"), (3, 1, "q")}
    for parts in (1, 3, 7):
        shuffled = df.repartition(parts, F.rand(seed=parts))
        got = {tuple(r) for r in clean.dedupe(shuffled, ["k"]).collect()}
        assert got == expected
    once = clean.dedupe(df, ["k"])
    assert {tuple(r) for r in clean.dedupe(once, ["k"]).collect()} == expected


def test_dedupe_empty_keys_and_null_keys(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (1, 3)], "k int, v int")
    assert clean.dedupe(df, []).count() == 3
    assert {tuple(r) for r in clean.dedupe(df, ["k"]).collect()} == {(None, 1), (1, 3)}


def test_conform_fills_dedupes_lowercases_and_stamps(spark):
    at = dt.datetime(2024, 1, 1, 12, 0, 0)
    df = spark.createDataFrame(
        [(1, None, 10), (1, "2", 9), (None, NA, 1), (None, "4", 2), (3, NA, None)],
        "resultId int, position string, Points int")
    out = clean.conform(df, ["resultId"], [RULE], at=at)
    assert out.columns == ["resultid", "position", "points", "processed_date", "is_valid"]
    rows = sorted((r.resultid, r.position, r.points) for r in out.collect())
    # Key 1 keeps position '2' (non-NULL first); NULL keys merge into one 'Unknown' row.
    assert rows == [("1", "2", "9"), ("3", "DNF", "Unknown"), ("Unknown", "4", "2")]
    assert {r.processed_date for r in out.collect()} == {at}
    assert all(r.is_valid for r in out.collect())


def test_conform_ranks_on_original_values_not_text(spark):
    df = spark.createDataFrame([(1, 10), (1, 9)], "k int, v int")
    assert clean.conform(df, ["k"]).collect()[0].v == "9"


def test_stamp_without_time_uses_one_time_per_run(spark):
    df = spark.range(5)
    out = clean.stamp(df).collect()
    assert len({r.processed_date for r in out}) == 1


def test_conform_can_keep_native_types(spark):
    df = spark.createDataFrame([(1, None, None, 5), (1, "a", NA, 4), (None, None, None, None)],
                               "id bigint, name string, position string, laps int")
    out = clean.conform(df, ["id"], [RULE], keep_types=True)
    assert dict(out.dtypes)["id"] == "bigint" and dict(out.dtypes)["laps"] == "int"
    rows = {(r.id, r.name, r.position, r.laps) for r in out.collect()}
    # id 1 keeps the row with name 'a' (non-NULL first); the NULL id stays NULL as its own group.
    assert rows == {(1, "a", "DNF", 4), (None, "Unknown", "DNF", None)}


def test_fast_and_general_survivor_paths_agree(spark):
    rows = [(1, 5, "b"), (1, 3, None), (1, 3, "a"), (2, None, "z"), (2, 7, "y")]
    df = spark.createDataFrame(rows, "k int, a int, b string")
    fast = {tuple(r) for r in clean.dedupe(df, ["k"]).collect()}
    general = {tuple(r) for r in clean.dedupe(df, ["k"], order=["a", "b"]).collect()}
    assert fast == general == {(1, 3, "a"), (2, 7, "y")}
    with_map = df.withColumn("m", F.create_map(F.lit("x"), F.col("a")))
    out = {(r.k, r.a, r.b) for r in clean.dedupe(with_map, ["k"]).collect()}
    assert out == fast


def test_columns_behind_the_last_needed_one_do_not_decide(spark):
    rng = random.Random(2)
    rows = [tuple(rng.choice([None, 1, 2, 3]) for _ in range(5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "a int, k int, b int, c int, d int")
    narrow = clean.deciding_columns(df, ["k"], ["B", "k"])
    assert narrow.columns == ["a", "k", "b"]
    whole = clean.dedupe(df, ["k"]).select("a", "k", "b")
    assert {tuple(r) for r in clean.dedupe(narrow, ["k"]).collect()} == {tuple(r) for r in whole.collect()}
    assert clean.deciding_columns(df, ["k"], ["k"]).columns == ["k"]
    with_map = df.withColumn("m", F.create_map("k", "a"))
    assert clean.deciding_columns(with_map, ["k"], ["m"]).columns == with_map.columns
    assert clean.deciding_columns(with_map.select("m", *df.columns), ["k"], ["a"]).columns == ["a", "k"]
