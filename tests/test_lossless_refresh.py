"""Refreshes and merges keep every value as delivered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stratal.operators.graph import connected_components
from stratal.plans.racing import careers, incremental
from stratal.plans.racing.jobs import fresh_layers
from stratal.plans.racing.refresh import refresh
from stratal.plans.racing.tables import load, load_one, registry
from stratal.sources import store

FEEDS = tuple(registry(include_standings=True))


def _rows(df):
    return sorted(tuple(r) for r in df.drop("processed_date").collect())


def test_append_rejects_batches_that_would_lose_values(spark):
    layers = fresh_layers(spark)
    store.append(spark.createDataFrame([(7,)], "n int"), layers.raw, "t")
    for lossy in ("7.5D", "7.5", "7L", "'7'"):
        with pytest.raises(ValueError, match="without loss"):
            store.append(spark.sql(f"select {lossy} as n"), layers.raw, "t")
    assert [r.n for r in store.read(spark, layers.raw, "t").collect()] == [7]
    store.append(spark.createDataFrame([(2 ** 40,)], "n bigint"), layers.raw, "wide")
    store.append(spark.createDataFrame([(1,)], "n int"), layers.raw, "wide")
    assert store.read(spark, layers.raw, "wide").count() == 2


def test_replayed_batch_changes_nothing_and_spares_other_buckets(spark, data_root):
    results = load_one(spark, os.path.join(data_root, "sf0.001"), "results")
    layers = fresh_layers(spark)
    table = f"{layers.silver}.results"
    incremental.create_silver_results(spark, table, results, width=50)
    changed = results.orderBy("resultId").limit(1).withColumn("raceId", F.lit(-1).cast("bigint"))
    before = {r.resultid: tuple(r) for r in incremental.read_silver(spark, table).collect()}
    where = "select _bucket, input_file_name() f from " + table
    files_before = {r._bucket: r.f for r in spark.sql(where).distinct().collect()}
    incremental.merge_silver_results(spark, table, changed, width=50)
    once = {r.resultid: tuple(r) for r in incremental.read_silver(spark, table).collect()}
    files_once = {r._bucket: r.f for r in spark.sql(where).distinct().collect()}
    assert sum(before[k] != once[k] for k in before) == 1
    assert sum(files_before[b] != files_once[b] for b in files_before) == 1
    incremental.merge_silver_results(spark, table, changed, width=50)
    assert {r.resultid: tuple(r) for r in incremental.read_silver(spark, table).collect()} == once


def test_failed_publish_leaves_the_old_table(spark):
    layers = fresh_layers(spark)
    where = layers.location(layers.gold)
    store.publish(spark.range(3), layers.gold, "t", where, sort_by=["id"])
    broken = spark.range(3).select(F.raise_error(F.lit("stopped on purpose")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.publish(broken, layers.gold, "t", where)
    assert store.read(spark, layers.gold, "t").count() == 3
    store.publish(spark.range(5), layers.gold, "t", where)
    assert store.read(spark, layers.gold, "t").count() == 5


def test_long_descending_chain_is_one_component(spark):
    n = 4096
    edges = spark.range(1, n).select((n - F.col("id")).alias("src"), (n - F.col("id") - 1).alias("dst"))
    found = connected_components(spark.range(n), edges)
    assert found.where("component = 0").count() == n


def test_team_spells_split_at_every_change(spark):
    races = spark.createDataFrame([(i, 2000 + i // 3, i) for i in range(1, 6)], "raceId long, year int, round int")
    rows = [(1, 1, 9, 100, "1", 10.0), (2, 2, 9, 100, "2", 6.0), (2, 2, 9, 100, "2", 6.0), (3, 3, 9, 200, "1", 10.0),
            (4, 5, 9, 100, "R", 0.0), (5, 77, 9, 100, "1", 10.0)]
    results = spark.createDataFrame(rows, "resultId long, raceId long, driverId long, constructorId long, position string, points double")
    got = sorted((r.spell, r.constructorId, r.first_race, r.last_race, r.entries, r.wins, r.points)
                 for r in careers.driver_team_spells(results, races).collect())
    assert got == [(1, 100, 1, 2, 2, 1, 16.0), (2, 200, 3, 3, 1, 1, 10.0), (3, 100, 5, 5, 1, 0, 0.0)]


def test_standings_with_ties_and_missing_sides(spark):
    races = spark.createDataFrame([(1, 2000, 1), (2, 2000, 2)], "raceId long, year int, round int")
    results = spark.createDataFrame([(1, 1, 7, 70, "1", 10.0), (2, 2, 8, 80, "1", 10.0), (3, 2, 9, 80, "3", 4.0)],
                                    "resultId long, raceId long, driverId long, constructorId long, position string, points double")
    sprints = results.limit(0)
    schema = "{0}StandingsId long, raceId long, {0}Id long, points double, position int, wins int"
    drivers = spark.createDataFrame([(1, 1, 7, 10.0, 1, 1), (2, 2, 7, 10.0, 2, 1), (3, 2, 8, 9.0, 1, 1), (4, 2, 5, 0.0, 4, 0)],
                                    schema.format("driver"))
    teams = spark.createDataFrame([], schema.format("constructor"))
    got = {(r.entity_type, r.entity_id): (r.computed_rank, r.outcome, r.position_agrees) for r in
           careers.standings_reconciliation(results, sprints, races, drivers, teams).collect()}
    assert got == {("driver", 7): (1, "match", True), ("driver", 8): (1, "differs", True), ("driver", 9): (3, "not_delivered", None),
                   ("driver", 5): (None, "not_computed", None), ("constructor", 70): (2, "not_delivered", None),
                   ("constructor", 80): (1, "not_delivered", None)}
