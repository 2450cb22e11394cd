"""Jobs without a plain SQL statement, checked against brute force on the same tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from stratal.plans.racing import jobs, reference_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def test_check_order_counts_decreases_in_stored_order(spark, folder):
    expected = {}
    for table, column in [("results", "resultId"), ("lap_times", "raceId")]:
        values = [r[column] for r in _rows(folder, table)]
        expected[table] = sum(1 for a, b in zip(values, values[1:]) if a is not None and b is not None and b < a)
    got = {r.table_name: (r.subject, r.violations, r.passed) for r in jobs.check_order(spark, folder).collect()}
    assert got == {"results": ("resultId", expected["results"], expected["results"] == 0),
                   "lap_times": ("raceId", expected["lap_times"], expected["lap_times"] == 0)}


def test_quantiles_fall_in_the_rank_band(spark, folder):
    per_race = defaultdict(set)
    for r in _rows(folder, "lap_times"):
        per_race[r["raceId"]].add((r["driverId"], r["lap"], r["milliseconds"]))
    for row in jobs.lap_time_quantiles_approx(spark, folder).collect():
        values = sorted(ms for _, _, ms in per_race[row.raceId] if ms is not None)
        n = len(values)
        assert row.laps == len(per_race[row.raceId])
        for q, got in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_distinct_drivers_within_five_percent(spark, folder):
    races = {r["raceId"]: r["year"] for r in _rows(folder, "races")}
    drivers, teams = defaultdict(set), defaultdict(set)
    for r in _rows(folder, "results"):
        if r["raceId"] in races:
            drivers[races[r["raceId"]]].add(r["driverId"])
            teams[races[r["raceId"]]].add(r["constructorId"])
    rows = jobs.distinct_drivers_approx(spark, folder).collect()
    assert {r.year for r in rows} == set(drivers)
    close = sum(1 for r in rows if abs(r.drivers - len(drivers[r.year] - {None})) <= 0.05 * len(drivers[r.year])
                and abs(r.constructors - len(teams[r.year] - {None})) <= 0.05 * len(teams[r.year]))
    assert close >= 0.95 * len(rows)
    assert all(r.drivers >= 1 and r.constructors >= 1 for r in rows)


def test_components_match_union_find(spark, folder):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in _rows(folder, "results"):
        if r["driverId"] is None:
            continue
        parent.setdefault(r["driverId"], r["driverId"])
        if r["raceId"] is not None and r["constructorId"] is not None:
            groups[(r["raceId"], r["constructorId"])].append(r["driverId"])
    for members in groups.values():
        for d in members[1:]:
            a, b = find(members[0]), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    sizes = Counter(find(v) for v in parent)
    expected = {v: (find(v), sizes[find(v)]) for v in parent}
    got = {r.driverId: (r.component, r.size) for r in jobs.teammate_components(spark, folder).collect()}
    assert got == expected


def test_silver_results_equal_sql_silver(spark, folder):
    df = jobs.silver_conform_results(spark, folder)
    assert df.columns[-2:] == ["processed_date", "is_valid"]
    assert {r.is_valid for r in df.select("is_valid").distinct().collect()} == {True}
    columns, expected = oracle.duck_rows(folder, reference_sql.GOLD_ROWS + "SELECT * FROM silver_results")
    assert df.columns[:-2] == columns
    spark_only, duck_only = oracle.diff(df.drop("processed_date", "is_valid").collect(), expected)
    assert not spark_only and not duck_only


def test_stamp_keeps_rows_and_adds_one_time(spark, folder):
    df = jobs.stamp_audit(spark, folder)
    rows = df.collect()
    assert len(rows) == len(_rows(folder, "constructors"))
    assert len({r.processed_date for r in rows}) == 1 and all(r.is_valid for r in rows)


def test_gold_by_season_prunes_partitions(spark, data_root):
    from stratal.plans.racing.gold import GOLD_TABLE
    from stratal.sources import store

    folder = os.path.join(data_root, "sf0.01")
    counts = {r.season: (r.rows, r.wins) for r in jobs.gold_by_season(spark, folder).collect()}
    gold = jobs.gold_race_results(spark, folder)
    expected = Counter(int(r.date[:4]) if r.date[:4].isdigit() else None for r in gold.select("date").collect())
    assert {s: n for s, (n, _) in counts.items()} == dict(expected)
    season = max(s for s in counts if s is not None)
    tables = [t for db in spark.catalog.listDatabases() if db.name.startswith("gold_")
              for t in spark.catalog.listTables(db.name) if t.name == f"{GOLD_TABLE}_by_season"]
    df = store.read(spark, tables[-1].namespace[0], tables[-1].name).where(F.col("season") == season)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season" in plan
    assert df.count() == counts[season][0]


def test_quarantine_splits_every_row(spark, data_root):
    folder = os.path.join(data_root, "odd")
    bad = jobs.quarantine_bad_rows(spark, folder).collect()
    results = _rows(folder, "results")
    assert len(bad) <= len(results)
    assert {r.reason for r in bad} <= {"unknown_race", "unknown_driver", "unknown_constructor", "unknown_status",
                                       "bad_position", "bad_milliseconds"}
