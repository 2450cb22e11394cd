"""Lap analyses give more tasks more laps, so that the memory of a task does not grow with the table."""

from __future__ import annotations

from stratal.operators import windows
from stratal.plans.racing import analyses


def _dealt_by_rows(spark, monkeypatch, analysis) -> int:
    """How often the plan of an analysis deals rows into a number of tasks that follows from the rows."""
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 10)
    cores = spark.sparkContext.defaultParallelism
    laps = spark.range(20 * cores).selectExpr("id div 4 as raceId", "id % 2 as driverId", "cast(1 + id div 2 % 2 as int) as lap",
                                              "cast(1 + id % 2 as int) as position", "'1:00.000' as time", "60000 + id as milliseconds")
    plan = analysis(laps)._jdf.queryExecution().executedPlan().toString()
    return plan.count(f"{2 * cores + 1}), REPARTITION_BY_NUM")


def test_overtakes_per_race(spark, monkeypatch):
    assert _dealt_by_rows(spark, monkeypatch, analyses.overtakes_per_race) == 1


def test_gap_to_leader(spark, monkeypatch):
    assert _dealt_by_rows(spark, monkeypatch, analyses.gap_to_leader) == 2


def test_laps_led(spark, monkeypatch):
    assert _dealt_by_rows(spark, monkeypatch, analyses.laps_led) == 1


def test_lap_time_consistency(spark, monkeypatch):
    assert _dealt_by_rows(spark, monkeypatch, analyses.lap_time_consistency) == 1
