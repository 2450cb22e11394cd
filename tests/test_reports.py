"""Reports from counted groups, and the rows that validation keeps."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import oracle
from stratal.plans.racing import incremental, jobs, reports
from stratal.plans.racing.tables import load, load_one
from stratal.sources import store


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reports_from_counted_groups_equal_those_from_gold(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    layers = jobs.fresh_layers(spark)
    gold = jobs.gold_race_results(spark, folder)
    written = {r.report_name: r.rows for r in reports.refresh_reports(spark, gold, layers.gold).collect()}
    assert len(written) == 7
    for name, rows in written.items():
        stored, own = store.read(spark, layers.gold, name), getattr(jobs, name)(spark, folder)
        assert stored.dtypes == own.dtypes and stored.count() == rows
        assert oracle.diff(stored.collect(), own.collect()) == (Counter(), Counter()), name
    assert store.read(spark, layers.gold, "report_groups").count() < gold.count()


def test_report_groups_scan_gold_once(spark, data_root):
    jobs.gold_race_results(spark, os.path.join(data_root, "odd")).createOrReplaceTempView("gold_scanned_once")
    plan = reports.counted_groups(spark.table("gold_scanned_once"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_validation_keeps_every_good_row(spark, data_root):
    folder = os.path.join(data_root, "odd")
    layers = jobs.fresh_layers(spark)
    tables = load(spark, folder, ["results", "races", "drivers", "constructors", "status"])
    bad = Counter(r.resultId for r in incremental.quarantine_job(spark, tables, layers.silver).collect())
    good = Counter(tuple(r) for r in store.read(spark, layers.silver, "results").collect())
    aside = store.read(spark, layers.silver, "results_quarantine").drop("reason")
    assert bad and good + Counter(tuple(r) for r in aside.collect()) == Counter(tuple(r) for r in load_one(spark, folder, "results").collect())
