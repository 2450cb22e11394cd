"""Held-out quality of the learned models, and the shape of physical plans."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stratal.operators import effects
from stratal.plans.racing import jobs, models


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.1")


def test_dnf_model_ranks_held_out_entries_better_than_chance(spark, sf01):
    scored = jobs.dnf_risk_model(spark, sf01).withColumn("dnf", F.col("dnf").cast("double"))
    assert scored.where("year <= 2014").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="dnf_probability", labelCol="dnf").evaluate(scored)
    assert auc > 0.52


def test_finish_model_beats_predicting_the_mean(spark, sf01):
    scored = jobs.finish_position_model(spark, sf01)
    row = scored.agg(F.sqrt(F.avg((F.col("position_order") - F.col("predicted_order")) ** 2)).alias("rmse"),
                     F.stddev_pop("position_order").alias("spread")).collect()[0]
    assert row.rmse < row.spread


def _least_squares(rows):
    """Effects by a dense pseudo-inverse, with the constructors of each linked group centred."""
    names = sorted({("driver", d) for d, _, _ in rows} | {("constructor", c) for _, c, _ in rows})
    at = {n: i for i, n in enumerate(names)}
    cells = np.array([(at["driver", d], at["constructor", c]) for d, c, _ in rows])
    place = np.array([p for _, _, p in rows], float)
    flags = np.zeros((len(rows), len(names)))
    flags[np.arange(len(rows)), cells[:, 0]] = flags[np.arange(len(rows)), cells[:, 1]] = 1
    effect = np.linalg.lstsq(flags, place, rcond=None)[0]
    group = np.arange(len(names))
    while (group[cells[:, 0]] != group[cells[:, 1]]).any():
        low = np.minimum(group[cells[:, 0]], group[cells[:, 1]])
        np.minimum.at(group, cells[:, 0], low)
        np.minimum.at(group, cells[:, 1], low)
    for g in set(group):
        level = effect[cells[group[cells[:, 0]] == g, 1]].mean()
        for n, i in at.items():
            if group[i] == g:
                effect[i] += level if n[0] == "driver" else place.mean() - level
    return {n: (effect[i], int(flags[:, i].sum())) for n, i in at.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_driver_and_car_effects_equal_least_squares(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = jobs.dedupe_by_key(spark, folder).select("driverId", "constructorId", "positionOrder").dropna().collect()
    got = {(r.entity_type, r.entity_id): (r.expected_order, r.entries) for r in jobs.driver_car_effects(spark, folder).collect()}
    want = _least_squares(rows)
    assert got.keys() == want.keys() and all(got[k][1] == want[k][1] for k in want)
    assert max(abs(got[k][0] - want[k][0]) for k in want) < 0.01


def test_a_pair_without_rivals_gets_its_mean_place(spark):
    rows = [(1, 1, 1, 4), (2, 1, 1, 6), (3, 2, 2, 1), (4, 3, 2, 3), (5, None, 2, 9)]
    results = spark.createDataFrame(rows, "resultId long, driverId long, constructorId long, positionOrder int")
    got = {(r.entity_type, r.entity_id): round(r.expected_order, 3) for r in models.driver_car_effects(results).collect()}
    assert got == {("driver", 1): 5.0, ("driver", 2): 1.0, ("driver", 3): 3.0, ("constructor", 1): 3.5, ("constructor", 2): 3.5}
    assert models.driver_car_effects(results.limit(0)).count() == 0


def test_effects_along_a_chain_take_few_passes(spark, monkeypatch):
    # Each driver moves on to the next constructor, so that only the whole chain compares its two ends.
    value = [(3 * i) % 11 for i in range(120)]
    pairs = [(d, d + k, 1 + (d + k) % 3, float(value[d] + (7 * (d + k)) % 5)) for d in range(119) for k in (0, 1)]
    rows = spark.createDataFrame(pairs, "a long, b long, n long, value double")
    passes, checkpoint = [], type(rows).checkpoint
    monkeypatch.setattr(type(rows), "checkpoint", lambda self, *args: passes.append(1) or checkpoint(self, *args))
    for limit, most in ((200, 8), (60, 60)):
        passes.clear()
        got = {r.b: r.effect for r in effects.additive_effects(rows, limit=limit).collect()}
        assert all(abs(got[b] - got[0] - (7 * b) % 5) < 1e-4 for b in range(120))
        assert len(passes) <= most


def test_every_driver_with_laps_gets_one_cluster(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    clusters = jobs.driver_pace_clusters(spark, folder)
    drivers = spark.read.parquet(f"{folder}/lap_times.parquet").select("driverId").distinct().count()
    assert clusters.count() == drivers == clusters.select("driverId").distinct().count()
    assert clusters.select("cluster").distinct().count() <= 4


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_race_winners", "nationality_trend", "lap_time_summary", "gap_to_leader",
                                  "season_driver_standings", "driver_points_progression", "check_orphans",
                                  "profile_columns", "qualifying_best_times", "race_time_parse"])
def test_no_python_evaluation_in_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_lap_summary_reads_only_needed_columns_with_one_shuffle(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.lap_time_summary(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,milliseconds:bigint>" in plan


def test_no_single_partition_window_over_fact_rows(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for name in ["driver_points_progression", "season_driver_standings", "gap_to_leader", "check_order"]:
            plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
            # A single-partition exchange may only feed small per-chunk or per-level rows,
            # never a window directly over a scan of the fact table.
            for block in plan.split("Exchange SinglePartition")[1:]:
                head = block.split("\n")[:6]
                assert not any("FileScan" in line for line in head), name
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_pace_clusters_read_the_laps_before_they_return(spark, data_root):
    clusters = jobs.driver_pace_clusters(spark, os.path.join(data_root, "sf0.01"))
    assert clusters.inputFiles() == []
