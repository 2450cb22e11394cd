"""Hard negatives against a plain search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratal.llm import hard_negatives


def plain_search(rows, is_anchor, share=80):
    out = []
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted(((-sum(x * y for x, y in zip(v, w)), b, other) for b, other, w in rows if b != a and len(w) == len(v)))
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(n, j) for n, j, other in scored if other != label and share * -p <= 100 * -n <= 100 * -p]
            out += [(a, i, rank, j, -p, -n) for rank, (n, j) in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 3e4])
def test_negatives_equal_a_plain_search(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "TILE", 150)
    monkeypatch.setattr(hard_negatives, "WINDOW", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, 900)] + rng.normal(size=(900, 8)) * 0.3) * rng.uniform(0.2, 2, (900, 1)) * scale
    vectors[100:160] = vectors[100]  # copies, which tie
    vectors[200] = 0
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(rng.integers(0, 4, 900), vectors))]
    odd = [(900, None, [1.0] * 8), (901, 1, None), (902, 1, [math.nan] * 8), (903, 1, [None] + [1.0] * 7), (None, 1, [1.0] * 8), (907, 2, [1e300] * 8),
           (910, 1, [1.0, 2.0]), (911, 1, [1.0, 1.9]), (912, 2, [1.0, 1.8]), (913, 9, [3.0] * 8)]
    table = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, label int, embedding array<double>").withColumn("rank", F.lit(0))
    got = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0)
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows + odd[6:]]
    want = plain_search(whole, lambda i: i % 10 == 0)
    assert len(want) > 500 and sorted(tuple(r) for r in got.collect()) == want


def test_bounds_hold_and_leave_windows_out():
    rng = np.random.default_rng(6)
    rows, directions = rng.normal(size=(640, 16)) * 100, rng.normal(size=(8, 16))
    rows[320:] = rows[0] + rng.normal(size=(320, 16))
    lengths = np.linalg.norm(rows, axis=1)
    angles = np.arccos((rows / lengths[:, None]) @ (directions / np.linalg.norm(directions, axis=1, keepdims=True)).T)
    starts = np.arange(0, 640, 64)
    low, high = hard_negatives.score_bounds(lengths, angles, lengths, angles, starts)
    scores = rows @ rows.T
    assert (low <= np.minimum.reduceat(scores, starts, axis=1)).all() and (high >= np.maximum.reduceat(scores, starts, axis=1)).all()
    assert (high[:320, 5:] < 0.9 * np.outer(lengths[:320], lengths[:320].max().repeat(5))).mean() > 0.5


def test_tables_without_anchors_give_none(spark):
    table = spark.createDataFrame([(1, 1, [1.0]), (3, 2, [1.0])], "vec_id long, label int, embedding array<double>")
    for rows in (table, table.limit(0)):
        assert hard_negatives.mine_hard_negatives(rows, F.col("id") % 10 == 0).count() == 0
