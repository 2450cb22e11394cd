"""Correlation, p-value and line fits, including degenerate inputs."""

from __future__ import annotations

import math

import pytest

from stratal.operators import stats


def _corr(spark, pairs):
    df = spark.createDataFrame(pairs, "x double, y double")
    return stats.correlation(df, "x", "y").collect()[0]


def _t_p_value(r: float, n: int) -> float:
    """Two-sided p by the finite series for Student's t (Abramowitz and Stegun 26.7.3-4)."""
    df = n - 2
    t = r * math.sqrt(df / (1 - r * r))
    theta = math.atan(t / math.sqrt(df))
    if df == 1:
        a = 2 * theta / math.pi
    elif df % 2 == 1:
        s, term = math.cos(theta), math.cos(theta)
        for k in range(3, df, 2):
            term *= (k - 1) / k * math.cos(theta) ** 2
            s += term
        a = 2 / math.pi * (theta + math.sin(theta) * s)
    else:
        s, term = 1.0, 1.0
        for k in range(2, df, 2):
            term *= (k - 1) / k * math.cos(theta) ** 2
            s += term
        a = math.sin(theta) * s
    return 1 - a


def test_degenerate_inputs(spark):
    constant = _corr(spark, [(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)])
    assert constant.r is None and constant.p_value is None
    assert constant.interpretation == "Very weak or no relationship"
    one = _corr(spark, [(1.0, 2.0)])
    assert one.r is None and one.p_value is None
    two = _corr(spark, [(1.0, 2.0), (2.0, 5.0)])
    assert two.r == pytest.approx(1.0) and two.p_value == 1.0
    line = _corr(spark, [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, 8.0)])
    assert line.r == pytest.approx(1.0) and line.p_value == pytest.approx(0.0, abs=1e-12)


@pytest.mark.parametrize("n", [5, 8, 30])
def test_p_value_matches_series(spark, n):
    pairs = [(float(i), float((i * 7) % 5 + i * 0.3)) for i in range(n)]
    row = _corr(spark, pairs)
    assert row.p_value == pytest.approx(_t_p_value(row.r, n), abs=1e-9)


@pytest.mark.parametrize("r,label", [(0.8, "Very strong relationship"), (-0.6, "Strong relationship"),
                                     (0.4, "Moderate relationship"), (-0.2, "Weak relationship"),
                                     (0.19, "Very weak or no relationship")])
def test_strength_bands(spark, r, label):
    from pyspark.sql import functions as F

    from stratal.functions.stats import strength_label
    out = spark.range(1).select(strength_label(F.lit(r)).alias("s")).collect()[0].s
    assert out == label


def test_trend_and_ols_score(spark):
    df = spark.createDataFrame([("a", 1, 3), ("b", 2, 5), ("c", 3, 7), ("d", 4, 9)], "k string, x int, y int")
    out = {r.k: r for r in stats.trend(df, "x", "y", "k", 2, "fit").collect()}
    assert out["a"].slope == pytest.approx(2.0) and out["a"].intercept == pytest.approx(1.0)
    assert out["d"].fit == pytest.approx(9.0)
    assert {k for k, r in out.items() if r.is_top} == {"c", "d"}
    scored = stats.ols_score(df.where("x <= 2"), df.where("x > 2"), "x", "y").collect()[0]
    assert (scored.train_rows, scored.test_rows) == (2, 2)
    assert scored.test_rmse == pytest.approx(0.0, abs=1e-9)
    assert scored.baseline_rmse == pytest.approx(math.sqrt(((7 - 4) ** 2 + (9 - 4) ** 2) / 2))
