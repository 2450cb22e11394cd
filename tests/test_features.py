"""History before each row and the features built on it, against plain listings of all earlier rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import oracle
from stratal.operators.history import with_history
from stratal.plans.racing import jobs, reference_sql


def test_history_equals_a_look_at_all_earlier_rows(spark):
    rng = random.Random(11)
    rows = [(k, at, rng.randint(0, 9), rng.choice([None, at * 10]), [at] * rng.randint(1, 7)) for k in ("a", "b") for at in rng.sample(range(200), 90)]
    df = spark.createDataFrame(rows, "k string, at int, n int, v int, many array<int>").withColumn("part", F.floor(F.col("at") / 16))
    got = with_history(df, ["k"], "at", "part", sums=["n"], latest=["v"], recent=["many"], keep=5)
    for r in got.collect():
        before = sorted(x for x in rows if x[0] == r.k and x[1] < r.at)
        values = [x[3] for x in before if x[3] is not None]
        assert (r.before_n, r.before_v) == (sum(x[2] for x in before), values[-1] if values else None)
        assert r.before_many == [i for x in before for i in x[4]][-5:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prerace_features_match_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    df = jobs.prerace_features(spark, folder)
    columns, expected = oracle.duck_rows(folder, reference_sql.PRERACE_FEATURES)
    assert df.columns == columns
    spark_only, duck_only = oracle.diff(df.collect(), expected)
    assert not spark_only and not duck_only, (list(spark_only)[:3], list(duck_only)[:3])
