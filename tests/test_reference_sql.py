"""Each racing job against its reference SQL, run by DuckDB on the same tables.

Runs on the smallest scale and on the copy of the tables that holds NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

import oracle
from stratal.plans.racing import jobs, reference_sql

CASES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    df = getattr(jobs, name)(spark, folder)
    rows = df.collect()
    columns, expected = oracle.duck_rows(folder, reference_sql.all_queries()[name])
    assert df.columns == columns
    spark_only, duck_only = oracle.diff(rows, expected)
    assert not spark_only and not duck_only, (list(spark_only.items())[:3], list(duck_only.items())[:3])


@pytest.mark.parametrize("name", sorted(reference_sql.layer_queries()))
def test_layer_job_matches_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(spark, folder)
    columns, expected = oracle.duck_rows(folder, reference_sql.layer_queries()[name])
    assert df.columns == columns
    spark_only, duck_only = oracle.diff(df.collect(), expected)
    assert not spark_only and not duck_only
