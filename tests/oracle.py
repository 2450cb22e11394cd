"""Run reference SQL in DuckDB over parquet tables and compare with Spark output."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["circuits", "status", "seasons", "drivers", "constructors", "races", "results",
          "sprint_results", "qualifying", "lap_times", "pit_stops"]
STANDINGS = ["driver_standings", "constructor_standings"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES + STANDINGS:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def multiset(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, duck, places: int = 6) -> tuple[Counter, Counter]:
    a, b = multiset(spark_rows, places), multiset(duck, places)
    return a - b, b - a
