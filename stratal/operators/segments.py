"""Cutting series into stretches of steady level, exactly, by pruned dynamic programming.

The cost of a cut is the squared distance of all values from the mean of their stretch, plus a penalty for each stretch.
Working from the end of a series, the best cut from each place on follows from the best cuts from later places.  A
place that is already worse than a cut at the present one can never come first again and is dropped, so that most series need
few comparisons per value.  Short series are cut many at a time instead, with all their places compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Costs that differ by less are equal; sums of squares in double precision are off by far less.
SLACK = 1e-3
# Longest series that is cut together with others, and how many are.
SHORT, TOGETHER = 256, 512


def steady_stretches(values: np.ndarray, penalty: float) -> list[int]:
    """Where the stretches of the cheapest cut end, exclusively.

    Among equally cheap cuts the one with fewest stretches counts, then the one whose first differing stretch is longest.
    """
    n = len(values)
    # Sums from each place to the end, of values near zero so that squares keep their digits.
    x = values - np.rint(values.mean()) if n else values
    total, squares = (np.append(np.cumsum(v[::-1])[::-1], 0.0) for v in (x, x * x))
    cost, count, then = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        apart = squares[start] - squares[ends] - (total[start] - total[ends]) ** 2 / (ends - start)
        costs = apart + cost[ends]
        cheap = np.flatnonzero(costs <= costs.min() + SLACK)
        best = cheap[0] if len(cheap) == 1 else cheap[np.lexsort((-ends[cheap], count[ends[cheap]]))[0]]
        cost[start], count[start], then[start] = costs[best] + penalty, count[ends[best]] + 1, ends[best]
        ends = np.append(ends[costs <= cost[start] + SLACK], start)
    out, at = [], 0
    while at < n:
        at = int(then[at])
        out.append(at)
    return out


def _short_cuts(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(series, start, end) of every stretch of many short series, each cut as ``steady_stretches`` does."""
    longest, every = int(sizes.max()), np.arange(len(sizes))
    # Row k holds the k-th last value of each series, so that all series end in the same row.
    back = np.arange(longest)[:, None]
    held = back < sizes
    x = np.where(held, values[np.where(held, starts + sizes - 1 - back, 0)], 0.0)
    x = np.where(held, x - np.rint(x.sum(axis=0) / sizes), 0.0)
    total, squares = (np.concatenate([np.zeros((1, len(sizes))), np.cumsum(v, axis=0)]) for v in (x, x * x))
    cost = np.zeros((longest + 1, len(sizes)))
    count, then = np.zeros(cost.shape, np.int32), np.zeros(cost.shape, np.int32)
    for size in range(1, longest + 1):
        # The first stretch of the last ``size`` values leaves 0 to size - 1 of them.
        costs = (total[size] - total[:size]) ** 2
        costs /= -np.arange(size, 0, -1.0)[:, None]
        costs += squares[size] - squares[:size]
        costs += cost[:size]
        best = np.where(costs <= costs.min(axis=0) + SLACK, count[:size], longest + 1).argmin(axis=0)
        cost[size], count[size], then[size] = costs[best, every] + penalty, count[best, every] + 1, best
    found, left, open_ = [], sizes, every
    while len(open_):
        rest = then[left, open_]
        found.append((open_, sizes[open_] - left, sizes[open_] - rest))
        left, open_ = rest[rest > 0], open_[rest > 0]
    return tuple(np.concatenate(part) for part in zip(*found))


def cut_all(values: np.ndarray, sizes: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(series, start, end) of the stretches of series that follow one another in ``values``, in order."""
    starts, found = np.cumsum(sizes) - sizes, [(np.zeros(0, np.int64),) * 3]
    by_size = np.argsort(sizes, kind="stable")
    short = by_size[(sizes[by_size] > 0) & (sizes[by_size] <= SHORT)]
    for k in range(0, len(short), TOGETHER):
        some = short[k:k + TOGETHER]
        series, first, end = _short_cuts(values, starts[some], sizes[some], penalty)
        found.append((some[series], first, end))
    for one in np.flatnonzero(sizes > SHORT):
        ends = np.array(steady_stretches(values[starts[one]:starts[one] + sizes[one]], penalty))
        found.append((np.full(len(ends), one), np.append(0, ends[:-1]), ends))
    series, first, end = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((first, series))
    return series[order], first[order], end[order]


def stretches(rows: DataFrame, keys: list[str], position: str, value: str, penalty: float) -> DataFrame:
    """(keys, stretch, start, end, size, mean) for the series of every key, in order of ``position``.

    A key's series must fit in a task.  Rows without a position or value are left out.
    """
    series = (rows.where(F.col(position).isNotNull() & F.col(value).isNotNull()).groupBy(*keys)
              .agg(F.sort_array(F.collect_list(F.struct(F.col(position).alias("at"), F.col(value).cast("double").alias("value")))).alias("_s"))
              .select(*keys, F.col("_s.at").alias("_at"), F.col("_s.value").alias("_values")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("_values")
            values, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy().astype(np.int64)
            series, first, end = cut_all(values, sizes, penalty)
            # Stretches follow one another without gaps.
            means = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[series] + first) / (end - first) if len(series) else np.zeros(0)
            cuts = pa.StructArray.from_arrays([pa.array(first.astype(np.int32)), pa.array((end - 1).astype(np.int32)), pa.array(means)],
                                              ["first", "last", "mean"])
            offsets = np.searchsorted(series, np.arange(len(sizes) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*keys, "_at")), pa.ListArray.from_arrays(pa.array(offsets), cuts)],
                                             [*keys, "_at", "_cut"])

    part = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("mean", T.DoubleType())])
    schema = T.StructType([*series.drop("_values").schema.fields, T.StructField("_cut", T.ArrayType(part))])
    each = series.mapInArrow(cut, schema).select(*keys, "_at", F.posexplode("_cut").alias("_k", "_c"))
    return each.select(*keys, (F.col("_k") + 1).alias("stretch"), F.get("_at", F.col("_c.first")).alias("start"),
                       F.get("_at", F.col("_c.last")).alias("end"), (F.col("_c.last") - F.col("_c.first") + 1).cast("long").alias("size"),
                       F.col("_c.mean").alias("mean"))
