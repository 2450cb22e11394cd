"""Ordered computations that stay bounded when one group is very large.

Spark evaluates a window partition inside one task, so a running total over
a group that holds a large share of the data would be computed by a single
task.  ``chunked_running_sum`` splits each group into chunks of an ordering
column, sums each chunk, turns the (few) chunk sums into offsets, and then
only needs windows of one chunk.  ``dense_rank_by_levels`` ranks groups
through their distinct score levels, which are far fewer than the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a running-sum window never exceed one chunk of the ordering column.
DEFAULT_CHUNK = 4096
# Narrow rows that one task sorts or hashes at once, in a few hundred megabytes.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks should share the rows of a stored table."""
    return table.count() // ROWS_PER_TASK + 1


def dealt(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``rows`` hash-partitioned by ``keys`` into ``tasks`` partitions; unchanged if there are no more tasks than cores.

    Spark joins partitions by their compressed size, and narrow sorted rows shrink so well that many millions of them would
    meet in one task.  A number given by rows keeps a task's memory the same however large the table is.
    """
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def chunked_running_sum(df: DataFrame, partition: Sequence[str], order: Sequence[str],
                        position: str, value: str, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same partition ordered at or before this one.

    ``order`` ties share the same total (range frame).  ``position`` is an
    integer column that increases with ``order`` (for example a round
    number); it decides the chunks.
    """
    d = df.withColumn("_chunk", F.floor(F.col(position) / F.lit(chunk)))
    sums = d.groupBy(*partition, "_chunk").agg(F.sum(value).alias("_chunk_sum"))
    w_chunks = (Window.partitionBy(*partition).orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select(*partition, "_chunk",
                          F.coalesce(F.sum("_chunk_sum").over(w_chunks), F.lit(0)).alias("_offset"))
    # An ordered window's default frame runs from the start to the current
    # row's last peer, so rows tied on ``order`` share one total.
    w_rows = Window.partitionBy(*partition, "_chunk").orderBy(*order)
    within = d.withColumn("_within", F.sum(value).over(w_rows))
    joined = within.join(offsets, [*partition, "_chunk"], "left")
    return joined.withColumn(out, F.col("_within") + F.coalesce(F.col("_offset"), F.lit(0))) \
        .drop("_chunk", "_within", "_offset")


def rank_by_levels(df: DataFrame, partition: Sequence[str], scores: Sequence[Column | str],
                   score_names: Sequence[str], out: str = "rank") -> DataFrame:
    """Competition rank: 1 + number of rows in the partition with a strictly better score.

    ``scores`` are sort expressions (e.g. ``F.col('points').desc()``) over
    the columns ``score_names``.  Rows are first reduced to distinct score
    levels with their counts, the levels are ranked, and the rank is joined
    back, so a partition with many rows only costs a window over its levels.
    """
    levels = df.groupBy(*partition, *score_names).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition).orderBy(*scores).rowsBetween(Window.unboundedPreceding, -1)
    ranked = levels.select(*partition, *score_names,
                           (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(out))
    keys = [*partition, *score_names]
    ranked = ranked.toDF(*[f"_r_{c}" if c in keys else c for c in ranked.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys]
    return df.join(ranked, cond, "left").drop(*[f"_r_{c}" for c in keys])
