"""Grouped counts, rates, profiles and top-k reports.

Every operator returns a lazy DataFrame.  Top-k sorts by the measure and
then by the group columns, so ties at the cut-off are resolved the same way
on every run; Spark plans ``orderBy(...).limit(k)`` as a partial top-k per
task followed by a final merge of k rows per task.

Counting operators take a ``weight``, the number of rows that a row stands for,
so that they work on counted groups as on the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ONE = 1


def tally(where: Column, weight: Column | int = ONE) -> Column:
    """Aggregate: the number of rows that match ``where``."""
    return F.sum(F.when(where, weight).otherwise(0))


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str],
          nulls_last: bool = True) -> DataFrame:
    """The k rows with the largest ``measure``, ties broken by ``ties`` ascending."""
    m = F.col(measure).desc_nulls_last() if nulls_last else F.col(measure).desc()
    return df.orderBy(m, *[F.col(t).asc() for t in ties]).limit(k)


def top_by_count(df: DataFrame, keys: Sequence[str], where: Column, k: int,
                 measure: str = "count", weight: Column | int = ONE) -> DataFrame:
    """Count rows matching ``where`` per group and keep the k largest groups."""
    counts = df.where(where).groupBy(*keys).agg(tally(F.lit(True), weight).alias(measure))
    return top_k(counts, measure, k, keys)


def rate_by_group(df: DataFrame, keys: Sequence[str], numerator: Column,
                  denominator: Column, names: tuple[str, str, str]) -> DataFrame:
    """Per group: a numerator aggregate, a denominator aggregate and their ratio.

    The ratio is NULL when the denominator is 0.
    """
    num, den, ratio = names
    agg = df.groupBy(*keys).agg(numerator.alias(num), denominator.alias(den))
    return agg.withColumn(ratio, F.try_divide(F.col(num).cast("double"), F.col(den)))


def group_profile(df: DataFrame, key: str, hit: Column, member: Column,
                  names: tuple[str, str, str] = ("wins", "driver_count", "wins_per_driver"),
                  weight: Column | int = ONE) -> DataFrame:
    """Per group: matching rows, distinct members and matches per member.

    One aggregate replaces the join of two aggregates over the same table;
    groups without a match keep 0, groups without a member are dropped.
    Ordered by matches descending, then the key.
    """
    hits, members, ratio = names
    agg = df.groupBy(key).agg(
        tally(hit, weight).alias(hits),
        F.count_distinct(member).alias(members),
    )
    return (agg.where(F.col(members) > 0)
            .withColumn(ratio, F.try_divide(F.col(hits).cast("double"), F.col(members)))
            .orderBy(F.col(hits).desc(), F.col(key).asc()))


def normalized_leaders(profile: DataFrame, key: str, hits: str, members: str, ratio: str,
                       k: int, member_alias: str | None = None) -> DataFrame:
    """Take the k groups with most hits (at least one), then order them by the ratio."""
    leaders = top_k(profile.where(F.col(hits) > 0), hits, k, [key])
    cols = [key, hits, F.col(members).alias(member_alias or members), ratio]
    return leaders.select(*cols).orderBy(F.col(ratio).desc(), F.col(key).asc())
