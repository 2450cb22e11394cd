"""Row validation: split rows into good ones and rejected ones with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ReferenceRule:
    """A row is bad when ``column`` matches no ``parent_column`` value of ``parent``."""

    reason: str
    column: str
    parent: DataFrame
    parent_column: str


@dataclass(frozen=True)
class ValueRule:
    """A row is bad when ``bad`` is true."""

    reason: str
    bad: Column


def with_reason(df: DataFrame, rules: Sequence[ReferenceRule | ValueRule],
                reason_col: str = "reason") -> DataFrame:
    """Add the first failing rule's reason (NULL for good rows), in rule order.

    Each reference rule is a left join with the parent's distinct key values
    carrying a marker; Spark broadcasts parents that are small at run time and
    shuffle-joins large ones.
    """
    out = df
    conditions = []
    for i, rule in enumerate(rules):
        if isinstance(rule, ReferenceRule):
            marker = f"_found{i}"
            keys = (rule.parent.select(F.col(rule.parent_column).alias(f"_ref{i}"))
                    .where(F.col(f"_ref{i}").isNotNull()).distinct()
                    .withColumn(marker, F.lit(True)))
            out = out.join(keys, out[rule.column] == keys[f"_ref{i}"], "left").drop(f"_ref{i}")
            conditions.append((rule.reason, F.col(marker).isNull()))
        else:
            conditions.append((rule.reason, rule.bad))
    reason = None
    for name, cond in conditions:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    markers = [f"_found{i}" for i, r in enumerate(rules) if isinstance(r, ReferenceRule)]
    return out.withColumn(reason_col, reason).drop(*markers)


def split_valid(df: DataFrame, rules: Sequence[ReferenceRule | ValueRule],
                reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(good rows with the original columns, bad rows with the reason column)."""
    checked = with_reason(df, rules, reason_col)
    good = checked.where(F.col(reason_col).isNull()).select(*df.columns)
    bad = checked.where(F.col(reason_col).isNotNull())
    return good, bad
