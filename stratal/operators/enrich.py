"""Denormalisation: attach dimension attributes to fact rows.

A ``Lookup`` names a dimension, the join columns and the attributes to take
(with their output names).  Required lookups are inner joins, so facts whose
reference dangles are dropped; optional lookups are left joins and may
multiply rows when the dimension repeats a join key.  Join strategy is left
to Spark: dimensions that are small at run time are broadcast by adaptive
execution after their size is measured, large ones are shuffle-joined, and
skewed partitions are split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Lookup:
    table: DataFrame
    on: tuple[str, ...]
    take: Mapping[str, str]          # source column -> output name
    required: bool = True


def denormalize(fact: DataFrame, lookups: Sequence[Lookup],
                defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Join ``fact`` to each lookup in order; fill NULLs of ``defaults`` columns."""
    out = fact
    for lk in lookups:
        dim = lk.table.select(*lk.on, *[F.col(src).alias(dst) for src, dst in lk.take.items()])
        out = out.join(dim, list(lk.on), "inner" if lk.required else "left")
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})
    return out
