"""What the earlier rows of a key hold, added to every row: an as-of join that does not need a key's rows in one task.

A key may own a large share of all rows.  Its rows are therefore cut into buckets of the ordering column.  Windows only look back
inside a bucket, each bucket is summed up in one row, and a window over these few rows carries what was known at the end
of the earlier buckets into the later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _latest(values: Column, keep: int) -> Column:
    """The last ``keep`` elements of an array."""
    return F.slice(values, F.greatest(F.size(values) - keep + 1, F.lit(1)), keep)


def with_history(rows: DataFrame, keys: Sequence[str], order: str, bucket: str, sums: Sequence[str] = (), latest: Sequence[str] = (),
                 recent: Sequence[str] = (), keep: int = 5) -> DataFrame:
    """Add to every row what the rows of its keys with a smaller ``order`` hold.

    ``sums`` columns are added up (0 without earlier rows), ``latest`` columns give their last value that is not null, and
    ``recent`` columns, arrays with an element or more in every row, give the last ``keep`` elements of all.  The results are named
    ``before_`` and the column.  ``order`` has no ties within a key, and ``bucket`` never falls as it rises.  Rows with a null key have no
    history beyond their bucket.
    """
    def looking_back(position: str, by: list) -> dict[str, Column]:
        window = Window.partitionBy(*by).orderBy(position)
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        return ({c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in sums}
                | {c: F.last(c, ignorenulls=True).over(before) for c in latest}
                | {c: _latest(F.flatten(F.collect_list(c).over(window.rowsBetween(-keep, -1))), keep) for c in recent})

    summary = rows.groupBy(*keys, bucket).agg(
        *[F.sum(c).alias(c) for c in sums],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in latest],
        *[_latest(F.flatten(F.sort_array(F.collect_list(F.struct(F.col(order).alias("at"), F.col(c).alias("v")))).getField("v")), keep).alias(c)
          for c in recent])
    carried = summary.select(*keys, bucket, *[v.alias(f"_carried_{c}") for c, v in looking_back(bucket, list(keys)).items()])
    inside = rows.select("*", *[v.alias(f"_inside_{c}") for c, v in looking_back(order, [*keys, bucket]).items()])
    joined = inside.join(carried, [*keys, bucket], "left")

    def both(c: str) -> tuple[Column, Column]:
        return F.col(f"_inside_{c}"), F.col(f"_carried_{c}")

    out = {f"before_{c}": a + F.coalesce(b, F.lit(0)) for c in sums for a, b in [both(c)]}
    out |= {f"before_{c}": F.coalesce(*both(c)) for c in latest}
    out |= {f"before_{c}": _latest(F.concat(F.coalesce(b, F.slice(a, 1, 0)), a), keep) for c in recent for a, b in [both(c)]}
    return joined.select(*rows.columns, *[v.alias(n) for n, v in out.items()])
