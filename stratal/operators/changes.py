"""Comparing two deliveries of a keyed feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratal.operators.clean import dedupe, resolve_columns


def change_capture(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that differ between two deliveries: ``insert``, ``delete`` or ``update``.

    Each side is first reduced to one survivor per key.  A key present on both
    sides is an update when any other column differs (NULL equals NULL).
    Unchanged keys give no row.  One full outer join on the key; no row is
    compared with any other key's rows.
    """
    key_cols = resolve_columns(new, keys)
    rest = [c for c in new.columns if c not in key_cols]
    o = dedupe(old, key_cols).select(*key_cols, F.struct(*rest).alias("_old"), F.lit(True).alias("_in_old"))
    n = dedupe(new, key_cols).select(*key_cols, F.struct(*rest).alias("_new"), F.lit(True).alias("_in_new"))
    joined = o.join(n, key_cols, "full_outer")
    change = (F.when(F.col("_in_old").isNull(), F.lit("insert"))
              .when(F.col("_in_new").isNull(), F.lit("delete"))
              .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("update")))
    return joined.select(*key_cols, change.alias("change")).where(F.col("change").isNotNull())
