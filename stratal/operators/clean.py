"""Cleaning operators of the silver layer.

* ``fill_missing``     - every scalar column to text, NULL to a label
* ``normalize_columns`` - lower-case column names, refusing collisions
* ``dedupe``           - one deterministic survivor per key
* ``stamp``            - processing time and validity flag
* ``conform``          - all of the above in the order the silver layer applies them

Deduplication is an aggregation (``min`` over a struct of the non-key values
ranked ascending with NULLs last), not a window: map-side partial aggregation collapses repeats of a hot key before
the shuffle, so a key holding a large share of rows never lands whole in one
task, and the survivor does not depend on file order or partitioning.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratal.functions.text import UNKNOWN, as_text, is_atomic
from stratal.specs import SentinelRule


_NATIVE_KEY_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DateType, T.BooleanType)


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    return True


def resolve_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Map names to the frame's columns, case-insensitively."""
    lookup = {c.lower(): c for c in df.columns}
    out = []
    for name in names:
        if name in df.columns:
            out.append(name)
        elif name.lower() in lookup:
            out.append(lookup[name.lower()])
        else:
            raise ValueError(f"column {name!r} not found among {df.columns}")
    return out


def filled_text(column: str, dtype: T.DataType, label: str = UNKNOWN,
                rule: SentinelRule | None = None) -> Column:
    """Text form of a column with NULL (and, under a rule, its tokens) replaced."""
    text = as_text(F.col(column), dtype)
    if rule is not None:
        return F.when(text.isNull() | text.isin(*rule.tokens), F.lit(rule.label)).otherwise(text)
    return F.coalesce(text, F.lit(label))


def fill_missing(df: DataFrame, label: str = UNKNOWN,
                 sentinels: Sequence[SentinelRule] = ()) -> DataFrame:
    """Turn every scalar column into text and replace NULL with ``label``.

    A column named exactly as a sentinel rule instead maps NULL and the rule's
    tokens to the rule's label.  The ``\\N`` token is otherwise left alone.
    Nested columns pass through unchanged.
    """
    rules = {r.column: r for r in sentinels}
    exprs = []
    for f in df.schema.fields:
        if is_atomic(f.dataType):
            exprs.append(filled_text(f.name, f.dataType, label, rules.get(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def lower_names(columns: Sequence[str]) -> list[str]:
    lowered = [c.lower() for c in columns]
    seen: dict[str, str] = {}
    for original, low in zip(columns, lowered):
        if low in seen:
            raise ValueError(
                f"columns {seen[low]!r} and {original!r} collide once lower-cased")
        seen[low] = original
    return lowered


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping order and values."""
    return df.toDF(*lower_names(df.columns))


def _ranking(columns: Sequence[str]) -> Column:
    """Struct that orders rows by the columns ascending, NULLs last."""
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key.

    The survivor is the smallest row by ``order`` (default: the orderable
    non-key columns in table order), ascending with NULLs last, so exact
    repeats collapse and the choice is independent of partitioning.  An empty
    key list returns the input.  NULL keys form one group.
    """
    if not keys:
        return df
    key_cols = resolve_columns(df, keys)
    rest = [c for c in df.columns if c not in key_cols]
    if not rest:
        return df.select(*key_cols).distinct().select(*df.columns)
    if order is None:
        order = [c for c in rest if _orderable(df.schema[c].dataType)]
    if list(order) == rest:
        # The ranking struct already holds every value: one min() carries each column once.
        best = df.groupBy(*key_cols).agg(F.min(_ranking(rest)).alias("_best"))
        return best.select(*[
            F.col(c) if c in key_cols else F.col("_best")[f"v{rest.index(c)}"].alias(c) for c in df.columns
        ])
    keep = F.struct(*[F.col(c) for c in rest])
    survivors = df.groupBy(*key_cols).agg(F.min_by(keep, _ranking(order)).alias("_keep"))
    return survivors.select(*[
        F.col(c) if c in key_cols else F.col("_keep")[c].alias(c) for c in df.columns
    ])


def deciding_columns(df: DataFrame, keys: Sequence[str], needed: Sequence[str]) -> DataFrame:
    """``df`` with only the columns that decide the ``needed`` ones when one row is kept per key.

    The survivor is the smallest row in table order, so its leading values are the smallest
    leading values: columns behind the last needed one change nothing and need no shuffle.
    If a needed column has no order, all columns stay.
    """
    key_cols, wanted = resolve_columns(df, keys), resolve_columns(df, needed)
    if not all(_orderable(df.schema[c].dataType) for c in wanted if c not in key_cols):
        return df
    ranked = [c for c in df.columns if c not in key_cols and _orderable(df.schema[c].dataType)]
    last = max((ranked.index(c) for c in wanted if c not in key_cols), default=-1)
    return df.select(*[c for c in df.columns if c in key_cols or c in ranked[:last + 1]])


def stamp(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Append ``processed_date`` (run time, or ``at``) and ``is_valid`` (true)."""
    when = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumns({"processed_date": when, "is_valid": F.lit(True)})


def conform(df: DataFrame, keys: Sequence[str], sentinels: Sequence[SentinelRule] = (),
            label: str = UNKNOWN, at: _dt.datetime | None = None,
            keep_rank: bool = False, keep_types: bool = False) -> DataFrame:
    """Silver form of a table.

    Every scalar column becomes text with the missing-value fill (sentinel
    rules first), names are lower-cased, one row is kept per *filled* key (the
    survivor is ranked on the original values), and the audit stamp is added.
    With ``keep_rank`` the survivor's ranking struct is kept as ``_rank`` so
    that later batches can be merged by the same rule.  With ``keep_types``
    only text columns and columns under a sentinel rule are filled; other
    columns keep their type (and their NULLs), so joins on numeric keys stay
    numeric.
    """
    names = lower_names(df.columns)
    rules = {r.column: r for r in sentinels}
    types = {f.name: f.dataType for f in df.schema.fields}

    def fill(col_name: str, source: Column | None = None) -> Column:
        dtype = types[col_name]
        if not is_atomic(dtype) or (keep_types and col_name not in rules
                                    and not isinstance(dtype, T.StringType)):
            return F.col(col_name) if source is None else source
        if source is None:
            return filled_text(col_name, dtype, label, rules.get(col_name))
        text = as_text(source, dtype)
        rule = rules.get(col_name)
        if rule is not None:
            return F.when(text.isNull() | text.isin(*rule.tokens), F.lit(rule.label)).otherwise(text)
        return F.coalesce(text, F.lit(label))

    key_cols = resolve_columns(df, keys) if keys else []
    if not key_cols:
        out = df.select(*[fill(c).alias(n) for c, n in zip(df.columns, names)])
        return stamp(out, at)

    rest = [c for c in df.columns if c not in key_cols]
    key_alias = {c: f"_key{i}" for i, c in enumerate(key_cols)}
    # Integer, date and boolean keys group on their native value: their text
    # form is one-to-one and NULL stays its own group, so the groups equal
    # those of the filled text key while hashing and sorting stay cheap.
    # Other keys group on the filled text, where NULL and "Unknown" merge.
    native = {c for c in key_cols if isinstance(types[c], _NATIVE_KEY_TYPES) and c not in rules}
    work = df.select(*[(F.col(c) if c in native else fill(c)).alias(key_alias[c]) for c in key_cols], *rest)

    def key_out(c: str) -> Column:
        return fill(c, F.col(key_alias[c])) if c in native else F.col(key_alias[c])

    if rest:
        order = [c for c in rest if _orderable(types[c])]
        rank = _ranking(order)
        if order == rest:
            # Every value sits in the ranking struct, so one min() yields the
            # survivor and its rank, carrying each column once.
            grouped = work.groupBy(*key_alias.values()).agg(F.min(rank).alias("_rank"))

            def value(c: str) -> Column:
                return F.col("_rank")[f"v{rest.index(c)}"]
        else:
            keep = F.struct(*[F.col(c) for c in rest])
            grouped = work.groupBy(*key_alias.values()).agg(
                F.min_by(keep, rank).alias("_keep"), F.min(rank).alias("_rank"))

            def value(c: str) -> Column:
                return F.col("_keep")[c]
        out = grouped.select(*[
            key_out(c).alias(n) if c in key_alias else fill(c, value(c)).alias(n)
            for c, n in zip(df.columns, names)
        ], *([F.col("_rank")] if keep_rank else []))
    else:
        out = work.distinct().select(*[key_out(c).alias(n) for c, n in zip(df.columns, names)])
    return stamp(out, at)
