"""Text conversion and the missing-value labels used across the layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Missing-value vocabulary of the source files and the silver layer:
# the two-character file token for "no value", the default fill label,
# and the label for an unclassified finishing position.
NA_TOKEN = "\\N"
UNKNOWN = "Unknown"
DNF = "DNF"


def is_atomic(dtype: T.DataType) -> bool:
    """True for scalar types that have a text form; nested types pass through."""
    return not isinstance(dtype, (T.StructType, T.ArrayType, T.MapType, T.BinaryType))


def as_text(column: Column | str, dtype: T.DataType) -> Column:
    """Render a scalar column as text.

    Integers become decimal digits, doubles Spark's shortest decimal form
    (``25.0``), dates ``yyyy-MM-dd``; strings are unchanged.  NULL stays NULL.
    """
    c = F.col(column) if isinstance(column, str) else column
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")
