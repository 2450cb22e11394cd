"""Parsing of the text durations found in the racing feeds.

All parsers return NULL for text of any other form, the ``\\N`` token included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lap and qualifying time: minutes, two-digit seconds, three-digit milliseconds.
LAP_TIME = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
# Winner's race time: hours, minutes, seconds and milliseconds.
RACE_TIME = r"^([0-9]+):([0-9]{2}):([0-9]{2})\.([0-9]{3})$"
# Gap to the winner: "+m:ss.mmm" or "+ss.mmm".
GAP_MIN = r"^\+([0-9]+):([0-9]{2})\.([0-9]{3})$"
GAP_SEC = r"^\+([0-9]+)\.([0-9]{3})$"
# Time of day "HH:MM:SS".
CLOCK = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("bigint")


def lap_time_to_ms(text: Column) -> Column:
    """``m:ss.mmm`` to milliseconds."""
    ms = (_group(text, LAP_TIME, 1) * 60000 + _group(text, LAP_TIME, 2) * 1000
          + _group(text, LAP_TIME, 3))
    return F.when(text.rlike(LAP_TIME), ms)


def race_time_to_ms(text: Column) -> Column:
    """``h:mm:ss.mmm`` to milliseconds."""
    ms = (_group(text, RACE_TIME, 1) * 3600000 + _group(text, RACE_TIME, 2) * 60000
          + _group(text, RACE_TIME, 3) * 1000 + _group(text, RACE_TIME, 4))
    return F.when(text.rlike(RACE_TIME), ms)


def gap_to_ms(text: Column) -> Column:
    """``+m:ss.mmm`` or ``+ss.mmm`` to the gap length in milliseconds."""
    minutes = (_group(text, GAP_MIN, 1) * 60000 + _group(text, GAP_MIN, 2) * 1000
               + _group(text, GAP_MIN, 3))
    seconds = _group(text, GAP_SEC, 1) * 1000 + _group(text, GAP_SEC, 2)
    return (F.when(text.rlike(GAP_MIN), minutes)
            .when(text.rlike(GAP_SEC), seconds))


def clock_to_ms(text: Column) -> Column:
    """Time of day ``HH:MM:SS`` to milliseconds after midnight."""
    ms = (_group(text, CLOCK, 1) * 3600000 + _group(text, CLOCK, 2) * 60000
          + _group(text, CLOCK, 3) * 1000)
    return F.when(text.rlike(CLOCK), ms)
