"""Column expressions built from Spark's native functions (no Python UDFs)."""

from stratal.functions.text import NA_TOKEN, UNKNOWN, DNF, as_text, is_atomic
from stratal.functions.times import clock_to_ms, gap_to_ms, lap_time_to_ms, race_time_to_ms
from stratal.functions.stats import (
    pearson_r,
    student_t_p_value,
    strength_label,
)

__all__ = [
    "NA_TOKEN", "UNKNOWN", "DNF", "as_text", "is_atomic",
    "clock_to_ms", "gap_to_ms", "lap_time_to_ms", "race_time_to_ms",
    "pearson_r", "student_t_p_value", "strength_label",
]
