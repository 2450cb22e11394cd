"""Statistical expressions evaluated inside Spark aggregates.

Pearson's r is written with the ``regr_*`` aggregates so that a constant
column yields NULL instead of a division error, and the two-sided p-value of
r comes from the regularised incomplete beta function that ships with Spark
(Apache Commons Math), so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strength bands for |r|, strongest first, and the label below the last band.
STRENGTH_BANDS = [
    (0.8, "Very strong relationship"),
    (0.6, "Strong relationship"),
    (0.4, "Moderate relationship"),
    (0.2, "Weak relationship"),
]
WEAKEST_LABEL = "Very weak or no relationship"


def pearson_r(y: Column, x: Column) -> Column:
    """Aggregate: Pearson's r of the pairs where both values are non-NULL.

    NULL for fewer than two pairs or a constant side; clamped to [-1, 1]
    against rounding.
    """
    raw = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return (F.when(raw > 1.0, F.lit(1.0))
            .when(raw < -1.0, F.lit(-1.0))
            .otherwise(raw))


def student_t_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of Pearson's r under Student's t with n - 2 degrees of freedom.

    Equals I(1 - r^2; (n - 2) / 2, 1 / 2).  NULL when r is NULL, 1 when n = 2.
    """
    df = (n - F.lit(2)).cast("double")
    x = (F.lit(1.0) - r * r).cast("double")
    beta = F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        df / F.lit(2.0),
        F.lit(0.5),
    ).cast("double")
    return (F.when(r.isNull(), F.lit(None).cast("double"))
            .when(n <= 2, F.lit(1.0))
            .otherwise(beta))


def strength_label(r: Column) -> Column:
    """Verbal strength of a correlation by |r|; NULL falls into the weakest band."""
    expr = None
    for bound, label in STRENGTH_BANDS:
        cond = F.abs(r) >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(WEAKEST_LABEL))
