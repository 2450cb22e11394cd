"""Correlation, least-squares lines and their use on grouped data.

All statistics are global aggregates: each task folds its rows into the
co-moment buffers of the ``regr_*`` functions and only one buffer per task
is shuffled.  Fitted values are attached through a broadcast join with the
one-row fit, which has a proven size of one row.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratal.functions.stats import pearson_r, strength_label, student_t_p_value


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, Pearson's r, two-sided p-value and a strength label."""
    summary = df.agg(
        F.regr_count(F.col(y), F.col(x)).alias("n"),
        pearson_r(F.col(y).cast("double"), F.col(x).cast("double")).alias("r"),
    )
    return summary.select(
        "n", "r",
        student_t_p_value(F.col("r"), F.col("n")).alias("p_value"),
        strength_label(F.col("r")).alias("interpretation"),
    )


def line_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: slope and intercept of the least-squares line y = slope * x + intercept."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(F.regr_slope(yd, xd).alias("slope"), F.regr_intercept(yd, xd).alias("intercept"))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row (broadcast equi-join on a constant)."""
    tagged = one_row.withColumn("_one", F.lit(1))
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(tagged), "_one", "inner").drop("_one"))


def trend(df: DataFrame, x: str, y: str, key: str, top: int, fitted: str = "fitted") -> DataFrame:
    """Rows of ``df`` with the fitted line, fitted value and a flag on the ``top`` largest y.

    The leaders are taken by y descending, ties by ``key`` ascending.
    """
    fit = line_fit(df, x, y)
    leaders = (df.orderBy(F.col(y).desc(), F.col(key).asc()).limit(top)
               .select(key, F.lit(True).alias("is_top")))
    out = attach_one_row(df, fit)
    out = out.withColumn(fitted, F.col("slope") * F.col(x) + F.col("intercept"))
    out = out.join(F.broadcast(leaders), key, "left")
    return out.withColumn("is_top", F.coalesce(F.col("is_top"), F.lit(False)))


def ols_score(train: DataFrame, test: DataFrame, x: str, y: str) -> DataFrame:
    """Fit y on x on ``train`` and score on ``test``.

    One row: train_rows, test_rows, intercept, slope, test_rmse and the RMSE
    of predicting the training mean (baseline_rmse).
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    fit = train.agg(
        F.count(F.lit(1)).alias("train_rows"),
        F.regr_intercept(yd, xd).alias("intercept"),
        F.regr_slope(yd, xd).alias("slope"),
        F.avg(yd).alias("_mean"),
    )
    scored = attach_one_row(test, fit)
    pred = F.col("intercept") + F.col("slope") * xd
    errors = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(yd - pred, 2))).alias("test_rmse"),
        F.sqrt(F.avg(F.pow(yd - F.col("_mean"), 2))).alias("baseline_rmse"),
    )
    out = attach_one_row(fit, errors)
    return out.select("train_rows", "test_rows", "intercept", "slope", "test_rmse", "baseline_rmse")
