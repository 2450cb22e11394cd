"""Feature encodings that stay small as categories grow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratal.operators.stats import attach_one_row


def target_encode(train: DataFrame, frames: list[DataFrame], key: str, label: str,
                  out: str, smoothing: float = 20.0) -> list[DataFrame]:
    """Replace a category by the smoothed mean of ``label`` for it on ``train``.

    mean_k = (sum_k + smoothing * prior) / (n_k + smoothing); categories not
    seen in training get the prior.  The statistics are one grouped
    aggregate joined back by key, so no feature vector grows with the number
    of categories.
    """
    prior = train.agg(F.avg(F.col(label).cast("double")).alias("_prior"))
    stats = train.groupBy(key).agg(F.sum(F.col(label).cast("double")).alias("_s"),
                                   F.count(F.lit(1)).alias("_n"))
    encoded = attach_one_row(stats, prior).select(
        key, ((F.col("_s") + F.lit(smoothing) * F.col("_prior"))
              / (F.col("_n") + F.lit(smoothing))).alias(out))
    result = []
    for df in frames:
        joined = attach_one_row(df.join(encoded, key, "left"), prior)
        result.append(joined.withColumn(out, F.coalesce(F.col(out), F.col("_prior"))).drop("_prior"))
    return result
