"""Incremental maintenance of the silver results table, and validation of landed results.

The silver results table can be kept current by merging late batches instead
of rebuilding it: it is stored bucketed by ``resultid`` together with each
row's ranking on the original values, and a batch rewrites only the buckets
it touches (see ``stratal.operators.merge``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratal.functions.text import NA_TOKEN
from stratal.operators import merge, versions
from stratal.operators.clean import conform
from stratal.operators.validate import ReferenceRule, ValueRule, split_valid
from stratal.plans.racing.tables import registry
from stratal.sources import store

HIDDEN = (merge.RANK, merge.BUCKET)
# New results have neighbouring ids and so rewrite few buckets.  Late rows may lie
# anywhere in the id range and then rewrite every bucket they fall in.
RESULT_BUCKET_WIDTH = 100_000


def result_buckets(width: int = RESULT_BUCKET_WIDTH) -> merge.BucketFn:
    return merge.range_buckets(width)


def _silver_rows(batch: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    spec = registry()["results"]
    return conform(batch, spec.keys, spec.sentinels, at=at, keep_rank=True)


def create_silver_results(spark: SparkSession, table: str, batch: DataFrame,
                          width: int = RESULT_BUCKET_WIDTH) -> None:
    """Build the mergeable silver results table from a first batch of landed results."""
    merge.create_bucketed(_silver_rows(batch), table, ["resultid"], result_buckets(width))


def merge_silver_results(spark: SparkSession, table: str, batch: DataFrame,
                         width: int = RESULT_BUCKET_WIDTH) -> None:
    """Upsert a batch of landed results; replaying a batch changes nothing."""
    def restamp(df: DataFrame) -> DataFrame:
        return df.withColumn("processed_date", F.current_timestamp())

    merge.merge_into(spark, table, _silver_rows(batch), ["resultid"], result_buckets(width),
                     on_change=restamp)


def merge_results_history(spark: SparkSession, table: str, batch: DataFrame, number: int, width: int = RESULT_BUCKET_WIDTH) -> None:
    """Merge delivery ``number`` of landed results into the history of the silver results."""
    versions.merge_history(spark, table, _silver_rows(batch), number, ["resultid"], result_buckets(width),
                           distinct_keys=True)


def results_history(spark: SparkSession, table: str) -> DataFrame:
    """Every version of every silver result with the deliveries at which it was valid, without audit columns."""
    return versions.read_history(spark, table, ["resultid"], ignored=["processed_date", "is_valid"])


def read_silver(spark: SparkSession, table: str) -> DataFrame:
    """The silver columns of a mergeable table (ranking and bucket hidden)."""
    df = spark.table(table)
    return df.select(*[c for c in df.columns if c not in HIDDEN])


def quarantine_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame, status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed results into (good rows, bad rows with ``reason``).

    Reasons, first failing wins: unknown_race, unknown_driver,
    unknown_constructor, unknown_status, bad_position (not NULL, not the
    ``\\N`` token and not a positive whole number), bad_milliseconds (not
    the token and not a non-negative whole number).
    """
    position, ms = F.col("position"), F.col("milliseconds")
    bad_position = (position.isNotNull() & (position != F.lit(NA_TOKEN))
                    & ~(position.rlike(r"^[0-9]+$") & (position.try_cast("bigint") > 0)))
    bad_ms = F.coalesce(ms != F.lit(NA_TOKEN), F.lit(True)) & ~F.coalesce(ms.rlike(r"^[0-9]+$"), F.lit(False))
    rules = [
        ReferenceRule("unknown_race", "raceId", races, "raceId"),
        ReferenceRule("unknown_driver", "driverId", drivers, "driverId"),
        ReferenceRule("unknown_constructor", "constructorId", constructors, "constructorId"),
        ReferenceRule("unknown_status", "statusId", status, "statusId"),
        ValueRule("bad_position", bad_position),
        ValueRule("bad_milliseconds", bad_ms),
    ]
    return split_valid(results, rules)


def quarantine_job(spark: SparkSession, tables: dict[str, DataFrame], layer: str) -> DataFrame:
    """Write good results and quarantined results to ``layer``; return (resultId, reason) of bad rows."""
    good, bad = quarantine_results(tables["results"], tables["races"], tables["drivers"],
                                   tables["constructors"], tables["status"])
    store.overwrite(good, layer, "results")
    store.overwrite(bad, layer, "results_quarantine")
    return store.read(spark, layer, "results_quarantine").select("resultId", "reason")
