"""Structured Streaming jobs over a watched landing folder.

Every job reads files with a declared schema (no inference on a stream),
keeps its progress in a checkpoint folder, and writes through a sink that is
safe to replay:

* ``land_files``      - the file sink's commit log lands each file once;
* ``results_to_silver`` - each micro-batch is merged into the silver results
  table by key; the merge is idempotent, so a batch replayed after a restart
  changes nothing;
* ``live_positions`` / ``pit_stop_counts`` - stateful aggregations whose
  state lives in the checkpoint; each micro-batch upserts the groups it
  changed into a result table, keeping the most advanced state per key.

``available_now=True`` processes what is in the folder and stops, which is
how a scheduled job catches up; without it the query keeps running.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratal.operators import merge
from stratal.plans.racing import incremental
from stratal.sources.files import CSV_OPTIONS


def read_csv_stream(spark: SparkSession, folder: str, schema: T.StructType,
                    files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.options(**CSV_OPTIONS).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.csv(folder)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


@contextmanager
def _adaptive(spark: SparkSession) -> Iterator[None]:
    """Adaptive execution while a micro-batch is merged into its table.

    Spark turns it off for streams, whose state needs a fixed number of partitions, and then ignores the
    rebalancing before a write: every task leaves a small file in every bucket, and later merges read them all.
    The micro-batch's own plan is fixed before it is merged, so its state is not affected.
    """
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def land_files(spark: SparkSession, folder: str, schema: T.StructType, target: str,
               checkpoint: str, available_now: bool = True,
               files_per_batch: int | None = None) -> StreamingQuery:
    """Land CSV files arriving in ``folder`` into Parquet at ``target``, each file once."""
    stream = read_csv_stream(spark, folder, schema, files_per_batch)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", target))
    return _start(writer, available_now)


def results_to_silver(spark: SparkSession, folder: str, schema: T.StructType, table: str,
                      checkpoint: str, available_now: bool = True,
                      files_per_batch: int | None = None,
                      width: int = incremental.RESULT_BUCKET_WIDTH) -> StreamingQuery:
    """Keep the mergeable silver results table current from a results feed."""
    if not spark.catalog.tableExists(table):
        empty = spark.createDataFrame([], schema)
        incremental.create_silver_results(spark, table, empty, width)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with _adaptive(batch.sparkSession):
            incremental.merge_silver_results(batch.sparkSession, table, batch, width)

    stream = read_csv_stream(spark, folder, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


# Race ids grow with the calendar, so result tables keyed by race are range
# bucketed: a micro-batch rewrites only the buckets of the races it saw.
RACE_BUCKET_WIDTH = 1000


def _upsert_latest(table: str, keys: list[str], progress: list[str], bucket: merge.BucketFn):
    """foreachBatch function: upsert changed groups, keeping the most advanced state per key.

    ``progress`` columns only grow as a group sees more rows, so the row with
    the largest values is the latest; replaying a batch cannot move a key back.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ranked = batch.withColumn(merge.RANK, F.struct(*[(-F.col(c)).alias(c) for c in progress]))
        if not spark.catalog.tableExists(table):
            merge.create_bucketed(ranked.limit(0), table, keys, bucket)
        with _adaptive(spark):
            merge.merge_into(spark, table, ranked, keys, bucket, distinct_keys=True)

    return upsert


def live_positions(spark: SparkSession, folder: str, schema: T.StructType, table: str,
                   checkpoint: str, available_now: bool = True,
                   files_per_batch: int | None = None,
                   race_bucket_width: int = RACE_BUCKET_WIDTH) -> StreamingQuery:
    """Per car: latest lap seen, its running position, and the number of distinct laps seen.

    State per (raceId, driverId) is the set of laps seen (bounded by the laps
    of one race) and the latest (lap, position) pair, so repeats and late
    rows leave the result unchanged.
    """
    laps = read_csv_stream(spark, folder, schema, files_per_batch)
    board = laps.groupBy("raceId", "driverId").agg(
        F.max("lap").cast("int").alias("last_lap"),
        F.max(F.struct("lap", "position")).alias("_latest"),
        F.collect_set("lap").alias("_laps"))
    board = board.select("raceId", "driverId", "last_lap",
                         F.col("_latest.position").cast("int").alias("position"),
                         F.size("_laps").cast("bigint").alias("laps_seen"))
    writer = (board.writeStream.outputMode("update")
              .foreachBatch(_upsert_latest(table, ["raceId", "driverId"], ["laps_seen", "last_lap"],
                                           merge.range_buckets(race_bucket_width)))
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def pit_stop_counts(spark: SparkSession, folder: str, schema: T.StructType, table: str,
                    checkpoint: str, available_now: bool = True,
                    files_per_batch: int | None = None,
                    race_bucket_width: int = RACE_BUCKET_WIDTH) -> StreamingQuery:
    """Running number of stops and total stop time per race."""
    stops = read_csv_stream(spark, folder, schema, files_per_batch)
    counts = stops.groupBy("raceId").agg(F.count(F.lit(1)).alias("stops"),
                                         F.sum("milliseconds").cast("bigint").alias("total_ms"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_upsert_latest(table, ["raceId"], ["stops"], merge.range_buckets(race_bucket_width)))
              .option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def read_result(spark: SparkSession, table: str) -> DataFrame:
    """A stream's result table without the merge bookkeeping columns."""
    df = spark.table(table)
    return df.select(*[c for c in df.columns if c not in (merge.RANK, merge.BUCKET)])
