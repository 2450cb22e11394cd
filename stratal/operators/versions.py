"""A table that keeps every past version of its rows, also when deliveries arrive late or twice.

Deliveries are numbered.  After delivery k, a key's row is the one that ranks first among all its rows from deliveries up to k.
The history therefore only stores, for every key, the rows that ranked before all of earlier deliveries, each with the
delivery that brought it.  A late delivery adds such a row between stored ones, which shortens the period before it, and removes
those that it outranks.  The outcome does not depend on the order of arrival.

The table is bucketed by key, like other tables that are merged.  Only buckets whose history changes are replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratal.operators.merge import BUCKET, RANK, BucketFn, hash_buckets, point_partitions, survivors, table_detail

FROM, TO = "valid_from", "valid_to"


def first_ranked(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that rank before all other rows of their key from the same and from earlier deliveries; one of equal rows."""
    earlier = Window.partitionBy(*keys).orderBy(FROM, RANK).rowsBetween(Window.unboundedPreceding, -1)
    before = rows.withColumn("_before", F.min(RANK).over(earlier))
    return before.where(F.col("_before").isNull() | (F.col(RANK) < F.col("_before"))).drop("_before")


def merge_history(spark: SparkSession, table: str, delivery: DataFrame, number: int, keys: Sequence[str],
                  bucket: BucketFn | None = None, fmt: str = "parquet", distinct_keys: bool = False) -> None:
    """Merge the rows of delivery ``number``, which hold their ranking ``_rank``, into the history; it is created if absent.

    ``distinct_keys`` says that no key comes twice in the delivery, which spares it another grouping.
    """
    # Repeats of a key collapse before the shuffle, so that a frequent key doesn't fill a task.
    single = delivery if distinct_keys else survivors(delivery, keys).select(*delivery.columns)
    rows = single.withColumn(FROM, F.lit(number)).withColumn(BUCKET, (bucket or hash_buckets())(keys))
    if not spark.catalog.tableExists(table):
        rows.hint("rebalance", F.col(BUCKET)).write.format(fmt).partitionBy(BUCKET).saveAsTable(table)
        return
    current = spark.table(table)
    rows = rows.select(*current.columns)
    # Buckets, which are limited in number, come to the driver.
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    stored = current.where(F.col(BUCKET).isin(touched))
    # The merged buckets are written once, and those that have changed take the place of the stored ones.
    version = f"{table_detail(spark, table, 'Location').rstrip('/')}/_v-{uuid.uuid4().hex[:12]}"
    provider = table_detail(spark, table, "Provider").lower()
    (first_ranked(stored.unionByName(rows), keys).hint("rebalance", F.col(BUCKET)).write
     .format(provider).partitionBy(BUCKET).save(version))
    merged = spark.read.format(provider).schema(current.schema).load(version)
    # A history changes only by gaining a row of this delivery; one that comes again adds none.
    of_delivery = F.col(FROM) == number
    known = stored.where(of_delivery).select(*[F.col(c).alias(f"_old_{c}") for c in (*keys, RANK)])
    same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in (*keys, RANK)]
    gained = merged.where(of_delivery).join(known, same, "left_anti")
    changed = sorted(r[0] for r in gained.select(BUCKET).distinct().collect())
    if changed:
        point_partitions(spark, table, BUCKET, version, changed)


def read_history(spark: SparkSession, table: str, keys: Sequence[str], ignored: Sequence[str] = ()) -> DataFrame:
    """All periods of all keys, with the first and the last delivery at which a row was valid; null if it still is.

    Successive rows that only differ in ``ignored`` columns or in values that cleaning makes equal form one period.
    """
    rows = spark.table(table).drop(RANK, BUCKET, *ignored)
    by_key = Window.partitionBy(*keys).orderBy(FROM)
    values = F.struct(*[c for c in rows.columns if c != FROM])
    distinct = rows.withColumn("_same", values.eqNullSafe(F.lag(values).over(by_key))).where(~F.col("_same")).drop("_same")
    return distinct.withColumn(TO, F.lead(FROM).over(by_key) - 1)


def as_of(history: DataFrame, number: int) -> DataFrame:
    """The rows as they stood after a delivery, one per key."""
    return history.where((F.col(FROM) <= number) & F.coalesce(F.col(TO) >= number, F.lit(True))).drop(FROM, TO)
