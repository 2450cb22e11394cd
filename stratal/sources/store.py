"""Layer tables in the session catalog.

A layer is a catalog namespace with its own storage location.  Raw tables
are appended to (a rerun duplicates rows, by design), bronze and silver
tables are overwritten, and the gold table is *published*: written to a new
version folder and then pointed at, so readers never see a half-written
table.  Appended columns are matched by name, and a batch that the table's
types cannot hold without loss is rejected as a whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"
# Independent per-table writes are submitted as concurrent Spark jobs; the
# scheduler interleaves their tasks, so small tables do not wait for large ones.
# The session setting below overrides the default.
DEFAULT_PARALLEL_WRITES = 4
PARALLEL_WRITES_CONF = "spark.stratal.parallelWrites"


def parallel_writes() -> int:
    spark = SparkSession.getActiveSession()
    if spark is None:
        return DEFAULT_PARALLEL_WRITES
    return int(spark.conf.get(PARALLEL_WRITES_CONF, str(DEFAULT_PARALLEL_WRITES)))


def for_each(items: Iterable, action: Callable, workers: int | None = None) -> list:
    """Apply ``action`` to every item, running up to ``workers`` Spark jobs at once.

    ``workers`` defaults to the session's ``spark.stratal.parallelWrites``
    (4).  Results come back in input order; the first failure is raised after
    the others have finished.
    """
    workers = parallel_writes() if workers is None else workers
    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [action(i) for i in items]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(action, i) for i in items]
        return [f.result() for f in futures]


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_layer(spark: SparkSession, layer: str, location: str | None = None) -> None:
    """Create the layer namespace if it does not exist."""
    stmt = f"CREATE NAMESPACE IF NOT EXISTS {_quote(layer)}"
    if location:
        stmt += f" LOCATION '{location}'"
    spark.sql(stmt)


def table_exists(spark: SparkSession, layer: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{layer}.{table}")


_WHOLE_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 19}


def keeps_values(source: T.DataType, target: T.DataType) -> bool:
    """Whether every value of one simple type can be stored in another unchanged."""
    a, b = source.simpleString(), target.simpleString()
    if a == b or isinstance(source, T.NullType) or isinstance(target, T.StringType):
        return True
    if isinstance(target, T.DecimalType):
        whole = (source.precision - source.scale if isinstance(source, T.DecimalType) else _WHOLE_DIGITS.get(a, 99))
        return whole <= target.precision - target.scale and getattr(source, "scale", 0) <= target.scale
    if a in _WHOLE_DIGITS and b in _WHOLE_DIGITS:
        return _WHOLE_DIGITS[a] <= _WHOLE_DIGITS[b]
    return (a, b) in {("float", "double"), ("int", "double"), ("smallint", "double"), ("tinyint", "double"),
                      ("smallint", "float"), ("tinyint", "float"), ("date", "timestamp"), ("date", "timestamp_ntz")}


def append(df: DataFrame, layer: str, table: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Append rows, creating the table if absent.  Columns are matched by name.

    Raises ``ValueError`` and writes nothing if a column's values might not fit the table's type.
    """
    if table_exists(df.sparkSession, layer, table):
        held = {f.name.lower(): f.dataType for f in read(df.sparkSession, layer, table).schema.fields}
        lossy = [f"{f.name} ({f.dataType.simpleString()} into {held[f.name.lower()].simpleString()})"
                 for f in df.schema.fields if f.name.lower() in held
                 and not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
                 and not keeps_values(f.dataType, held[f.name.lower()])]
        if lossy:
            raise ValueError(f"{layer}.{table} cannot hold these columns without loss: {', '.join(lossy)}")
    df.write.format(fmt).mode("append").saveAsTable(f"{layer}.{table}")


def overwrite(df: DataFrame, layer: str, table: str, fmt: str = DEFAULT_FORMAT,
              partition_by: Sequence[str] = ()) -> None:
    """Replace a table's contents (and schema)."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{layer}.{table}")


def attach_external(spark: SparkSession, layer: str, table: str, path: str,
                    fmt: str = DEFAULT_FORMAT) -> None:
    """Register existing files as a read-only table of a layer, without copying them.

    Used when a layer's input already exists as files (for example delivered
    Parquet treated as bronze).  The table is external: dropping it leaves
    the files, and it must not be the target of an overwrite.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(layer)}.{_quote(table)} USING {fmt} LOCATION '{path}'")


def read(spark: SparkSession, layer: str, table: str) -> DataFrame:
    return spark.table(f"{layer}.{table}")


def snapshot(spark: SparkSession, source: str, target: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Copy a table unchanged (duplicates included), replacing the target."""
    spark.table(source).write.format(fmt).mode("overwrite").saveAsTable(target)


def permanent_tables(spark: SparkSession, layer: str) -> list[str]:
    """Names of the non-temporary tables of a layer, sorted; none if the layer does not exist."""
    if not spark.catalog.databaseExists(layer):
        return []
    return sorted(t.name for t in spark.catalog.listTables(layer) if not t.isTemporary)


def promote_layer(spark: SparkSession, source_layer: str, target_layer: str,
                  location: str | None = None, fmt: str = DEFAULT_FORMAT) -> list[str]:
    """Snapshot every non-temporary table of one layer into another."""
    ensure_layer(spark, target_layer, location)
    names = permanent_tables(spark, source_layer)
    for_each(names, lambda n: snapshot(spark, f"{source_layer}.{n}", f"{target_layer}.{n}", fmt))
    return names


def publish(df: DataFrame, layer: str, table: str, layer_location: str,
            fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] = (),
            sort_by: Sequence[str] = ()) -> str:
    """Write a new version of a table, then point the catalog entry at it.

    The data is complete on storage before the existing entry is re-pointed in
    one catalog change, so a failure at any step leaves the previous version readable.
    (Only a version with other columns is dropped and created anew.)  A partitioned
    version is published as a view of its folder, whose partitions Spark finds by
    itself.  ``sort_by`` range-partitions and sorts the rows, so files hold consecutive
    ranges; name enough columns that no single value of the first fills a partition.
    Earlier version folders are kept; retention is left to the operator.
    Returns the version's path.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(f"{layer}.{table}"):
        kind = spark.catalog.getTable(f"{layer}.{table}").tableType
        if kind == "MANAGED":
            # Dropping a managed table would delete files this call did not write.
            raise ValueError(f"{layer}.{table} is a managed table; publish only replaces published tables")
    version = f"{layer_location.rstrip('/')}/{table}/v-{uuid.uuid4().hex[:12]}"
    out = df.orderBy(*sort_by) if sort_by else df
    writer = out.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    name = f"{_quote(layer)}.{_quote(table)}"
    if partition_by:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {fmt}.`{version}`")
        return version
    point_table(spark, layer, table, version, fmt)
    return version


def point_table(spark: SparkSession, layer: str, table: str, version: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Make a published table read the complete files of ``version``, in one catalog change if its columns stay the same."""
    name = f"{_quote(layer)}.{_quote(table)}"
    written = spark.read.format(fmt).load(version).schema.simpleString()
    if table_exists(spark, layer, table):
        if spark.table(f"{layer}.{table}").schema.simpleString() == written:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
            spark.catalog.refreshTable(f"{layer}.{table}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{version}'")


def row_counts(spark: SparkSession, layer: str, tables: Sequence[str],
               name_col: str = "table_name", rows_col: str = "rows",
               with_columns: bool = False) -> DataFrame:
    """One row per table with its row count (and column count), planned as one job."""
    parts = []
    for t in tables:
        df = spark.table(f"{layer}.{t}")
        extra = [F.lit(len(df.columns)).cast("int").alias("columns")] if with_columns else []
        parts.append(df.agg(F.count(F.lit(1)).alias(rows_col))
                     .select(F.lit(t).alias(name_col), F.col(rows_col), *extra))
    if not parts:
        schema = f"{name_col} string, {rows_col} bigint" + (", columns int" if with_columns else "")
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
