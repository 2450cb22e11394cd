"""The layered refresh of the racing feeds: landing folder to raw, bronze, silver and gold.

Each stage reads the stored output of the one before.  Raw is append-only,
bronze and silver are overwritten, and gold is published as a new version,
so a run stopped part-way can simply be started again: silver deduplicates
whatever raw holds, and gold only changes once a complete version exists.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratal.plans.racing.gold import GOLD_COLUMNS, GOLD_TABLE, race_results
from stratal.plans.racing.tables import GOLD_SOURCES, registry
from stratal.operators.clean import conform
from stratal.operators.merge import table_detail
from stratal.operators.windows import dealt, tasks_for
from stratal.plans.racing.audits import audit_all_layers
from stratal.sources import store
from stratal.sources.ingest import LandingReport, ingest_folder
from stratal.specs import Layers


def prepare_layers(spark: SparkSession, layers: Layers) -> None:
    """Create the four layer namespaces (with their storage locations) if absent."""
    for layer in layers.all():
        store.ensure_layer(spark, layer, layers.location(layer) if layers.root else None)


def land(spark: SparkSession, folder: str, layers: Layers, fmt: str = store.DEFAULT_FORMAT) -> LandingReport:
    return ingest_folder(spark, folder, layers.raw,
                         layers.location(layers.raw) if layers.root else None, fmt)


def promote_bronze(spark: SparkSession, layers: Layers, fmt: str = store.DEFAULT_FORMAT) -> list[str]:
    return store.promote_layer(spark, layers.raw, layers.bronze,
                               layers.location(layers.bronze) if layers.root else None, fmt)


def build_silver(spark: SparkSession, layers: Layers, include_standings: bool = False,
                 at: _dt.datetime | None = None, fmt: str = store.DEFAULT_FORMAT) -> list[str]:
    """Conform every registered bronze table into silver; unregistered tables are skipped."""
    reg = registry(include_standings)
    built = [n for n in store.permanent_tables(spark, layers.bronze) if n in reg]

    def build(name: str) -> None:
        spec = reg[name]
        rows = store.read(spark, layers.bronze, name)
        # Conforming sorts the rows that a task holds.  The laps of one car stay together, which shrinks files.
        rows = dealt(rows, tasks_for(rows), *spec.keys[:2])
        silver = conform(rows, spec.keys, spec.sentinels, at=at)
        store.overwrite(silver, layers.silver, name, fmt)

    store.for_each(built, build)
    return built


def build_gold(spark: SparkSession, layers: Layers, fmt: str = store.DEFAULT_FORMAT) -> DataFrame:
    """Publish the gold race-results table, sorted by date, and return it."""
    silver = {n: store.read(spark, layers.silver, n) for n in GOLD_SOURCES}
    location = layers.location(layers.gold) if layers.root else spark.conf.get("spark.sql.warehouse.dir")
    # The date comes first; the other columns let many rows of one date spread over tasks.
    store.publish(race_results(silver), layers.gold, GOLD_TABLE, location, fmt, sort_by=GOLD_COLUMNS)
    return store.read(spark, layers.gold, GOLD_TABLE)


def refresh(spark: SparkSession, folder: str, layers: Layers,
            at: _dt.datetime | None = None, include_standings: bool = False,
            fmt: str = store.DEFAULT_FORMAT) -> DataFrame:
    """Run the whole refresh on a landing folder and return the gold table.

    ``include_standings`` also builds silver for the two championship-standing feeds,
    and ``fmt`` is the table format of all layers.
    """
    prepare_layers(spark, layers)
    land(spark, folder, layers, fmt)
    promote_bronze(spark, layers, fmt)
    build_silver(spark, layers, include_standings, at, fmt)
    return build_gold(spark, layers, fmt)


def refresh_and_publish(spark: SparkSession, folder: str, layers: Layers, published: str, fmt: str = store.DEFAULT_FORMAT) -> DataFrame:
    """Refresh ``layers`` from a landing folder, audit them, and publish their gold table only if no check fails.

    Readers use the gold table of the layer ``published``.  Until the audit has passed it keeps its rows; then it is pointed at
    the audited files, which are not copied.  Returns the failed checks.
    """
    refresh(spark, folder, layers, fmt=fmt)
    failed = audit_all_layers(spark, layers).where("not passed and check_name <> 'all'")
    if failed.isEmpty():
        store.point_table(spark, published, GOLD_TABLE, table_detail(spark, f"{layers.gold}.{GOLD_TABLE}", "Location"), fmt)
    return failed


def stored_tables(spark: SparkSession, layers: Layers) -> DataFrame:
    """(layer, table_name, format, rows) of every stored table of the four layers."""
    frames = []
    for label, layer in zip(("raw", "bronze", "silver", "gold"), (layers.raw, layers.bronze, layers.silver, layers.gold)):
        names = store.permanent_tables(spark, layer)
        kinds = [(n, next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{n}").collect()
                          if r.col_name == "Provider").lower()) for n in names]
        formats = spark.createDataFrame(kinds, "table_name string, format string")
        frames.append(store.row_counts(spark, layer, names).join(F.broadcast(formats), "table_name")
                      .select(F.lit(label).alias("layer"), "table_name", "format", "rows"))
    return reduce(DataFrame.unionByName, frames)
