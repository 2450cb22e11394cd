"""The racing feeds: silver registry, relations and loading."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stratal.specs import SentinelRule, TableSpec

# An unclassified finish: a NULL or "\N" finishing position becomes DNF, but
# only in the column named exactly "position" of results and qualifying.
POSITION_RULE = SentinelRule(column="position")

# Tables registered for silver, with the key that silver deduplicates on.
RACING_TABLES: tuple[TableSpec, ...] = (
    TableSpec("circuits", ("circuitId",)),
    TableSpec("constructors", ("constructorId",)),
    TableSpec("drivers", ("driverId",)),
    TableSpec("lap_times", ("raceId", "driverId", "lap")),
    TableSpec("pit_stops", ("raceId", "driverId", "stop", "lap")),
    TableSpec("qualifying", ("qualifyId",), (POSITION_RULE,)),
    TableSpec("races", ("raceId",)),
    TableSpec("results", ("resultId",), (POSITION_RULE,)),
    TableSpec("seasons", ("year",)),
    TableSpec("sprint_results", ("resultId",)),
    TableSpec("status", ("statusId",)),
)

# Championship-standing feeds the source can also deliver; register them with
# ``registry(include_standings=True)`` when they are landed.
STANDINGS_TABLES: tuple[TableSpec, ...] = (
    TableSpec("constructor_standings", ("constructorStandingsId", "raceId", "constructorId")),
    TableSpec("driver_standings", ("driverStandingsId", "raceId", "driverId")),
)

SOURCE_TABLES: tuple[str, ...] = tuple(s.name for s in RACING_TABLES)

# Tables that feed the gold race-results table.
GOLD_SOURCES: tuple[str, ...] = ("results", "races", "circuits", "drivers", "constructors", "qualifying")

# Foreign keys: (child table, child column, parent table, parent column).
RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("results", "statusId", "status", "statusId"),
    ("sprint_results", "raceId", "races", "raceId"),
    ("sprint_results", "driverId", "drivers", "driverId"),
    ("sprint_results", "constructorId", "constructors", "constructorId"),
    ("sprint_results", "statusId", "status", "statusId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("races", "circuitId", "circuits", "circuitId"),
)


def registry(include_standings: bool = False) -> dict[str, TableSpec]:
    specs = RACING_TABLES + (STANDINGS_TABLES if include_standings else ())
    return {s.name: s for s in specs}


def spec(name: str) -> TableSpec:
    return registry(include_standings=True)[name]


def load(spark: SparkSession, folder: str, names: Iterable[str] = SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read ``{folder}/{name}.parquet`` for each table name."""
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names}


def load_one(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
