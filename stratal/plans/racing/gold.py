"""Silver forms of the racing feeds and the gold race-results table."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratal.functions.text import UNKNOWN
from stratal.operators.clean import conform, deciding_columns
from stratal.operators.enrich import Lookup, denormalize
from stratal.plans.racing.tables import GOLD_SOURCES, registry

GOLD_TABLE = "race_results_by_date"

# The twelve gold columns, in stored order.
GOLD_COLUMNS: tuple[str, ...] = (
    "date", "race_name", "circuit_name", "circuit_location", "circuit_country",
    "driver_forename", "driver_surname", "driver_nationality",
    "constructor_name", "constructor_nationality", "race_position", "qualifying_position",
)

# Partition column of a gold table that is kept up to date season by season.
SEASON = "season"

# What the gold table uses of each source, besides its key.
GOLD_INPUTS: dict[str, tuple[str, ...]] = {
    "results": ("raceId", "driverId", "constructorId", "position"),
    "races": ("circuitId", "name", "date"),
    "circuits": ("name", "location", "country"),
    "drivers": ("forename", "surname", "nationality"),
    "constructors": ("name", "nationality"),
    "qualifying": ("raceId", "driverId", "position"),
}


def silver_table(name: str, df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Silver form of one registered racing table."""
    spec = registry(include_standings=True)[name]
    return conform(df, spec.keys, spec.sentinels, at=at)


def silver_tables(tables: Mapping[str, DataFrame], at: _dt.datetime | None = None) -> dict[str, DataFrame]:
    reg = registry(include_standings=True)
    return {n: silver_table(n, df, at) for n, df in tables.items() if n in reg}


def race_results(silver: Mapping[str, DataFrame], with_ids: bool = False) -> DataFrame:
    """Gold rows from the six silver tables (unsorted; the sink sorts by date), also naming their sources if ``with_ids``.

    Results whose driver, constructor, race or circuit is missing are dropped;
    each qualifying row of the same race and driver gives its own row, and a
    result without one gets ``Unknown``.
    """
    ids = ["resultid", "raceid", "qualifyid"] if with_ids else []
    fact = silver["results"].select(
        *ids[:1], "raceid", "driverid", "constructorid", F.col("position").alias("race_position"))
    lookups = [
        Lookup(silver["drivers"], ("driverid",),
               {"forename": "driver_forename", "surname": "driver_surname",
                "nationality": "driver_nationality"}),
        Lookup(silver["constructors"], ("constructorid",),
               {"name": "constructor_name", "nationality": "constructor_nationality"}),
        Lookup(silver["races"], ("raceid",),
               {"circuitid": "circuitid", "date": "date", "name": "race_name"}),
        Lookup(silver["circuits"], ("circuitid",),
               {"name": "circuit_name", "location": "circuit_location", "country": "circuit_country"}),
        Lookup(silver["qualifying"], ("raceid", "driverid"),
               {"position": "qualifying_position"} | {c: c for c in ids[2:]}, required=False),
    ]
    joined = denormalize(fact, lookups, defaults={c: UNKNOWN for c in GOLD_COLUMNS})
    return joined.select(*GOLD_COLUMNS, *ids)


def gold_from_tables(tables: Mapping[str, DataFrame], at: _dt.datetime | None = None) -> DataFrame:
    """Gold rows straight from landed tables (silver computed on the fly, as far as gold uses it)."""
    reg = registry()
    used = {n: deciding_columns(tables[n], reg[n].keys, GOLD_INPUTS[n]) for n in GOLD_SOURCES}
    return race_results(silver_tables(used, at))
