"""Runnable jobs over a folder of landed racing tables.

Each job takes a session and the folder holding one ``NAME.parquet`` per
feed, and returns a DataFrame.  Jobs that write layer tables create fresh,
uniquely named namespaces under the session's shared checkpoint directory,
so concurrent or repeated runs never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratal.functions.text import UNKNOWN
from stratal.operators import clean, quality
from stratal.operators.enrich import Lookup, denormalize
from stratal.plans.racing import analyses, audits, careers, features, incremental, models, reports
from stratal.plans.racing.gold import GOLD_COLUMNS, GOLD_TABLE, gold_from_tables, silver_tables
from stratal.plans.racing.refresh import build_gold, build_silver, prepare_layers, promote_bronze
from stratal.plans.racing.tables import (
    GOLD_SOURCES, POSITION_RULE, RELATIONS, SOURCE_TABLES, load, load_one, registry,
)
from stratal.session import run_token, scratch_dir
from stratal.sources import store
from stratal.sources.ingest import land_frames
from stratal.specs import Layers


def fresh_layers(spark: SparkSession) -> Layers:
    """Four new, empty layer namespaces for one run."""
    layers = Layers.under(scratch_dir(spark, "layers"), run_token())
    prepare_layers(spark, layers)
    return layers


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return gold_from_tables(load(spark, folder, GOLD_SOURCES))


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.nationality_stats(_gold(spark, folder))


# ---------------------------------------------------------------- layers

def bronze_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feeds into raw, then copy raw to bronze (twice, to show it replaces)."""
    layers = fresh_layers(spark)
    land_frames(spark, load(spark, folder), layers.raw)
    # A temporary view is not part of the raw layer and must not be copied.
    spark.table(f"{layers.raw}.status").createOrReplaceTempView(f"status_preview_{run_token()}")
    promote_bronze(spark, layers)
    names = promote_bronze(spark, layers)
    return store.row_counts(spark, layers.bronze, names, with_columns=True)


def _bronze_from_tables(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> Layers:
    """Fresh layers whose bronze tables are the delivered Parquet files themselves (no copy)."""
    layers = fresh_layers(spark)
    for name in names:
        store.attach_external(spark, layers.bronze, name, f"{folder.rstrip('/')}/{name}.parquet")
    return layers


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every registered silver table from bronze; report rows and columns."""
    layers = _bronze_from_tables(spark, folder)
    built = build_silver(spark, layers)
    return store.row_counts(spark, layers.silver, built, with_columns=True)


def silver_conform_results(spark: SparkSession, folder: str) -> DataFrame:
    """The silver results table, written and read back."""
    layers = fresh_layers(spark)
    spec = registry()["results"]
    silver = clean.conform(load_one(spark, folder, "results"), spec.keys, spec.sentinels)
    store.overwrite(silver, layers.silver, "results")
    return store.read(spark, layers.silver, "results")


def gold_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Raw to bronze to silver to the published gold table, read back."""
    layers = _bronze_from_tables(spark, folder, GOLD_SOURCES)
    build_silver(spark, layers)
    return build_gold(spark, layers)


def gold_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Gold stored partitioned by season; per-season row and win counts read back."""
    layers = fresh_layers(spark)
    season = F.substring("date", 1, 4).try_cast("int")
    gold = _gold(spark, folder).withColumn("season", season)
    store.publish(gold, layers.gold, f"{GOLD_TABLE}_by_season", layers.location(layers.gold),
                  partition_by=["season"], sort_by=["season", *GOLD_COLUMNS])
    stored = store.read(spark, layers.gold, f"{GOLD_TABLE}_by_season")
    return stored.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("race_position") == F.lit("1")).alias("wins"))


def gold_reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish gold, then write every report from one read of it."""
    layers = _bronze_from_tables(spark, folder, GOLD_SOURCES)
    build_silver(spark, layers)
    gold = build_gold(spark, layers)
    return reports.refresh_reports(spark, gold, layers.gold)


def table_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    layers = fresh_layers(spark)
    pit_stops = load_one(spark, folder, "pit_stops")
    store.overwrite(pit_stops, layers.bronze, "pit_stops")
    store.overwrite(pit_stops, layers.bronze, "pit_stops")
    return store.read(spark, layers.bronze, "pit_stops")


def raw_append(spark: SparkSession, folder: str) -> DataFrame:
    layers = fresh_layers(spark)
    lap_times = load_one(spark, folder, "lap_times")
    store.append(lap_times, layers.raw, "lap_times")
    store.append(lap_times, layers.raw, "lap_times")
    return store.read(spark, layers.raw, "lap_times")


# ---------------------------------------------------------------- cleaning

def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    return clean.fill_missing(load_one(spark, folder, "drivers"))


def recode_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    filled = clean.fill_missing(load_one(spark, folder, "results"), sentinels=[POSITION_RULE])
    return filled.select("resultId", "raceId", "driverId", "position", "positionText")


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_columns(load_one(spark, folder, "races"))


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedupe(load_one(spark, folder, "results"), ["resultId"])


def stamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    return clean.stamp(load_one(spark, folder, "constructors"))


def enrich_required(spark: SparkSession, folder: str) -> DataFrame:
    """Results with driver, constructor, race and circuit attributes; dangling references dropped."""
    t = load(spark, folder, ["results", "drivers", "constructors", "races", "circuits"])
    fact = t["results"].select("resultId", "raceId", "driverId", "constructorId", "position")
    out = denormalize(fact, [
        Lookup(t["drivers"], ("driverId",), {"forename": "forename", "surname": "surname",
                                            "nationality": "driver_nationality"}),
        Lookup(t["constructors"], ("constructorId",), {"name": "constructor_name",
                                                      "nationality": "constructor_nationality"}),
        Lookup(t["races"], ("raceId",), {"circuitId": "circuitId", "name": "race_name", "date": "date"}),
        Lookup(t["circuits"], ("circuitId",), {"name": "circuit_name", "country": "country"}),
    ])
    return out.select("resultId", "position", "forename", "surname", "driver_nationality",
                      "constructor_name", "constructor_nationality", "race_name", "date",
                      "circuit_name", "country")


def enrich_optional(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying place per result: the place as text, DNF without a place, Unknown without a row."""
    t = load(spark, folder, ["results", "qualifying"])
    q = t["qualifying"].select("raceId", "driverId", F.col("position").alias("_q"),
                               F.lit(True).alias("_matched"))
    out = t["results"].select("resultId", "raceId", "driverId").join(q, ["raceId", "driverId"], "left")
    place = (F.when(F.col("_matched").isNull(), F.lit(UNKNOWN))
             .when(F.col("_q").isNull(), F.lit("DNF"))
             .otherwise(F.col("_q").cast("string")))
    return out.select("resultId", "raceId", "driverId", place.alias("qualifying_position"))


# ---------------------------------------------------------------- reports

def top_race_winners(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_race_winners(_gold(spark, folder))


def top_qualifiers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_qualifiers(_gold(spark, folder))


def constructor_win_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.constructor_win_rate(_gold(spark, folder))


def circuit_dnf_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.circuit_dnf_rate(_gold(spark, folder))


def nationality_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _profile(spark, folder)


def nationality_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.nationality_correlation(_profile(spark, folder))


def nationality_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.nationality_trend(_profile(spark, folder))


def wins_per_driver(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wins_per_driver(_profile(spark, folder))


# ---------------------------------------------------------------- quality

def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)
    reg = registry()
    return quality.union_all([quality.unique_key(t[n], n, list(reg[n].keys)) for n in SOURCE_TABLES])


def check_placeholder_keys(spark: SparkSession, folder: str) -> DataFrame:
    silver = silver_tables(load(spark, folder))
    reg = registry()
    return quality.union_all([quality.placeholder_keys(silver[n], n, list(reg[n].silver_keys))
                              for n in SOURCE_TABLES])


def check_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return quality.no_nulls(_gold(spark, folder), GOLD_TABLE)


def check_order(spark: SparkSession, folder: str) -> DataFrame:
    return quality.union_all([
        quality.stored_order(load_one(spark, folder, "results"), "results", "resultId"),
        quality.stored_order(load_one(spark, folder, "lap_times"), "lap_times", "raceId"),
    ])


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)
    return quality.union_all([
        quality.orphans(t[child], col, t[parent], pcol, child, f"{col}->{parent}")
        for child, col, parent, pcol in RELATIONS])


def check_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)
    reg = registry()
    return quality.union_all([quality.duplicate_rows(t[n], n, list(reg[n].keys)) for n in SOURCE_TABLES])


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder)
    return quality.union_all([quality.profile(t[n], n) for n in SOURCE_TABLES])


def audit_silver(spark: SparkSession, folder: str) -> DataFrame:
    layers = _bronze_from_tables(spark, folder)
    build_silver(spark, layers)
    return audits.audit_silver(spark, layers.silver)


def audit_gold(spark: SparkSession, folder: str) -> DataFrame:
    layers = _bronze_from_tables(spark, folder, GOLD_SOURCES)
    build_silver(spark, layers)
    build_gold(spark, layers)
    return audits.audit_gold(spark, layers.gold)


# ---------------------------------------------------------------- analyses

def season_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["results", "races"])
    return analyses.season_driver_standings(t["results"], t["races"])


def season_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["results", "races"])
    return analyses.season_constructor_standings(t["results"], t["races"])


def season_winners(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["results", "races", "drivers"])
    return analyses.season_winners(t["results"], t["races"], t["drivers"])


def driver_points_progression(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["results", "races"])
    return analyses.driver_points_progression(t["results"], t["races"])


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["drivers", "results", "races"])
    return analyses.driver_career_summary(t["drivers"], t["results"], t["races"])


def grid_to_finish_gain(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.grid_to_finish_gain(load_one(spark, folder, "results"))


def retirement_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["results", "races", "status"])
    return analyses.retirement_reasons(t["results"], t["races"], t["status"])


def constructor_reliability(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["results", "races", "status"])
    return analyses.constructor_reliability(t["results"], t["races"], t["status"])


def circuit_usage_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["races", "circuits"])
    return analyses.circuit_usage_by_decade(t["races"], t["circuits"])


def qualifying_vs_race(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["qualifying", "results", "races"])
    return analyses.qualifying_vs_race(t["qualifying"], t["results"], t["races"])


def sprint_weekend_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["sprint_results", "results"])
    return analyses.sprint_weekend_summary(t["sprint_results"], t["results"])


def qualifying_duplicates_effect(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["results", "qualifying"])
    return analyses.qualifying_duplicates_effect(t["results"], t["qualifying"])


def race_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.race_time_parse(load_one(spark, folder, "results"))


def finish_from_grid_fit(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["results", "races"])
    return analyses.finish_from_grid_fit(t["results"], t["races"])


def qualifying_best_times(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.qualifying_best_times(load_one(spark, folder, "qualifying"))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.pit_stop_summary(load_one(spark, folder, "pit_stops"))


def stint_lengths(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["pit_stops", "results"])
    return analyses.stint_lengths(t["pit_stops"], t["results"])


def lap_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.lap_time_summary(load_one(spark, folder, "lap_times"))


def fastest_lap_per_race(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["lap_times", "drivers"])
    return analyses.fastest_lap_per_race(t["lap_times"], t["drivers"])


def circuit_lap_records(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["lap_times", "races", "circuits"])
    return analyses.circuit_lap_records(t["lap_times"], t["races"], t["circuits"])


def overtakes_per_race(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.overtakes_per_race(load_one(spark, folder, "lap_times"))


def laps_led(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.laps_led(load_one(spark, folder, "lap_times"))


def gap_to_leader(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.gap_to_leader(load_one(spark, folder, "lap_times"))


def lap_time_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.lap_time_outliers(load_one(spark, folder, "lap_times"))


def lap_time_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.lap_time_consistency(load_one(spark, folder, "lap_times"))


def lap_time_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.lap_time_quantiles_approx(load_one(spark, folder, "lap_times"))


def distinct_drivers_approx(spark: SparkSession, folder: str) -> DataFrame:
    t = load(spark, folder, ["results", "races"])
    return analyses.distinct_drivers_approx(t["results"], t["races"])


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validate landed results; good rows and quarantined rows go to separate tables."""
    layers = fresh_layers(spark)
    t = load(spark, folder, ["results", "races", "drivers", "constructors", "status"])
    return incremental.quarantine_job(spark, t, layers.bronze)


def teammate_components(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.teammate_components(load_one(spark, folder, "results"))


def driver_car_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Expected finishing place of each driver in an average car, and of each constructor."""
    return models.driver_car_effects(load_one(spark, folder, "results"))


def dnf_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out probability of an unclassified finish per entry (logistic regression)."""
    t = load(spark, folder, ["results", "races", "qualifying"])
    return models.dnf_risk(t["results"], t["races"], t["qualifying"])


def finish_position_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predicted finishing order per entry (linear regression)."""
    t = load(spark, folder, ["results", "qualifying", "races"])
    return models.finish_position(t["results"], t["qualifying"], t["races"])


def driver_pace_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers clustered by lap-time profile relative to race pace (k-means)."""
    t = load(spark, folder, ["lap_times", "results"])
    return models.pace_clusters(t["lap_times"], t["results"])


def constructor_nationality_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The nationality profile of the gold table, by constructor instead of driver."""
    return reports.constructor_nationality_stats(_gold(spark, folder))


# ---------------------------------------------------------------- careers and documents

def standings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Championship tables computed from results against the delivered ones."""
    names = ("results", "sprint_results", "races", "driver_standings", "constructor_standings")
    return careers.standings_reconciliation(**load(spark, folder, names))


def driver_team_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Each unbroken spell of a driver with one constructor."""
    return careers.driver_team_spells(**load(spark, folder, ("results", "races")))


def race_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One nested document per race."""
    names = ("races", "circuits", "results", "drivers", "constructors", "qualifying", "lap_times", "pit_stops")
    return careers.race_documents(**load(spark, folder, names))


def prerace_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standings, experience and form of each entry's driver before the race."""
    return features.prerace_features(**load(spark, folder, ("results", "races", "driver_standings")))


def pace_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of steady pace of every car in every race."""
    return features.pace_changes(**load(spark, folder, ("lap_times", "pit_stops")))


def driver_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Strength of every driver, from the finishing orders of all races."""
    return careers.driver_strength(load_one(spark, folder, "results"))


def discover_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every minimal set of columns that identifies the rows of a feed."""
    return audits.discover_keys(load(spark, folder))
