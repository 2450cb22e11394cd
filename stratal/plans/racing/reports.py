"""The analyses of the gold race-results table.

Each function takes the gold DataFrame and returns the data behind one
chart or table.  A win is a gold row whose ``race_position`` is exactly
``'1'``; gold rows repeated by duplicate qualifying rows count each time.
``weight`` is the number of gold rows that a row stands for: 1 in gold itself, more in ``counted_groups``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratal.functions.text import DNF
from stratal.operators import metrics, stats
from stratal.operators.metrics import ONE, tally
from stratal.sources import store


def _win():
    return F.col("race_position") == F.lit("1")


def _with_name(df: DataFrame) -> DataFrame:
    return df.withColumn("driver_name",
                         F.concat(F.col("driver_forename"), F.lit(" "), F.col("driver_surname")))


def top_race_winners(gold: DataFrame, k: int = 5, weight: Column | int = ONE) -> DataFrame:
    """The k driver names with most wins (namesakes merge)."""
    top = metrics.top_by_count(gold, ["driver_forename", "driver_surname"], _win(), k, "wins", weight)
    return _with_name(top)


def top_qualifiers(gold: DataFrame, k: int = 5, weight: Column | int = ONE) -> DataFrame:
    """The k driver names with most first places in qualifying."""
    pole = F.col("qualifying_position") == F.lit("1")
    top = metrics.top_by_count(gold, ["driver_forename", "driver_surname"], pole, k, "qualifying_wins", weight)
    return _with_name(top)


def constructor_win_rate(gold: DataFrame, k: int = 5, weight: Column | int = ONE) -> DataFrame:
    """The k constructors with most wins per distinct season raced."""
    season = F.year(F.col("date").try_cast("date"))
    rates = metrics.rate_by_group(gold, ["constructor_name"], tally(_win(), weight),
                                  F.count_distinct(season), ("wins", "seasons_raced", "win_rate"))
    top = metrics.top_k(rates, "win_rate", k, ["constructor_name"])
    return top.select("constructor_name", "seasons_raced", "wins", "win_rate")


def circuit_dnf_rate(gold: DataFrame, k: int = 5, weight: Column | int = ONE) -> DataFrame:
    """The k circuits with the largest share of unclassified entries."""
    rates = metrics.rate_by_group(gold, ["circuit_name"],
                                  tally(F.col("race_position") == F.lit(DNF), weight),
                                  tally(F.lit(True), weight), ("dnfs", "total_races", "dnf_rate"))
    top = metrics.top_k(rates, "dnf_rate", k, ["circuit_name"])
    return top.select("circuit_name", "total_races", "dnfs", "dnf_rate")


def nationality_stats(gold: DataFrame, weight: Column | int = ONE) -> DataFrame:
    """Wins, distinct drivers (forename and surname joined without separator) and their ratio."""
    member = F.concat(F.col("driver_forename"), F.col("driver_surname"))
    return metrics.group_profile(gold, "driver_nationality", _win(), member, weight=weight)


def nationality_correlation(profile: DataFrame) -> DataFrame:
    """Correlation between drivers and wins over the nationality profile rows."""
    return stats.correlation(profile, "driver_count", "wins")


def nationality_trend(profile: DataFrame, top: int = 5) -> DataFrame:
    """Profile rows with the least-squares line of wins on driver count and leaders flagged."""
    out = stats.trend(profile, "driver_count", "wins", "driver_nationality", top, "fitted_wins")
    return out.select("driver_nationality", "wins", "driver_count", "wins_per_driver",
                      "slope", "intercept", "fitted_wins", "is_top").orderBy(
        F.col("wins").desc(), F.col("driver_nationality").asc())


def wins_per_driver(profile: DataFrame, k: int = 10) -> DataFrame:
    """The k nationalities with most wins, ordered by wins per driver."""
    return metrics.normalized_leaders(profile, "driver_nationality", "wins", "driver_count",
                                      "wins_per_driver", k, member_alias="total_drivers")


# The gold columns that tell groups apart in the reports on drivers, constructors and circuits.
REPORT_GROUPS = {
    "driver": ("driver_forename", "driver_surname", "driver_nationality", "race_position", "qualifying_position"),
    "constructor": ("constructor_name", "date", "race_position"),
    "circuit": ("circuit_name", "race_position"),
}


def counted_groups(gold: DataFrame) -> DataFrame:
    """Gold rows counted for all reports in one pass: ``subject``, gold's columns as far as they matter, and ``entries``.

    Dates are cut to the season, and places to first places and DNF.  So the result grows
    with the drivers, constructor seasons and circuits, not with the races.
    """
    place, start = F.col("race_position"), F.col("qualifying_position")
    columns = list(dict.fromkeys(c for group in REPORT_GROUPS.values() for c in group))
    rows = gold.withColumns({
        "date": F.trunc(F.col("date").try_cast("date"), "year").cast("string"),
        "race_position": F.when(place.isin("1", DNF), place), "qualifying_position": F.when(start == "1", start)})
    subject = F.when(F.grouping("driver_forename") == 0, "driver").when(F.grouping("constructor_name") == 0, "constructor")
    return (rows.groupingSets([list(group) for group in REPORT_GROUPS.values()], *columns)
            .agg(F.coalesce(subject, F.lit("circuit")).alias("subject"), F.count(F.lit(1)).alias("entries")))


def report_frames(groups: DataFrame) -> dict[str, DataFrame]:
    """Every report, keyed by report name, from the ``counted_groups`` of gold."""
    drivers, constructors, circuits = (groups.where(F.col("subject") == subject) for subject in REPORT_GROUPS)
    entries = F.col("entries")
    profile = nationality_stats(drivers, entries)
    return {
        "top_race_winners": top_race_winners(drivers, weight=entries),
        "top_qualifiers": top_qualifiers(drivers, weight=entries),
        "constructor_win_rate": constructor_win_rate(constructors, weight=entries),
        "circuit_dnf_rate": circuit_dnf_rate(circuits, weight=entries),
        "nationality_trend": nationality_trend(profile),
        "nationality_correlation": nationality_correlation(profile),
        "wins_per_driver": wins_per_driver(profile),
    }


def refresh_reports(spark: SparkSession, gold: DataFrame, layer: str) -> DataFrame:
    """Write every report table and return the rows of each.

    Gold is read once, to store its counted groups as table ``report_groups``; all reports come from those.
    """
    store.overwrite(counted_groups(gold), layer, "report_groups")
    frames = report_frames(store.read(spark, layer, "report_groups"))
    store.for_each(list(frames), lambda name: store.overwrite(frames[name], layer, name))
    return store.row_counts(spark, layer, list(frames), name_col="report_name")


def constructor_nationality_stats(gold: DataFrame) -> DataFrame:
    """Wins, distinct constructors and wins per constructor for every constructor nationality."""
    return metrics.group_profile(gold, "constructor_nationality", _win(), F.col("constructor_name"),
                                 names=("wins", "constructor_count", "wins_per_constructor"))
