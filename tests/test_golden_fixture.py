"""The hand-sized golden fixture: gold table and every report on a few invented rows.

All names and values below are made up for the test.  Driver 1 and 6 are
namesakes, 2 and 3 collide when forename and surname are joined without a
separator, 4 has no nationality; result 1 is repeated, 9 points at a missing
driver, and 3, 5 and 11 are unclassified.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Row

from stratal.plans.racing import gold, reports

NA = "\\N"


@pytest.fixture(scope="module")
def tables(spark):
    drivers = spark.createDataFrame([
        (1, "Ada", "Stone", "Highland"), (2, "Jo", "Annlee", "Boreal"), (3, "JoAnn", "lee", "Boreal"),
        (4, "Kit", "Reed", None), (5, "Max", "Vale", "Coastal"), (6, "Ada", "Stone", "Highland"),
        (7, "Eli", "Frost", "Highland"),
    ], "driverId int, forename string, surname string, nationality string")
    constructors = spark.createDataFrame(
        [(1, "Arrow", "Highland"), (2, "Bolt", "Boreal"), (3, "Comet", NA)],
        "constructorId int, name string, nationality string")
    circuits = spark.createDataFrame(
        [(1, "North Ring", "Åby, East", "Norland"), (2, "South Loop", None, "Sudland")],
        "circuitId int, name string, location string, country string")
    races = spark.createDataFrame([
        (1, 1, "2020-03-01", "Spring GP"), (2, 2, "2020-09-06", "Autumn GP"),
        (3, 1, "2021-03-07", "Spring GP"), (4, 2, "2021-09-05", "Autumn GP"),
    ], "raceId int, circuitId int, date string, name string").selectExpr(
        "raceId", "circuitId", "cast(date as date) as date", "name")
    results = spark.createDataFrame([
        (1, 1, 1, 1, "1"), (1, 1, 1, 1, "1"), (2, 1, 2, 2, "2"), (3, 1, 5, 3, NA),
        (4, 2, 2, 2, "1"), (5, 2, 1, 1, None), (6, 2, 4, 3, "2"), (7, 3, 6, 1, "1"),
        (8, 3, 3, 2, "2"), (9, 3, 99, 1, "3"), (10, 4, 7, 1, "1"), (11, 4, 3, 2, NA),
    ], "resultId int, raceId int, driverId int, constructorId int, position string")
    qualifying = spark.createDataFrame(
        [(1, 1, 1, 1), (2, 1, 2, 2), (3, 2, 2, 1), (4, 2, 1, None), (5, 3, 3, 1)],
        "qualifyId int, raceId int, driverId int, position int")
    return {"drivers": drivers, "constructors": constructors, "circuits": circuits,
            "races": races, "results": results, "qualifying": qualifying}


@pytest.fixture(scope="module")
def gold_rows(tables):
    return gold.gold_from_tables(tables).cache()


def _counter(df, col):
    return Counter(r[0] for r in df.select(col).collect())


def test_gold_shape_and_labels(gold_rows):
    assert gold_rows.columns == list(gold.GOLD_COLUMNS)
    assert gold_rows.count() == 10
    assert _counter(gold_rows, "race_position") == Counter({"1": 4, "2": 3, "DNF": 3})
    assert _counter(gold_rows, "qualifying_position") == Counter({"1": 3, "2": 1, "DNF": 1, "Unknown": 5})
    assert _counter(gold_rows, "constructor_nationality")[NA] == 2
    assert _counter(gold_rows, "circuit_location")["Unknown"] == 5
    assert gold_rows.where("date is null or qualifying_position is null").count() == 0


def test_top_winners_and_qualifiers(gold_rows):
    winners = [(r.driver_name, r.wins) for r in reports.top_race_winners(gold_rows).collect()]
    assert winners == [("Ada Stone", 2), ("Eli Frost", 1), ("Jo Annlee", 1)]
    poles = [(r.driver_name, r.qualifying_wins) for r in reports.top_qualifiers(gold_rows).collect()]
    assert poles == [("Ada Stone", 1), ("Jo Annlee", 1), ("JoAnn lee", 1)]


def test_constructor_and_circuit_rates(gold_rows):
    rates = [tuple(r) for r in reports.constructor_win_rate(gold_rows).collect()]
    assert rates == [("Arrow", 2, 3, 1.5), ("Bolt", 2, 1, 0.5), ("Comet", 1, 0, 0.0)]
    dnf = [tuple(r) for r in reports.circuit_dnf_rate(gold_rows).collect()]
    assert dnf == [("South Loop", 5, 2, 0.4), ("North Ring", 5, 1, 0.2)]


def test_nationality_reports(gold_rows):
    profile = reports.nationality_stats(gold_rows)
    assert [tuple(r) for r in profile.collect()] == [
        ("Highland", 3, 2, 1.5), ("Boreal", 1, 1, 1.0), ("Coastal", 0, 1, 0.0), ("Unknown", 0, 1, 0.0)]
    corr = reports.nationality_correlation(profile).collect()[0]
    assert corr.n == 4
    assert corr.r == pytest.approx(0.942809, abs=1e-6)
    assert corr.p_value == pytest.approx(0.057191, abs=1e-6)
    assert corr.interpretation == "Very strong relationship"
    trend = {r.driver_nationality: r for r in reports.nationality_trend(profile).collect()}
    assert trend["Highland"].slope == pytest.approx(2.666667, abs=1e-6)
    assert trend["Highland"].intercept == pytest.approx(-2.333333, abs=1e-6)
    assert trend["Highland"].fitted_wins == pytest.approx(3.0)
    assert trend["Coastal"].fitted_wins == pytest.approx(0.333333, abs=1e-6)
    assert all(r.is_top for r in trend.values())
    leaders = [(r.driver_nationality, r.wins_per_driver) for r in reports.wins_per_driver(profile).collect()]
    assert leaders == [("Highland", 1.5), ("Boreal", 1.0)]


def test_two_qualifying_rows_repeat_a_gold_row(spark, tables):
    extra = spark.createDataFrame([Row(qualifyId=6, raceId=3, driverId=3, position=4)],
                                  tables["qualifying"].schema)
    t = dict(tables, qualifying=tables["qualifying"].unionByName(extra))
    g = gold.gold_from_tables(t)
    assert g.count() == 11
    assert g.where("race_name = 'Spring GP' and driver_forename = 'JoAnn'").count() == 2
