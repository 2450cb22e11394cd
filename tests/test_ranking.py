"""Strengths from finishing orders against a plain fit that goes through every place of every race."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stratal.operators.ranking import order_strengths
from stratal.plans.racing.careers import driver_strength


def plain_strengths(races: dict[int, list[int]]) -> dict[int, float]:
    who = sorted({d for order in races.values() for d in order})
    w = dict.fromkeys(who, 1.0)
    for _ in range(4000):
        won, chances = dict.fromkeys(who, 1.0), {d: 2 / (w[d] + 1) for d in who}
        for order in races.values():
            for k, d in enumerate(order[:-1]):
                won[d] += 1
                for other in order[k:]:
                    chances[other] += 1 / sum(w[o] for o in order[k:])
        new = {d: won[d] / chances[d] for d in who}
        if max(abs(np.log(new[d] / w[d])) for d in who) < 1e-9:
            break
        w = new
    return w


def test_strengths_equal_a_plain_fit(spark):
    rng = random.Random(3)
    races = {r: sorted(rng.sample(range(12), rng.randint(2, 7)), key=lambda d: d + rng.gauss(0, 4)) for r in range(40)}
    races |= {100: [50, 51], 101: [50, 51], 102: [60]}  # a pair that met nobody else, and someone who raced alone
    rows = [(r, d, k) for r, order in races.items() for k, d in enumerate(order)]
    got = {x.who: x for x in order_strengths(spark.createDataFrame(rows, "race int, who int, k int"), "race", "who", "k").collect()}
    expected = plain_strengths(races)
    assert {d: got[d].strength for d in got} == pytest.approx(expected, rel=0.01)
    assert got[60].strength == pytest.approx(1)
    assert {d: got[d].races for d in got} == {d: sum(d in order for order in races.values()) for d in expected}


def test_no_orders_give_no_strengths(spark):
    df = order_strengths(spark.createDataFrame([], "race int, who int, k int"), "race", "who", "k")
    assert df.columns == ["who", "strength", "races"] and not df.count()


def test_best_result_of_a_driver_counts(spark):
    # Results made up for the test: driver 1 is listed twice in the race and first by the better one.
    rows = [(1, 7, 1, 1), (2, 7, 2, 2), (3, 7, 1, 3), (3, 7, 1, 3)]
    got = {r.driverId: r for r in driver_strength(spark.createDataFrame(rows, "resultId long, raceId long, driverId long, positionOrder int")).collect()}
    assert got[1].races == 1 and got[1].strength > 1 > got[2].strength
    assert got[1].strength * got[2].strength == pytest.approx(1, rel=0.01)


def test_remembered_passes_are_not_broadcast(spark, monkeypatch):
    frame, plans = type(spark.range(1)), []
    observe = frame.observe

    def noted(self, *args):
        plans.append(self._jdf.queryExecution().sparkPlan().toString())
        return observe(self, *args)

    monkeypatch.setattr(frame, "observe", noted)
    orders = spark.createDataFrame([(1, 1, 1), (1, 2, 2), (2, 2, 1), (2, 1, 2)], "race int, who int, place int")
    assert order_strengths(orders, "race", "who", "place").count() == 2
    # The first join in a plan is its last: the sums of a pass meet the strengths before it.
    assert plans and all(plan[:plan.index("Join")].endswith("SortMerge") for plan in plans)
