"""Stretches of steady level against a plain search without pruning, in exact fractions."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from fractions import Fraction

import duckdb
import numpy as np

from stratal.operators import segments
from stratal.operators.segments import cut_all, steady_stretches
from stratal.plans.racing import jobs


def plain_cut(values, penalty):
    n = len(values)
    best = {n: (Fraction(0), 0, ())}
    for start in range(n - 1, -1, -1):
        options, total, squares = [], 0, 0
        for end in range(start + 1, n + 1):
            total, squares = total + values[end - 1], squares + values[end - 1] ** 2
            cost, count, lengths = best[end]
            options.append((cost + squares - Fraction(total * total, end - start) + penalty, count + 1, (start - end, *lengths)))
        best[start] = min(options)
    at, out = 0, []
    for length in best[0][2]:
        at -= length
        out.append(at)
    return out


def test_cuts_equal_a_search_without_pruning():
    rng = random.Random(12)
    for _ in range(300):
        levels = [rng.choice([0, 10, 20, 60]) for _ in range(4)]
        values = [levels[k * 4 // 40] + rng.randint(-3, 3) * rng.choice([0, 1]) for k in range(rng.randint(0, 40))]
        assert steady_stretches(np.array(values, float), 50) == plain_cut(values, 50), values
    # Equally cheap cuts: one stretch of 0, 10 costs what two stretches do.
    assert steady_stretches(np.array([0.0, 10.0]), 50) == [2] == plain_cut([0, 10], 50)


def test_many_series_are_cut_like_single_ones(monkeypatch):
    rng = random.Random(5)
    series = [[rng.choice([0, 10, 20, 60]) + rng.randint(0, 3) for _ in range(rng.choice([0, 1, 2, 7, 30, 45]))] for _ in range(200)] + [[0, 10]]
    want = []
    for k, values in enumerate(series):
        ends = plain_cut(values, 50)
        want += [(k, a, b) for a, b in zip([0, *ends], ends)]
    single = []
    monkeypatch.setattr(segments, "SHORT", 40)
    monkeypatch.setattr(segments, "TOGETHER", 16)
    monkeypatch.setattr(segments, "steady_stretches", lambda values, penalty: single.append(len(values)) or steady_stretches(values, penalty))
    found = cut_all(np.array([v for values in series for v in values], float), np.array([len(v) for v in series]), 50)
    assert list(zip(*(part.tolist() for part in found))) == want
    # Only long series are cut one by one.
    assert set(single) == {45}


def test_pace_changes_of_every_car(spark, data_root):
    folder = os.path.join(data_root, "odd")
    laps, stops = defaultdict(dict), defaultdict(set)
    for race, driver, lap, ms in duckdb.sql(f"select raceId, driverId, lap, milliseconds from '{folder}/lap_times.parquet' where raceId % 4 = 0").fetchall():
        laps[race, driver][lap] = ms
    for race, driver, stop, lap in duckdb.sql(f"select raceId, driverId, stop, lap from '{folder}/pit_stops.parquet'").fetchall():
        stops[race, driver].add((stop, lap))
    want = []
    for car, times in laps.items():
        order = sorted(times)
        ends = plain_cut([times[k] for k in order], 10_000_000)
        for k, (a, b) in enumerate(zip([0, *ends], ends), 1):
            inside = {s for s, lap in stops[car] if order[a] <= lap <= order[b - 1]}
            want.append((*car, k, order[a], order[b - 1], b - a, round(sum(times[i] for i in order[a:b]) / (b - a), 3), len(inside)))
    got = [(*r[:6], round(r.mean_ms, 3), r.stops) for r in jobs.pace_changes(spark, folder).where("raceId % 4 = 0").collect()]
    assert len(want) > 30 and sorted(got) == sorted(want)
