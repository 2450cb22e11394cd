"""Streaming jobs on small files written by the test, with stops and restarts."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from stratal.plans.racing import incremental
from stratal.plans.racing.jobs import fresh_layers
from stratal.streaming import jobs as streams

LAPS = T.StructType([T.StructField("raceId", T.LongType()), T.StructField("driverId", T.LongType()),
                     T.StructField("lap", T.IntegerType()), T.StructField("position", T.IntegerType()),
                     T.StructField("time", T.StringType()), T.StructField("milliseconds", T.LongType())])

# Invented lap rows: a repeated row, a late lap for race 1, and a NULL position on a last lap.
BATCHES = [
    "raceId,driverId,lap,position,time,milliseconds\n1,7,1,2,1:30.000,90000\n1,7,2,1,1:29.000,89000\n",
    "raceId,driverId,lap,position,time,milliseconds\n1,7,2,1,1:29.000,89000\n2,8,1,,1:31.500,91500\n",
    "raceId,driverId,lap,position,time,milliseconds\n1,7,3,3,1:35.000,95000\n2,8,2,,1:30.000,90000\n",
]


def _drop(folder: str, i: int) -> None:
    staging = os.path.join(os.path.dirname(folder), f"staging-{i}.csv")
    with open(staging, "w", encoding="utf-8") as fh:
        fh.write(BATCHES[i])
    os.replace(staging, os.path.join(folder, f"laps-{i}.csv"))


def test_landing_is_exactly_once_across_restarts(spark, tmp_dir):
    watched = os.path.join(tmp_dir, "watched")
    os.makedirs(watched)
    target, checkpoint = os.path.join(tmp_dir, "bronze"), os.path.join(tmp_dir, "ckpt")
    for i in range(3):
        _drop(watched, i)
        streams.land_files(spark, watched, LAPS, target, checkpoint).awaitTermination()
    # A restart with nothing new lands nothing.
    streams.land_files(spark, watched, LAPS, target, checkpoint).awaitTermination()
    assert spark.read.parquet(target).count() == 6


def test_live_board_and_pit_counts_survive_restarts(spark, tmp_dir):
    watched = os.path.join(tmp_dir, "watched")
    os.makedirs(watched)
    layers = fresh_layers(spark)
    table = f"{layers.gold}.board"
    for i in range(3):
        _drop(watched, i)
        streams.live_positions(spark, watched, LAPS, table, os.path.join(tmp_dir, "ckpt")).awaitTermination()
    board = {(r.raceId, r.driverId): (r.last_lap, r.position, r.laps_seen)
             for r in streams.read_result(spark, table).collect()}
    assert board == {(1, 7): (3, 3, 3), (2, 8): (2, None, 2)}


def test_micro_batches_write_whole_buckets(spark, tmp_dir):
    schema = T.StructType([T.StructField(c, T.LongType()) for c in ("raceId", "driverId", "stop", "milliseconds")])
    watched = os.path.join(tmp_dir, "watched")
    os.makedirs(watched)
    table = f"{fresh_layers(spark).gold}.stops"
    # Invented stops of 200 races, a missing race and a missing time; the second file repeats the first.
    text = "raceId,driverId,stop,milliseconds\n" + "".join(f"{race},7,1,{20000 + race}\n" for race in range(200)) + ",7,1,21000\n5,8,1,\n"
    for i in range(2):
        with open(os.path.join(tmp_dir, f"p{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
        os.replace(os.path.join(tmp_dir, f"p{i}.csv"), os.path.join(watched, f"stops-{i}.csv"))
        streams.pit_stop_counts(spark, watched, schema, table, os.path.join(tmp_dir, "ckpt")).awaitTermination()
        # One file for the bucket of all races, and one for rows without a race.
        assert len(spark.table(table).inputFiles()) == 2
    counts = {r.raceId: (r.stops, r.total_ms) for r in streams.read_result(spark, table).collect()}
    assert counts == {race: (2, 2 * (20000 + race)) for race in range(200)} | {5: (4, 40010), None: (2, 42000)}


def test_results_stream_merges_into_silver(spark, tmp_dir):
    schema = T.StructType([T.StructField("resultId", T.LongType()), T.StructField("position", T.StringType()),
                           T.StructField("points", T.DoubleType())])
    watched = os.path.join(tmp_dir, "watched")
    os.makedirs(watched)
    # Invented results: key 2 arrives twice with different points; key 3 is unclassified.
    files = ["resultId,position,points\n1,1,25.0\n2,2,18.0\n", "resultId,position,points\n2,2,12.0\n3,\\N,0.0\n"]
    layers = fresh_layers(spark)
    table = f"{layers.silver}.results"
    for i, text in enumerate(files):
        with open(os.path.join(tmp_dir, f"s{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
        os.replace(os.path.join(tmp_dir, f"s{i}.csv"), os.path.join(watched, f"r{i}.csv"))
        streams.results_to_silver(spark, watched, schema, table, os.path.join(tmp_dir, "ckpt")).awaitTermination()
    rows = {tuple(r) for r in incremental.read_silver(spark, table).drop("processed_date", "is_valid").collect()}
    assert rows == {("1", "1", "25.0"), ("2", "2", "12.0"), ("3", "DNF", "0.0")}
