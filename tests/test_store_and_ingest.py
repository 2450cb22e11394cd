"""Layer tables and folder ingestion on small files written by the tests."""

from __future__ import annotations

import os

import pytest

from stratal.plans.racing.jobs import fresh_layers
from stratal.sources import store


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_append_doubles_and_overwrite_replaces(spark):
    layers = fresh_layers(spark)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    store.append(df, layers.raw, "t")
    store.append(df.select("v", "id"), layers.raw, "t")
    assert store.read(spark, layers.raw, "t").count() == 4
    store.overwrite(df, layers.bronze, "t")
    store.overwrite(df, layers.bronze, "t")
    assert store.read(spark, layers.bronze, "t").count() == 2


def test_incompatible_append_is_rejected(spark):
    layers = fresh_layers(spark)
    store.append(spark.createDataFrame([(1,)], "id bigint"), layers.raw, "t")
    with pytest.raises(Exception):
        store.append(spark.createDataFrame([([1, 2],)], "id array<int>"), layers.raw, "t")
    assert store.read(spark, layers.raw, "t").count() == 1


def test_promote_skips_temporary_views(spark):
    layers = fresh_layers(spark)
    store.append(spark.createDataFrame([(1,)], "id bigint"), layers.raw, "a")
    spark.range(3).createOrReplaceTempView("scratch_view_for_promotion")
    assert store.promote_layer(spark, layers.raw, layers.bronze) == ["a"]
    assert store.permanent_tables(spark, layers.bronze) == ["a"]


def test_publish_switches_to_a_complete_version(spark):
    layers = fresh_layers(spark)
    loc = layers.location(layers.gold)
    first = store.publish(spark.createDataFrame([(2,), (1,)], "v int"), layers.gold, "g", loc, sort_by=["v"])
    second = store.publish(spark.createDataFrame([(5,)], "v int"), layers.gold, "g", loc)
    assert first != second
    assert [r.v for r in store.read(spark, layers.gold, "g").collect()] == [5]


def test_publish_refuses_to_replace_a_managed_table(spark):
    layers = fresh_layers(spark)
    store.overwrite(spark.createDataFrame([(1,)], "v int"), layers.gold, "m")
    with pytest.raises(ValueError, match="managed"):
        store.publish(spark.createDataFrame([(2,)], "v int"), layers.gold, "m", layers.location(layers.gold))
    assert [r.v for r in store.read(spark, layers.gold, "m").collect()] == [1]
