"""Registered jobs over small made-up tables, with results written out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from atelier.plans import items, similarity
from atelier.sources.ratings import write_clustered

LINES = [
    '{"ItemID": 1, "a": 0.1, "b": 0.1, "c": 0.1}',   # constant: no direction once centred
    '{"ItemID": 2, "a": 1, "b": 2, "c": 3}',
    '{"ItemID": 3, "a": 2, "b": 4, "c": 6}',
    '{"ItemID": 11, "a": 3, "b": 2, "c": 1}',
    '{"ItemID": 4, "a": 1}{"ItemID": 5, "a": 2}',
    '{"ItemID": 6, "a": 1} x}',
    '{"ItemID": 7, "a": 1}} {"b": 1}',
]
RATINGS = [(1, 2, 5), (1, 3, 4), (2, 2, 3), (2, 99, 3), (3, 2, 9)]
DAY = dt.datetime(2026, 6, 2, 1, 30, tzinfo=dt.timezone.utc)
EVENTS = [(1, 1, 11, 5, DAY, DAY), (1, 1, 11, 5, DAY, DAY + dt.timedelta(hours=5)), (2, 9, 2, 4, DAY, DAY),
          (3, 9, 99, 4, DAY, DAY)]


@pytest.fixture
def tables(spark, workdir):
    for name, rows, schema in (
            ("item_records", list(enumerate(LINES)), "line_no long, line string"),
            ("ratings", RATINGS, "user_id long, item_id long, rating int"),
            ("rating_events", EVENTS, "event_id long, user_id long, item_id long, rating int, "
                                      "event_time timestamp, arrival_time timestamp")):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def test_one_json_object_per_line(spark, tables):
    rejects = {r.line_no: r.reason for r in items.item_records_rejects(spark, tables).collect()}
    assert rejects == {4: "malformed", 5: "malformed", 6: "malformed"}


def test_constant_items_have_no_direction(spark, tables):
    assert [r.item_id for r in items.zero_norm_items(spark, tables).collect()] == [1]
    found = similarity.similar_items_centered(spark, tables, 2).orderBy("rank").collect()
    assert [(r.item_id, round(r.similarity, 6)) for r in found] == [(3, 1.0), (11, -1.0)]
    assert similarity.similar_items_centered(spark, tables, 1).count() == 0


def test_item_ids_given_as_text(spark, tables):
    assert similarity.similar_items_raw_top5(spark, tables, "11").count() == 3
    assert similarity.similar_items_raw_top5(spark, tables, "011").count() == 0
    assert similarity.similar_items_centered(spark, tables, "9" * 20).count() == 0


def test_a_shopper_with_many_ratings_is_split_over_files(spark, workdir):
    hot = spark.range(20_000).select(F.lit(7).alias("user_id"), F.col("id").alias("item_id"), F.lit(5).alias("rating"))
    write_clustered(hot, f"{workdir}/hot", partitions=4)
    assert sum(name.endswith(".parquet") for name in os.listdir(f"{workdir}/hot")) == 4
