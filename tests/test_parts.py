"""Ratings are grouped in parts of bounded size, and look up their items without being moved."""

from __future__ import annotations

from datetime import datetime

from conftest import items_df, ratings_df

from atelier.functions.vectors import normalized
from atelier.operators import joins, recommend, trending
from atelier.sources import ratings as stored
from atelier.streaming import feeds

RATED = [(user, item, 1 + item % 5) for user in range(20) for item in range(user, 30)] * 2
MANY = 37


def many(df, rows=0):
    return MANY


def test_pairs_are_told_apart_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(stored, "part_count", many)
    pairs = stored.distinct_pairs(ratings_df(spark, RATED))
    assert pairs.rdd.getNumPartitions() == MANY
    assert sorted(map(tuple, pairs.collect())) == sorted({row[:2] for row in RATED})


def test_profiles_are_built_in_many_parts(spark, monkeypatch):
    vectors = normalized(items_df(spark, {item: {"a": item, "b": 3, "c": 1} for item in range(25)}))
    for small in (True, False):
        monkeypatch.setattr(recommend, "part_count", many)
        monkeypatch.setattr(recommend, "is_small", lambda df: small)
        rows = recommend.rated_vectors(ratings_df(spark, RATED), vectors)
        assert rows.rdd.getNumPartitions() == MANY
        assert sorted((r.user_id, r.item_id, r.rating, r.n) for r in rows.collect()) == sorted(
            {(*row, 2) for row in RATED if row[1] < 25})


def test_daily_lists_are_counted_in_many_parts(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(trending, "part_count", lambda df, rows: asked.append(rows) or MANY)
    events = spark.createDataFrame([(u, i, 3, datetime(2024, 1, 1 + u % 2)) for u in range(9) for i in range(u)],
                                   "user_id long, item_id long, rating int, event_time timestamp")
    best = trending.trending(events, 1).orderBy("day").collect()
    assert [(r.item_id, r.n_shoppers) for r in best] == [(0, 4), (0, 8)] and asked


def test_ids_of_a_long_catalogue_are_broadcast_as_bits(spark, monkeypatch):
    monkeypatch.setattr(joins, "is_small", lambda df, rows=0: df.count() <= 40)
    ids = [-65, -64, -1, *range(1, 1000, 2), 2 ** 40, 2 ** 63 - 1]
    known = spark.createDataFrame([(i,) for i in ids], "item_id long")
    asked = [*ids, -66, 0, 2, 64, 2 ** 40 + 1]
    valid = stored.valid_ratings(ratings_df(spark, [(1, i, 3) for i in asked]), known)
    assert sorted(r.item_id for r in valid.collect()) == sorted(ids)
    assert "BroadcastHashJoin" in valid._jdf.queryExecution().toString()


def test_shoppers_are_summed_up_in_many_parts(spark, monkeypatch):
    vectors = normalized(items_df(spark, {item: {"a": item, "b": 3, "c": 1} for item in range(25)}))
    monkeypatch.setattr(recommend, "part_count", many)
    for combine in recommend.COMBINE_MODES:
        rows = recommend.profiles(ratings_df(spark, RATED), vectors, combine)
        assert rows.rdd.getNumPartitions() == MANY
        assert {(r.user_id, r.feature): r.n_terms for r in rows.collect()} == {
            (user, feature): 2 * (25 - user) for user in range(20) for feature in "abc"}


def test_events_share_the_profile_of_their_shopper(spark, monkeypatch):
    asked = []
    search = feeds.listed_top_k
    monkeypatch.setattr(feeds, "listed_top_k", lambda queries, *args, **more: asked.append(queries) or search(queries, *args, **more))
    vectors = normalized(items_df(spark, {item: {"a": item, "b": 3, "c": 1} for item in range(25)}))
    events = spark.createDataFrame([(1, 7, 20, 5), (2, 7, 99, 5), (3, 8, 99, 5), (4, 8, 20, 1)],
                                   "event_id long, user_id long, item_id long, rating int")
    best = feeds.event_recommendations(events, vectors, ratings_df(spark, [(7, 10, 2)]), 1)
    assert {r.event_id: r.item_id for r in best.collect()} == {1: 24, 2: 24, 4: 24}
    assert "keys=[event_id" not in asked[0]._jdf.queryExecution().executedPlan().toString()


def test_a_long_catalogue_is_broadcast_in_pieces(spark, monkeypatch):
    vectors = normalized(items_df(spark, {item: {"a": item, "b": 3, "c": 1} for item in range(25)}))
    rows = lambda df: {(r.user_id, r.feature): (r.n_terms, r.sign, round(r.log_abs, 9)) for r in df.collect()}
    whole = rows(recommend.profiles(ratings_df(spark, RATED), vectors))
    asked = []
    broadcast = recommend.is_small
    monkeypatch.setattr(recommend, "is_small", lambda df: asked.append(df.count()) or broadcast(df))
    monkeypatch.setattr(recommend, "PIECE_ITEMS", 6)
    assert rows(recommend.profiles(ratings_df(spark, RATED), vectors)) == whole
    assert len(asked) == 5 and sum(asked) == 25
