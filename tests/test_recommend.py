"""Product-profile recommendations on the small dense items, including overflow."""

from __future__ import annotations

import math

import pytest
from conftest import items_df, ratings_df

from atelier.functions.vectors import normalized
from atelier.operators.recommend import profiles, recommend_one, score_one, with_new_rating
from test_similarity import DENSE


def _exact(df):
    """item: exact score (scaled score times e^log_scale), in rank order."""
    return [(r.item_id, r.score * math.exp(r.log_scale)) for r in df.orderBy("rank").collect()]


def _check(got, expected):
    assert [i for i, _ in got] == [i for i, _ in expected]
    for (_, a), (_, b) in zip(got, expected):
        assert a == pytest.approx(b, abs=1e-6, rel=1e-9)


@pytest.fixture
def vectors(spark):
    return normalized(items_df(spark, DENSE), "center")


def test_stored_history(spark, vectors):
    hist = ratings_df(spark, [(1, 1, 5), (1, 6, 2)])
    _check(_exact(recommend_one(hist, vectors, 10)),
           [(8, 150), (3, 20), (4, 0), (5, 0), (7, -20), (2, -40)])


def test_new_rating_with_zero_term(spark, vectors):
    hist = with_new_rating(ratings_df(spark, [(1, 1, 5), (1, 6, 2)]), 1, 8, 1)
    _check(_exact(recommend_one(hist, vectors, 10, exclude_item=8)),
           [(3, 270), (4, 0), (5, 0), (7, -270), (2, -540)])


def test_rated_again_counts_twice(spark, vectors):
    hist = with_new_rating(ratings_df(spark, [(1, 1, 5), (1, 6, 2)]), 1, 6, 3)
    _check(_exact(recommend_one(hist, vectors, 10, exclude_item=6)),
           [(2, 1560), (7, 780), (8, 630), (4, 0), (5, 0), (3, -780)])


def test_unknown_user_uses_the_new_rating_alone(spark, vectors):
    hist = with_new_rating(ratings_df(spark, []), 9, 6, 4)
    _check(_exact(recommend_one(hist, vectors, 10, exclude_item=6)),
           [(3, 24), (4, 0), (5, 0), (1, -24), (7, -24), (8, -36), (2, -48)])


def test_constant_item_zeroes_the_profile(spark, vectors):
    hist = ratings_df(spark, [(1, 1, 2), (1, 4, 5)])
    got = _exact(recommend_one(hist, vectors, 10))
    assert [i for i, _ in got] == [2, 3, 5, 6, 7, 8]
    assert all(s == 0 for _, s in got)


def test_unknown_item_gives_no_rows(spark, vectors):
    assert recommend_one(ratings_df(spark, [(1, 99, 3)]), vectors, 10).count() == 0


def test_mean_scaled_drops_zero_mean_items(spark):
    vec = normalized(items_df(spark, DENSE), "mean_scale")
    hist = ratings_df(spark, [(1, 1, 5), (1, 6, 2)])
    _check(_exact(recommend_one(hist, vec, 10)),
           [(2, 24.444444), (7, 21.025641), (4, 20), (8, 16.666667), (3, 15.555556)])


def test_long_history_does_not_overflow(spark):
    rows = dict(DENSE)
    for i in range(101, 301):
        rows[i] = {"a": 0, "b": 100, "c": 500}
    vec = normalized(items_df(spark, rows), "center")
    hist = ratings_df(spark, [(7, i, 5) for i in range(101, 301)])
    got = recommend_one(hist, vec, 10).orderBy("rank").collect()
    assert got[0].log_scale == pytest.approx(200 * math.log(1500), rel=1e-12)
    assert [(r.item_id, round(r.score, 6)) for r in got] == [
        (2, 6.0), (1, 3.0), (7, 3.0), (4, 0.0), (5, 0.0), (8, 0.0), (6, -1.0), (3, -3.0)]
    prof = {r.feature: r for r in profiles(hist, vec).collect()}
    # 200 negative terms: an even count, so the sign is +1; the weight is tiny
    assert prof["a"].sign == 1 and prof["a"].weight < 1e-30
    assert prof["c"].weight == pytest.approx(1.0)


def test_sum_profile_scales_with_ratings(spark, vectors):
    once = score_one(ratings_df(spark, [(1, 1, 2), (1, 6, 1)]), vectors, "sum")
    twice = score_one(ratings_df(spark, [(1, 1, 4), (1, 6, 2)]), vectors, "sum")
    a = {r.item_id: r.score for r in once.collect()}
    b = {r.item_id: r.score for r in twice.collect()}
    assert a.keys() == b.keys()
    assert all(b[i] == pytest.approx(2 * a[i]) for i in a)
