"""Synthetic ratings: laws and independence from partitioning."""

from __future__ import annotations

import collections

import pytest

from atelier.operators.sampling import sample_ratings


def test_laws_and_reproducibility(spark):
    items = spark.range(10, 310).withColumnRenamed("id", "item_id")
    rows = sample_ratings(spark, items, seed=5, n_users=30, min_items=100, max_items=200).collect()
    per_user = collections.Counter(r.user_id for r in rows)
    assert set(per_user) == set(range(1, 31))
    assert all(100 <= n <= 200 for n in per_user.values())
    assert len({(r.user_id, r.item_id) for r in rows}) == len(rows)
    assert all(10 <= r.item_id < 310 and 1 <= r.rating <= 5 for r in rows)
    again = sample_ratings(spark, items.repartition(5), seed=5, n_users=30).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    other = sample_ratings(spark, items, seed=6, n_users=30).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, rows))


def test_rejects_more_items_than_the_catalogue(spark):
    items = spark.range(1, 50).withColumnRenamed("id", "item_id")
    with pytest.raises(ValueError):
        sample_ratings(spark, items, seed=1, n_users=3, min_items=10, max_items=60)
