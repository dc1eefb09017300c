"""Cosine similarity for one query item and for all items, on small made-up items."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from conftest import items_df

from atelier.functions.vectors import normalized
from atelier.operators.similarity import pair_stats, parse_item_ref, similar_items

# Dense items a, b, c: a scaled copy, an opposite, a constant, zeros, a shifted copy.
DENSE = {
    1: {"a": 1, "b": 2, "c": 6}, 2: {"a": 2, "b": 4, "c": 12}, 3: {"a": 5, "b": 4, "c": 0},
    4: {"a": 3, "b": 3, "c": 3}, 5: {"a": 0, "b": 0, "c": 0}, 6: {"a": 4, "b": 1, "c": 1},
    7: {"a": 11, "b": 12, "c": 16}, 8: {"a": 0, "b": 6, "c": 3},
}
# Ragged items: absent keys are not zeros.
RAGGED = {1: {"a": 1, "b": 2, "c": 6}, 20: {"a": 4, "b": 0}, 21: {"c": 1, "d": 5}, 22: {"d": 1, "e": 2}}


def _ranked(df):
    return [(r.item_id, round(r.similarity, 6)) for r in df.orderBy("rank").collect()]


def test_centered_similarity(spark):
    got = _ranked(similar_items(items_df(spark, DENSE), 1, 10, "center"))
    assert got == [(2, 1.0), (7, 1.0), (8, 0.188982), (6, -0.654654), (3, -1.0)]


def test_raw_similarity(spark):
    got = _ranked(similar_items(items_df(spark, DENSE), 1, 10, "none"))
    assert got == [(2, 1.0), (7, 0.896315), (4, 0.811503), (8, 0.69843), (6, 0.441726),
                   (3, 0.317073)]


def test_zero_norm_or_unknown_query_gives_no_rows(spark):
    items = items_df(spark, DENSE)
    assert similar_items(items, 4, 10, "center").count() == 0
    assert similar_items(items, 99, 10, "center").count() == 0
    assert similar_items(items, None, 10, "center").count() == 0


def test_ragged_items_share_only_common_keys(spark):
    items = items_df(spark, RAGGED)
    assert _ranked(similar_items(items, 1, 10, "center")) == [(20, -0.188982), (21, -0.566947)]
    assert _ranked(similar_items(items, 1, 10, "none")) == [(21, 0.183769), (20, 0.156174)]
    thresholded = similar_items(items, 1, 10, "none", min_overlap=2, min_similarity=0.0)
    assert [r.item_id for r in thresholded.collect()] == [20]


def test_pair_stats_and_symmetry(spark):
    vec = normalized(items_df(spark, DENSE), "center")
    stats = {r.item_id: r for r in pair_stats(vec, 6).collect()}
    back = {r.item_id: r for r in pair_stats(vec, 8).collect()}
    assert stats[8].similarity == pytest.approx(back[6].similarity)
    assert stats[8].overlap == 3
    assert all(-1 - 1e-12 <= r.similarity <= 1 + 1e-12 for r in stats.values())


@pytest.mark.parametrize("ref,expected", [
    ("11", 11), (11, 11), (" \t11\t", 11), ("１１", None), ("11L", None), ("", None), (None, None),
    ("1,1", None)])
def test_parse_item_ref(ref, expected):
    assert parse_item_ref(ref) == expected


def _brute_force_top(rows, q, k):
    def center(v):
        m = sum(v.values()) / len(v)
        return {f: x - m for f, x in v.items()}
    z = {i: center(v) for i, v in rows.items()}
    norm = {i: math.sqrt(sum(x * x for x in v.values())) for i, v in z.items()}
    if norm[q] == 0:
        return []
    out = []
    for j, v in z.items():
        shared = set(v) & set(z[q])
        if j == q or norm[j] == 0 or not shared:
            continue
        out.append((j, round(sum(v[f] * z[q][f] for f in shared) / (norm[q] * norm[j]), 6)))
    out.sort(key=lambda t: (-t[1], t[0]))
    return out[:k]
