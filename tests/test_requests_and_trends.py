"""Requests answered with unseen items, and the daily lists of popular items."""

from __future__ import annotations

import datetime as dt

from atelier.operators.trending import trending
from atelier.session import finished_batches

# Made-up requests: shopper 7 asks twice for item 1, an unknown shopper, an unreadable reference, an unknown item.
FIRST = [(1, "1"), (2, '"1"'), (3, "1"), (4, "sku")]
SECOND = [(5, "2"), (6, "99"), (7, "1")]
SHOPPERS = {1: 7, 2: 7, 5: 8, 7: None}


def _answers(spark, out):
    rows = spark.read.parquet(*finished_batches(spark, f"{out}/answers")).collect()
    return sorted((r.request_id, r.user_id, r.query_id, r.rank, r.item_id) for r in rows)


def test_trending_counts_each_shopper_once_over_the_week(spark):
    day = lambda n: dt.datetime(2026, 3, n, 23, 59)
    rows = [(1, 10, 5, day(1)), (1, 10, 4, day(2)), (1, 10, 3, day(2)), (1, 11, 1, day(2)), (2, 11, 2, day(2)),
            (3, 12, 5, day(8)), (4, 12, 5, None)]
    events = spark.createDataFrame(rows, "user_id long, item_id long, rating int, event_time timestamp")
    got = [tuple(r) for r in trending(events, k=2).orderBy("day", "rank").collect()]
    date = lambda n: day(n).date()
    assert got == [
        (date(1), 1, 10, 1, 1, 5.0),
        (date(2), 1, 11, 2, 2, 1.5), (date(2), 2, 10, 1, 3, 4.0),
        (date(8), 1, 11, 2, 2, 1.5), (date(8), 2, 10, 1, 2, 3.5)]
    assert trending(events.filter("false")).count() == 0
