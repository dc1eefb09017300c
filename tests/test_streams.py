"""Streaming feeds: each event once, earliest copy kept, and restarts change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import items_df, ratings_df

from atelier.streaming import feeds
from atelier.streaming.feeds import (
    appended_ratings, event_outputs, parse_item_refs, run_event_feed, total_counts)

SCHEMA = ("event_id long, user_id long, item_id long, rating int, event_time timestamp, "
          "arrival_time timestamp")
T0 = dt.datetime(2026, 6, 1, 12, 0, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Made-up feed: a redelivery, an exact copy, a late event, a null time, bad rows.
FIRST = [(1, 7, 1, 5, _t(0), _t(1)), (2, 7, 2, 4, _t(0), _t(2)), (2, 7, 2, 4, _t(0), _t(2)),
         (3, 8, 99, 3, _t(0), _t(3)), (4, 8, 1, None, _t(0), _t(4)), (1, 7, 1, 5, _t(0), _t(0.5))]
SECOND = [(1, 7, 1, 5, _t(0), _t(30)), (5, 8, 2, 9, None, _t(40)), (6, 9, 3, 2, _t(-300), _t(41))]


def _run(spark, folder, out):
    items = items_df(spark, {1: {"a": 1, "b": 2}, 2: {"a": 3, "b": 1}, 3: {"a": 0, "b": 5}})
    stored = ratings_df(spark, [(7, 3, 4)])
    run_event_feed(spark, folder, items.select("item_id"), stored, out)


def _state(spark, out):
    deduped = sorted(tuple(r) for r in event_outputs(spark, out, "deduped").collect())
    rejects = sorted(tuple(r) for r in event_outputs(spark, out, "rejects").collect())
    counts = sorted((tuple(r) for r in total_counts(spark, out).collect()), key=str)
    ratings = sorted(tuple(r) for r in appended_ratings(spark, out).collect())
    return deduped, rejects, counts, ratings


def test_restart_gives_the_same_result(spark, workdir):
    # stopped after the first file, then restarted once the second arrived
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(f"{workdir}/src")
    staged = f"{workdir}/src"
    _run(spark, staged, f"{workdir}/restart")
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(staged)
    _run(spark, staged, f"{workdir}/restart")
    _run(spark, staged, f"{workdir}/restart")
    # a single run over both files
    spark.createDataFrame(FIRST + SECOND, SCHEMA).write.parquet(f"{workdir}/both")
    _run(spark, f"{workdir}/both", f"{workdir}/once")
    assert _state(spark, f"{workdir}/restart") == _state(spark, f"{workdir}/once")

    deduped, rejects, counts, ratings = _state(spark, f"{workdir}/once")
    assert [r[0] for r in deduped] == [1, 2, 3, 4, 5, 6]
    assert deduped[0][5] == _t(0.5)          # the earliest copy of event 1
    assert rejects == [(3, "unknown_item"), (4, "null_rating"), (5, "rating_out_of_range")]
    assert ratings == [(7, 1, 5), (7, 2, 4), (7, 3, 4), (9, 3, 2)]
    assert (None, 1, 0, 0) in counts
    assert (dt.date(2026, 6, 1), 5, 3, 1) in counts


def test_a_stopped_batch_is_taken_in_once(spark, workdir, monkeypatch):
    source, out = f"{workdir}/src", f"{workdir}/out"
    spark.createDataFrame(FIRST, SCHEMA).coalesce(1).write.parquet(source)
    _run(spark, source, out)
    spark.createDataFrame(SECOND, SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def stop(classified):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:    # after the events and the rejects are written
        broken.setattr(feeds, "daily_counts", stop)
        with pytest.raises(Exception, match="stopped"):
            _run(spark, source, out)
    _run(spark, source, out)
    # all events once more, with an arrival before the first: each has been taken in already
    again = [(*row[:5], _t(-1)) for row in FIRST + SECOND] + [(7, 9, 1, 3, _t(0), _t(50))]
    spark.createDataFrame(again, SCHEMA).coalesce(1).write.mode("append").parquet(source)
    _run(spark, source, out)

    deduped, rejects, counts, ratings = _state(spark, out)
    assert [(r[0], r[5]) for r in deduped] == [
        (1, _t(0.5)), (2, _t(2)), (3, _t(3)), (4, _t(4)), (5, _t(40)), (6, _t(41)), (7, _t(50))]
    assert [r[0] for r in rejects] == [3, 4, 5]
    assert sum(r[1] for r in counts) == 7
    assert ratings == [(7, 1, 5), (7, 2, 4), (7, 3, 4), (9, 1, 3), (9, 3, 2)]


def test_a_feed_without_events(spark, workdir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{workdir}/src")
    _run(spark, f"{workdir}/src", f"{workdir}/out")
    assert _state(spark, f"{workdir}/out") == ([], [], [], [(7, 3, 4)])


def test_request_refs(spark):
    refs = ["11", ' "12" ', "\t13 ", "n/a", "sku-1", "1,5", "14L", "１５", "", None, '" 16"', "0017"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(refs)], "request_id long, item_ref string")
    got = [r.item_id for r in parse_item_refs(df).orderBy("request_id").collect()]
    assert got == [11, 12, 13, None, None, None, None, None, None, None, None, 17]
