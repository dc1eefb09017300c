"""Structured Streaming jobs over the rating-event feed and the request feed.

Every job reads its feed with ``readStream`` and handles each micro-batch in
``foreachBatch``. What a batch leaves is written below ``.../batch=N``, each
attempt in a folder of its own, and readers take one completed attempt of every
batch. So a batch replayed after a stop counts once, and nothing that an earlier
run wrote is removed.

Which events have come before is kept in keyed streaming state: a batch costs
its own events, however many there were in the past.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.profile import product_sign
from atelier.functions.ranking import top_k_per_group
from atelier.operators.listed import listed_top_k
from atelier.operators.joins import broadcast_if_small
from atelier.operators.recommend import profile_sums
from atelier.session import finished_batches, finished_copy, written_once
from atelier.sources.ratings import RATING_MAX, RATING_MIN, rating_reason, with_known, write_clustered

LATE_AFTER = "INTERVAL 1 HOUR"

# what the jobs leave for every batch
OUTPUTS = {
    "deduped": "event_id long, user_id long, item_id long, rating int, event_time timestamp, arrival_time timestamp",
    "rejects": "event_id long, reason string",
    "counts": "day date, n_events long, n_valid long, n_late long",
    "ratings": "user_id long, item_id long, rating int",
    "recs": "event_id long, user_id long, rank long, item_id long, score double, log_scale double",
    "answers": "request_id long, query_id long, rank long, item_id long, similarity double",
}

# state outgrows memory, and a batch saves only what it changed
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet feed as a stream. ``path`` is a folder that receives files, or a
    single ``.parquet`` file table, which is read as its folder filtered to it."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _save(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def first_copies(events: DataFrame) -> DataFrame:
    """The events of a stream that no earlier batch had, each by its earliest copy.

    Copies in one batch are ordered by arrival, then user, item, rating and event
    time, nulls last. They are reduced before the shuffle, so an event sent very often
    fills no task. Later copies are dropped however late they come, so state holds one
    row for every event. Run it in update mode. Its number of partitions is fixed by
    ``spark.sql.shuffle.partitions`` when the stream first starts.
    """
    copy = F.struct(
        F.col("arrival_time").alias("a"), F.col("user_id").alias("u"), F.col("item_id").alias("i"),
        F.col("rating").isNull().alias("rn"), F.col("rating").alias("r"),
        F.col("event_time").isNull().alias("tn"), F.col("event_time").alias("t"))
    # all rows of a batch have one current time, which a replay repeats
    seen = events.select("event_id", copy.alias("copy"), F.current_timestamp().alias("taken"))
    known = seen.groupBy("event_id").agg(
        F.min("copy").alias("k"), F.min("taken").alias("first"), F.max("taken").alias("last"))
    return known.where("first = last").select(
        "event_id", F.col("k.u").alias("user_id"), F.col("k.i").alias("item_id"),
        F.col("k.r").alias("rating"), F.col("k.t").alias("event_time"),
        F.col("k.a").alias("arrival_time"))


def keep_events(spark: SparkSession, fresh: DataFrame, batch_id: int, out: str) -> DataFrame:
    """Write a batch of ``first_copies`` to ``<out>/deduped`` and return it as written.

    A replayed batch is written again, because only then does its state advance.
    """
    target = f"{out}/deduped/batch={batch_id}/{uuid.uuid4().hex}"
    fresh.write.parquet(target)
    return spark.read.schema(OUTPUTS["deduped"]).parquet(target)


def classify_events(events: DataFrame, item_ids: DataFrame) -> DataFrame:
    return with_known(events, item_ids).withColumn("reason", rating_reason()).drop("_known")


def daily_counts(events: DataFrame) -> DataFrame:
    """Per UTC day of event_time (null day for null times): events, valid, late."""
    late = F.col("arrival_time") > F.col("event_time") + F.expr(LATE_AFTER)
    return events.groupBy(F.date_from_unix_date(
            F.floor(F.unix_seconds("event_time") / 86_400).cast("int")).alias("day")).agg(
        F.count("*").alias("n_events"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        F.count(F.when(F.col("event_time").isNotNull() & late, 1)).alias("n_late"))


def run_stream(stream: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Run ``handler(batch_df, batch_id)`` over everything available, then stop."""
    conf = stream.sparkSession.conf
    before = {key: conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        conf.set(key, value)
    try:    # a started query has settings of its own
        query = (stream.writeStream.foreachBatch(handler).outputMode(mode)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)
    query.awaitTermination()


def run_event_feed(spark: SparkSession, source: str, item_ids: DataFrame | None,
                   stored_valid: DataFrame | None, out: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Process the rating-event feed into ``out``:

    ``deduped`` (each event once), ``rejects`` (event_id, reason), ``counts``
    (per-day partial counts of each batch's new events) and ``ratings`` (the
    valid stored ratings followed by every valid new event, each batch
    clustered by user). Safe to rerun with the same ``out``: it resumes from
    its checkpoint. Without ``stored_valid`` no ratings are written, and
    without ``item_ids`` events are only deduplicated.
    """
    if stored_valid is not None:
        written_once(stored_valid.select("user_id", "item_id", "rating"), f"{out}/stored", write_clustered)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = keep_events(spark, batch, batch_id, out)
        if item_ids is None:
            return
        classified = classify_events(fresh, item_ids)
        written_once(classified.where(F.col("reason").isNotNull()).select("event_id", "reason"),
                     f"{out}/rejects/batch={batch_id}", _save)
        written_once(daily_counts(classified), f"{out}/counts/batch={batch_id}", _save)
        if stored_valid is None:
            return
        valid = classified.where(F.col("reason").isNull()).select(
            "user_id", "item_id", F.col("rating").cast("int").alias("rating"))
        written_once(valid, f"{out}/ratings/batch={batch_id}", write_clustered)

    run_stream(first_copies(table_stream(spark, source, max_files_per_trigger)), handle,
               f"{out}/_checkpoint", mode="update")


def event_outputs(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One of the ``OUTPUTS`` over all batches; without rows if there was no batch."""
    batches = finished_batches(spark, f"{out}/{name}")
    return (spark.read.schema(OUTPUTS[name]).parquet(*batches) if batches
            else spark.createDataFrame([], OUTPUTS[name]))


def total_counts(spark: SparkSession, out: str) -> DataFrame:
    parts = event_outputs(spark, out, "counts")
    return parts.groupBy("day").agg(
        F.sum("n_events").cast("long").alias("n_events"),
        F.sum("n_valid").cast("long").alias("n_valid"),
        F.sum("n_late").cast("long").alias("n_late"))


def appended_ratings(spark: SparkSession, out: str) -> DataFrame:
    """The stored ratings and every valid new event."""
    return ratings_by_origin(spark, out).drop("fresh")


def ratings_by_origin(spark: SparkSession, out: str) -> DataFrame:
    """Stored ratings and valid new events; ``fresh`` is true for the events."""
    stored = spark.read.parquet(finished_copy(spark, f"{out}/stored"))
    ratings = stored.select("user_id", "item_id", "rating", F.lit(False).alias("fresh"))
    return ratings.union(event_outputs(spark, out, "ratings").select("user_id", "item_id", "rating", F.lit(True)))


def event_recommendations(events: DataFrame, vectors: DataFrame, stored_valid: DataFrame,
                          k: int = 10) -> DataFrame:
    """Top ``k`` per event as if its rating had just been given.

    Each event's profile is its shopper's stored profile terms plus the one new
    term per feature of the event's item, combined in sign and log form; the
    shopper's stored profile is computed once, not once per event. Candidates
    exclude the shopper's rated items and the event's item.
    """
    ev = events.select("event_id", "user_id", "item_id", F.col("rating").cast("int").alias("rating"))
    users = ev.select("user_id").distinct()
    hist = stored_valid.join(users, "user_id", "left_semi")
    names = ("zeros", "negs", "log_abs")
    past = profile_sums(hist, vectors).groupBy("user_id", "feature").agg(*[F.sum(name).alias(name) for name in names])
    # one row for each shopper: at most one entry for each feature name
    past = past.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("feature", F.struct(*names)))).alias("past"))

    def new_term(name, z):
        term = F.col("rating").cast("double") * z
        return F.struct((term == 0).cast("long").alias("zeros"), (term < 0).cast("long").alias("negs"),
                        F.when(term != 0, F.log(F.abs(term))).otherwise(0.0).alias("log_abs"))

    def together(name, old, new):
        return F.struct(*[(F.coalesce(old[x], F.lit(0)) + F.coalesce(new[x], F.lit(0))).alias(x) for x in names])

    vec = broadcast_if_small(vectors.select("item_id", "z"))
    terms = ev.join(vec, "item_id", "left").withColumn("new", F.transform_values("z", new_term)).join(
        past, "user_id", "left").select("event_id", "user_id", F.coalesce(
            F.map_zip_with("past", "new", together), "past", "new").alias("terms")).filter("terms is not null")
    scale = F.coalesce(F.array_max(F.map_values(F.transform_values(
        "terms", lambda name, x: F.when(x["zeros"] == 0, x["log_abs"])))), F.lit(0.0)) + F.lit(0.0)
    queries = terms.withColumn("aux", scale).select(
        F.col("event_id").alias("id"), F.transform_values("terms", lambda name, x: F.when(x["zeros"] > 0, F.lit(0.0)).otherwise(
            product_sign(x["zeros"], x["negs"]) * F.exp(x["log_abs"] - F.col("aux")))).alias("m"),
        F.lit(1.0).alias("norm"), "aux", F.col("user_id").alias("xkey"))
    seen = hist.select(F.col("user_id").alias("xkey"), F.col("item_id").alias("cid"))
    cands = vectors.select(F.col("item_id").alias("id"), F.col("z").alias("m"), F.lit(1.0).alias("norm"))
    # the event's own item is never a candidate: take one more, drop it, re-rank
    own = ev.select(F.col("event_id").alias("qid"), F.col("item_id").alias("cid"))
    wider = listed_top_k(queries, cands, k + 1, exclude=seen)
    kept = wider.join(own, ["qid", "cid"], "left_anti")
    best = top_k_per_group(kept.drop("rank"), "qid", "score", "cid", k)
    return best.join(ev.select(F.col("event_id").alias("qid"), "user_id"), "qid").select(
        F.col("qid").alias("event_id"), "user_id", "rank", F.col("cid").alias("item_id"),
        "score", F.col("aux").alias("log_scale"))


ITEM_REF_QUOTED = r'(?s)^"(.*)"\z'


def parse_item_refs(requests: DataFrame) -> DataFrame:
    """Add ``readable`` and ``item_id``: trim spaces and tabs, drop one pair of enclosing
    double quotes, then require ASCII digits. A number larger than any id is readable,
    but names no item."""
    trimmed = F.regexp_replace(F.col("item_ref"), r"^[ \t]+|[ \t]+\z", "")
    inner = F.when(trimmed.rlike(ITEM_REF_QUOTED), F.regexp_extract(trimmed, ITEM_REF_QUOTED, 1)) \
        .otherwise(trimmed)
    readable = F.coalesce(inner.rlike(r"^[0-9]+\z"), F.lit(False))
    return requests.withColumns({"readable": readable, "item_id": F.when(readable, inner.try_cast("long"))})


def run_request_feed(spark: SparkSession, source: str, items: DataFrame, out: str, k: int = 10,
                     max_files_per_trigger: int | None = None) -> None:
    """Answer the similar-item request feed into ``out/answers`` with the ``k``
    most similar items by centred cosine; unparsable requests go to
    ``out/rejects``. Each batch scores only its distinct requested items."""
    from atelier.plans.tables import neighbours

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_item_refs(batch)
        written_once(parsed.where("not readable").select("request_id", "item_ref", "requested_at"),
                     f"{out}/rejects/batch={batch_id}", _save)
        ok = parsed.where(F.col("item_id").isNotNull()).select("request_id", "item_id")
        best = neighbours(items, k, queries=ok.select("item_id"))
        answers = ok.join(best, ok.item_id == best.query_id).select(
            "request_id", "query_id", "rank", best.item_id, "similarity")
        written_once(answers, f"{out}/answers/batch={batch_id}", _save)

    run_stream(table_stream(spark, source, max_files_per_trigger), handle, f"{out}/_checkpoint")


def run_event_recommendations(spark: SparkSession, source: str, vectors: DataFrame,
                              stored_valid: DataFrame, out: str, k: int = 10,
                              max_files_per_trigger: int | None = None) -> None:
    """Answer every new deduped event with a valid rating into ``out/recs``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = keep_events(spark, batch, batch_id, out)
        ok = fresh.where(F.col("rating").between(RATING_MIN, RATING_MAX))
        written_once(event_recommendations(ok, vectors, stored_valid, k), f"{out}/recs/batch={batch_id}", _save)

    run_stream(first_copies(table_stream(spark, source, max_files_per_trigger)), handle,
               f"{out}/_checkpoint", mode="update")
