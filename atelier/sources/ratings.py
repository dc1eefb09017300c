"""Stored ratings: validation, quarantine, clustered storage and text export.

A rating is valid when it is not null, lies in 1..5 and names an accepted
item. Valid ratings stay a bag: repeated rows and re-rated pairs all count
again in a profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.joins import broadcast_if_small, part_count

RATING_MIN, RATING_MAX = 1, 5
FILE_ROWS = 4_000_000     # sorted in memory
RATING_REASONS = ("null_rating", "rating_out_of_range", "unknown_item")


def rating_reason(rating="rating", known="_known"):
    r = F.col(rating)
    return (F.when(r.isNull(), F.lit("null_rating"))
            .when((r < RATING_MIN) | (r > RATING_MAX), F.lit("rating_out_of_range"))
            .when(~F.coalesce(F.col(known), F.lit(False)), F.lit("unknown_item")))


def with_known(rows: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Add ``_known``: whether ``item_id`` is among the accepted ones.

    These are kept as bits, 64 ids to a row. Of a catalogue numbered with few gaps they
    can be broadcast however long it is, and no rating is moved to look up its item.
    """
    word = F.shiftright(F.col("item_id").cast("long"), 6)
    bit = F.col("item_id").cast("long").bitwiseAND(F.lit(63)).cast("int")
    words = item_ids.where("item_id is not null").groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    return (rows.withColumn("_word", word).join(broadcast_if_small(words), "_word", "left")
            .withColumn("_known", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits"))


def classify_ratings(ratings: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid). ``item_ids`` holds one row per accepted id."""
    return with_known(ratings, item_ids).withColumn("reason", rating_reason()).drop("_known")


def valid_ratings(ratings: DataFrame, item_ids: DataFrame) -> DataFrame:
    """``user_id, item_id, rating`` of the valid rows, repeats kept."""
    ok = ratings.where(F.col("rating").between(RATING_MIN, RATING_MAX))
    return with_known(ok, item_ids).where("_known").select("user_id", "item_id", "rating")


def distinct_pairs(valid: DataFrame) -> DataFrame:
    """Each (shopper, item) pair once."""
    return valid.select("user_id", "item_id").repartition(part_count(valid), "user_id", "item_id").distinct()


def rating_rejects(ratings: DataFrame, item_ids: DataFrame) -> DataFrame:
    return (classify_ratings(ratings, item_ids).where(F.col("reason").isNotNull())
            .select("user_id", "item_id", "rating", "reason"))


def write_clustered(df: DataFrame, path: str, key: str = "user_id",
                    partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write parquet range-clustered on ``key`` and then ``item_id``.

    Each file covers one range, sorted inside, so a filter on one shopper prunes
    files and row groups; a shopper with very many ratings is split over files.
    """
    n = partitions or max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), part_count(df, FILE_ROWS))
    (df.repartitionByRange(n, key, "item_id").sortWithinPartitions(key, "item_id")
     .write.mode(mode).parquet(path))


def rating_text_lines(ratings: DataFrame) -> DataFrame:
    """Two lines per rating: ``(user, item)`` then the rating, as one value."""
    return ratings.select(F.format_string(
        "(%d, %d)\n%d", F.col("user_id").cast("long"), F.col("item_id").cast("long"),
        F.col("rating").cast("int")).alias("value"))


def write_text(lines: DataFrame, path: str) -> None:
    lines.select("value").write.text(path)
