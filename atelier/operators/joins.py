"""Join helpers with an explicit size check before any broadcast."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalogue-sized sides up to this many rows are broadcast; beyond it the join
# is left to a shuffle, where adaptive execution splits skewed partitions.
BROADCAST_MAX_ROWS = 2_000_000

# rows that one task groups at a time
PART_ROWS = 1_000_000
# one rating in so many is counted to find the shoppers with very many
_SAMPLED = 64


def part_count(df: DataFrame, rows: int = PART_ROWS) -> int:
    """How many parts of about ``rows`` rows ``df`` makes, at least one for each core.

    Ratings take two or three bytes each in a file, so tasks cut by file size would hold
    tens of millions of them.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows))


def with_share(ratings: DataFrame, rows: int = PART_ROWS // 4) -> DataFrame:
    """Add ``_share``, by which the ratings of a shopper with more than ``rows`` are dealt out.

    It is 0 for all others. Each item of a shopper has one share. Who has so many is
    estimated from one rating in ``_SAMPLED``: shares only decide where rows are grouped.
    """
    sample = ratings.filter(F.pmod(F.xxhash64(F.lit(7), "user_id", "item_id"), F.lit(_SAMPLED)) == 0)
    crowded = sample.groupBy("user_id").agg(F.ceil(F.count("*") * _SAMPLED / rows).alias("_shares")).filter("_shares > 1")
    # at most one shopper for every ``rows`` ratings
    return ratings.join(F.broadcast(crowded), "user_id", "left").withColumn(
        "_share", F.pmod(F.xxhash64("item_id"), F.coalesce("_shares", F.lit(1)))).drop("_shares")


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise ask for a shuffle
    join that looks rows up in ``df`` and doesn't sort the other, longer side."""
    return F.broadcast(df) if is_small(df, max_rows) else df.hint("shuffle_hash")
