"""Reproducible synthetic ratings: users rate random sets of distinct items.

Every random choice is a hash of ``(seed, user, ...)`` with Spark's xxhash64,
so the rows depend only on the seed, the parameters and the item set, never
on partitioning. Items get dense positions 0..N-1 in id order; user u's draw
number d picks position ``hash(seed, u, d) mod N``; the first occurrence of
each position is kept and the user's first ``size`` distinct positions by
draw number are the sample, which is uniform sampling without replacement.
A user whose draws hold too few distinct items draws again with a larger
budget; the first ``size`` distinct draws do not change when more are taken.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.operators.joins import broadcast_if_small
from atelier.operators.numbering import dense_positions


def _h(seed: int, *cols):
    return F.xxhash64(F.lit(seed).cast("long"), *cols)


def _draw_budget(size: int, n_items: int) -> int:
    """Draws that hold ``size`` distinct items out of ``n_items`` with very high
    probability: the expected coupon count plus a wide margin."""
    expected = sum(n_items / (n_items - i) for i in range(size)) if size < n_items else 0
    return int(math.ceil(expected * 1.25 + 6 * math.sqrt(expected + 1) + 16))


def sample_ratings(spark: SparkSession, item_ids: DataFrame, seed: int, n_users: int = 399,
                   min_items: int = 100, max_items: int = 200) -> DataFrame:
    """``user_id, item_id, rating`` for users 1..n_users; fails before drawing
    when ``max_items`` exceeds the number of items."""
    if not 0 < min_items <= max_items:
        raise ValueError("need 0 < min_items <= max_items")
    items = item_ids.select("item_id").distinct()
    n_items = items.count()
    if max_items > n_items:
        raise ValueError(f"max_items={max_items} exceeds the {n_items} items available")
    positions = dense_positions(items, ["item_id"], "pos")
    users = spark.range(1, n_users + 1).select(F.col("id").alias("user_id")).withColumn(
        "size", (F.lit(min_items) + F.pmod(_h(seed, F.col("user_id"), F.lit("size")),
                                         F.lit(max_items - min_items + 1))).cast("int"))
    budget = _draw_budget(max_items, n_items)
    parts, remaining = [], users
    while True:
        draws = remaining.select(
            "user_id", "size", F.explode(F.sequence(F.lit(0), F.lit(budget - 1))).alias("d"))
        draws = draws.withColumn("pos", F.pmod(_h(seed, F.col("user_id"), F.col("d")), F.lit(n_items)))
        first = draws.groupBy("user_id", "size", "pos").agg(F.min("d").alias("d"))
        # a user's group holds at most ``budget`` draws
        w = Window.partitionBy("user_id").orderBy("d")
        ranked = first.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= F.col("size"))
        full = (ranked.groupBy("user_id", "size").agg(F.count("*").alias("_got"))
                .where(F.col("_got") >= F.col("size")).select("user_id"))
        parts.append(ranked.join(full, "user_id", "left_semi").select("user_id", "pos"))
        remaining = remaining.join(full, "user_id", "left_anti")
        if remaining.limit(1).count() == 0:
            break
        budget *= 2
    picked = parts[0]
    for extra in parts[1:]:
        picked = picked.unionByName(extra)
    pairs = picked.join(broadcast_if_small(positions), "pos").select("user_id", "item_id")
    return pairs.withColumn(
        "rating", (F.lit(1) + F.pmod(_h(seed, F.col("user_id"), F.col("item_id"), F.lit("rating")),
                                   F.lit(5))).cast("int"))
