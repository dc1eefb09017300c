"""Ranking helpers shared by every top-k result.

Scores are ranked by their value rounded to a fixed number of decimals
(descending), ties broken by ascending id, so results do not depend on the
last bits of a floating-point sum. ``+ 0.0`` clears negative zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DECIMALS = 6


def rank_key(score: str, decimals: int = DEFAULT_DECIMALS) -> Column:
    return F.round(F.col(score), decimals) + F.lit(0.0)


def top_k(df: DataFrame, score: str, id_col: str, k: int,
          decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Global top ``k``: one ``TakeOrderedAndProject``, then a rank over ≤ k rows."""
    order = [rank_key(score, decimals).desc(), F.col(id_col).asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_k_per_group(df: DataFrame, group: str, score: str, id_col: str, k: int,
                    decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Top ``k`` per group: Spark plans a partial ``WindowGroupLimit`` before the
    shuffle, so only k rows per group and task cross the network."""
    w = Window.partitionBy(group).orderBy(rank_key(score, decimals).desc(), F.col(id_col).asc())
    return (df.withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= k))


def rank_all(df: DataFrame, score: str, id_col: str,
             decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Rank every row (no cut). Uses a range-partitioned sort rather than a
    single-partition window: positions come from per-partition offsets."""
    from atelier.operators.numbering import dense_positions
    keyed = df.withColumn("_k", F.negative(rank_key(score, decimals)))
    ranked = dense_positions(keyed, ["_k", id_col], "rank")
    return ranked.withColumn("rank", (F.col("rank") + 1).cast("long")).drop("_k")
