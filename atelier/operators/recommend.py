"""Content-based recommendations from a shopper's ratings.

H is the shopper's valid ratings (optionally plus one new rating). The
profile weight of feature f combines ``rating * z[j, f]`` over the rated items
j that have f: a product by default (kept in sign and log form, see
:mod:`atelier.functions.profile`), or a plain sum. Candidates are accepted
items not in H that share a feature with the profile; a candidate's score is
the dot product of its normalised values with the profile weights.

For one shopper the profile is a single bounded row (one weight per feature
name), so it is broadcast and every candidate is scored row-locally.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.profile import product_profile, sum_profile, term_sums, weight_sums
from atelier.functions.ranking import top_k
from atelier.functions.vectors import map_dot, map_overlap
from atelier.operators.joins import is_small, part_count, with_share
from atelier.session import new_run_dir

COMBINE_MODES = ("product", "sum")
# items whose vectors are broadcast together
PIECE_ITEMS = 1_000_000


def user_ratings(valid: DataFrame, user_id: int) -> DataFrame:
    return valid.where(F.col("user_id") == F.lit(user_id).cast("long"))


def with_new_rating(history: DataFrame, user_id: int, item_id: int, rating: int) -> DataFrame:
    """Append one rating row, keeping every stored row (a bag)."""
    spark = history.sparkSession
    new = spark.range(1).select(
        F.lit(user_id).cast("long").alias("user_id"), F.lit(item_id).cast("long").alias("item_id"),
        F.lit(rating).cast("int").alias("rating"))
    return history.select("user_id", "item_id", "rating").unionByName(new)


def rated_vectors(history: DataFrame, vectors: DataFrame, parts: int | None = None) -> DataFrame:
    """``user_id, _share, item_id, rating, n, z`` for every rated item, in parts of bounded size.

    Repeats are collapsed before any join, so a shopper who rates an item many times
    costs one row per distinct rating. A shopper's rows lie in one part: sums per shopper
    are small before they are moved. Those of a shopper with very many ratings are shared
    out over several, so that they don't fill one task.
    """
    parts = parts or part_count(history)
    place = ["user_id", "_share"]
    rated = with_share(history).repartition(parts, *place).groupBy(
        *place, "item_id", "rating").agg(F.count("*").alias("n"))
    vec = vectors.select("item_id", "z")
    small = is_small(vec)
    joined = rated.join(F.broadcast(vec) if small else vec.hint("shuffle_hash"), "item_id")
    return joined if small else joined.repartition(parts, *place)


def profile_terms(history: DataFrame, vectors: DataFrame, parts: int | None = None) -> DataFrame:
    """``user_id, _share, item_id, rating, n, feature, z, term`` for every rated item's feature.

    ``vectors`` is ``item_id, z`` with one row per accepted item; ratings of
    unknown items drop out in the join.
    """
    return (rated_vectors(history, vectors, parts)
            .select("user_id", "_share", "item_id", "rating", "n", F.explode("z").alias("feature", "z"))
            .withColumn("term", F.col("rating").cast("double") * F.col("z")))


def profile_sums(history: DataFrame, vectors: DataFrame, sums=term_sums) -> DataFrame:
    """The ``sums`` of each shopper's terms by feature, a few rows for each.

    All rows of a shopper lie in one part, and there are as many parts as for the
    ratings: what a task holds doesn't grow with the number of shoppers.

    A catalogue too long to be broadcast is taken in pieces, each with the ratings of its
    items. Only the sums of a piece are stored: a vector is never moved for each of its
    ratings.
    """
    parts = part_count(history)
    of_piece = lambda rated, vec: sums(profile_terms(rated, vec, parts), "user_id", "_share")
    pieces = math.ceil(vectors.count() / PIECE_ITEMS)
    if pieces <= 1:
        return of_piece(history, vectors).repartition(parts, "user_id")
    out = new_run_dir(history.sparkSession, "profile_sums")
    within = F.pmod(F.xxhash64(F.lit(pieces), "item_id"), F.lit(pieces))
    for piece in range(pieces):
        of_piece(history.filter(within == piece), vectors.filter(within == piece)).write.parquet(f"{out}/piece={piece}")
    return history.sparkSession.read.parquet(out).drop("piece").repartition(parts, "user_id")


def profiles(history: DataFrame, vectors: DataFrame, combine: str = "product") -> DataFrame:
    """Per (user, feature) profile rows; ``product`` adds sign, log_abs, log_scale."""
    if combine not in COMBINE_MODES:
        raise ValueError(f"combine must be one of {COMBINE_MODES}, not {combine!r}")
    if combine == "product":
        return product_profile(profile_sums(history, vectors))
    return sum_profile(profile_sums(history, vectors, weight_sums)).withColumn("log_scale", F.lit(0.0))


def profile_maps(prof: DataFrame) -> DataFrame:
    """One row per user: ``user_id, w map<string,double>, log_scale``. A profile has
    at most one entry per feature name, so the collected map is bounded."""
    return prof.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "weight"))).alias("w"),
        F.max("log_scale").alias("log_scale"))


def score_one(history: DataFrame, vectors: DataFrame, combine: str = "product",
              exclude_item: int | None = None) -> DataFrame:
    """Score every candidate of the single shopper in ``history``.

    Returns ``user_id, item_id, score, log_scale``. ``exclude_item`` removes
    one more item (the newly rated one) from the candidates.
    """
    prof = F.broadcast(profile_maps(profiles(history, vectors, combine)))
    seen = history.select("item_id").distinct()
    cands = vectors.select("item_id", "z").join(seen, "item_id", "left_anti")
    if exclude_item is not None:
        cands = cands.where(F.col("item_id") != F.lit(exclude_item).cast("long"))
    joined = cands.join(prof, map_overlap("w", "z") > 0)
    return joined.select("user_id", "item_id", map_dot("w", "z").alias("score"), "log_scale")


def recommend_one(history: DataFrame, vectors: DataFrame, k: int = 10,
                  combine: str = "product", exclude_item: int | None = None) -> DataFrame:
    """Top ``k`` for one shopper: ``user_id, rank, item_id, score, log_scale``."""
    scored = score_one(history, vectors, combine, exclude_item)
    return top_k(scored, "score", "item_id", k).select(
        "user_id", "rank", "item_id", "score", "log_scale")
