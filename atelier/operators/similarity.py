"""Items most similar to one query item, by cosine over feature maps.

The query item is at most one row (item ids are unique after parsing), so it
is broadcast and joined to every candidate with the predicate
``item_id != query_id``; the dot product and the shared-feature count are then
row-local map expressions. No catalogue row is shuffled, and the top k comes
from one ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions.ranking import top_k
from atelier.functions.vectors import map_dot, map_overlap, normalized


MAX_ID = 2 ** 63 - 1


def parse_item_ref(ref) -> int | None:
    """An item reference given as a number or as text: text is trimmed of spaces
    and tabs and must then be ASCII digits. Returns None when it does not parse
    or is larger than any item id."""
    if ref is None or isinstance(ref, bool):
        return None
    if isinstance(ref, int):
        return ref if abs(ref) <= MAX_ID else None
    text = str(ref).strip(" \t")
    if text and all("0" <= ch <= "9" for ch in text):
        return parse_item_ref(int(text))
    return None


def item_id_from_text(text) -> int | None:
    """The item id whose decimal form is exactly ``text``, so "011" names no item."""
    number = parse_item_ref(text)
    return number if str(number) == str(text) else None


def pair_stats(vectors: DataFrame, query_id: int | None) -> DataFrame:
    """Every candidate of ``query_id`` with dot, overlap, both norms and similarity.

    ``vectors`` is ``item_id, z, norm`` (see :func:`normalized`). Zero-norm
    items are no candidates, and a zero-norm or unknown query gives no rows.
    """
    live = vectors.where(F.col("norm") != 0)
    qid = F.lit(query_id).cast("long") if query_id is not None else F.lit(None).cast("long")
    query = live.where(F.col("item_id") == qid).select(
        F.col("item_id").alias("query_id"), F.col("z").alias("_qz"),
        F.col("norm").alias("norm_query"))
    pairs = live.join(F.broadcast(query), F.col("item_id") != F.col("query_id"))
    stats = pairs.select(
        "query_id", "item_id",
        map_dot("_qz", "z").alias("dot"),
        map_overlap("_qz", "z").cast("long").alias("overlap"),
        "norm_query", F.col("norm").alias("norm_item"))
    return (stats.where(F.col("overlap") > 0)
            .withColumn("similarity", F.col("dot") / (F.col("norm_query") * F.col("norm_item"))))


def similar_items(items: DataFrame, query_id: int | None, k: int = 10,
                  normalize: str = "center", min_overlap: int | None = None,
                  min_similarity: float | None = None) -> DataFrame:
    """Top ``k`` candidates of ``query_id``: ``query_id, rank, item_id, similarity, overlap``.

    ``items`` is ``item_id, features``. Optional thresholds keep only
    candidates sharing at least ``min_overlap`` features and with similarity
    strictly above ``min_similarity``.
    """
    stats = pair_stats(normalized(items, normalize), query_id)
    if min_overlap is not None:
        stats = stats.where(F.col("overlap") >= min_overlap)
    if min_similarity is not None:
        stats = stats.where(F.col("similarity") > min_similarity)
    best = top_k(stats, "similarity", "item_id", k)
    return best.select("query_id", "rank", "item_id", "similarity", "overlap")
