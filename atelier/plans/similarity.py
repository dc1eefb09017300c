"""Similar-item jobs for one query item."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.vectors import normalized
from atelier.operators.similarity import item_id_from_text, pair_stats, parse_item_ref, similar_items
from atelier.sources.item_records import accepted_items

# The query item of the sample similarity request.
SAMPLE_ITEM = 11


def similar_items_centered(spark: SparkSession, data_dir: str, query=SAMPLE_ITEM,
                           k: int = 10) -> DataFrame:
    """The k items most similar to ``query`` by cosine of mean-centred vectors."""
    items = accepted_items(spark, data_dir).items
    return similar_items(items, parse_item_ref(query), k, "center").drop("overlap")


def similar_items_raw_top5(spark: SparkSession, data_dir: str, query: str = str(SAMPLE_ITEM),
                           k: int = 5) -> DataFrame:
    """The five most similar items by raw cosine, with ids as decimal text."""
    items = accepted_items(spark, data_dir).items
    best = similar_items(items, item_id_from_text(query), k, "none")
    return best.select(F.col("query_id").cast("string").alias("query_id"), "rank",
                       F.col("item_id").cast("string").alias("item_id"), "similarity")


def similar_items_thresholded(spark: SparkSession, data_dir: str, query=SAMPLE_ITEM, k: int = 5,
                              min_overlap: int = 2, min_similarity: float = 0.0) -> DataFrame:
    """Raw-cosine similar items sharing at least two features, with positive similarity."""
    items = accepted_items(spark, data_dir).items
    return similar_items(items, parse_item_ref(query), k, "none",
                         min_overlap=min_overlap, min_similarity=min_similarity)


def similar_pair_stats(spark: SparkSession, data_dir: str, query=SAMPLE_ITEM) -> DataFrame:
    """Dot product, overlap and both norms of every candidate of one query item."""
    items = accepted_items(spark, data_dir).items
    return pair_stats(normalized(items, "center"), parse_item_ref(query)).select(
        "query_id", "item_id", "dot", "overlap", "norm_query", "norm_item", "similarity")
