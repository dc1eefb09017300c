"""Jobs over the encoded item records: parsing, quarantine and vector views.

Every function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.vectors import map_norm, map_shift, normalized, with_vector_stats
from atelier.operators.similarity import parse_item_ref
from atelier.sources.item_records import accepted_items, item_id_conflicts as _conflicts

# The eight label-coded catalogue features, in the order dense vectors use.
CATALOG_FEATURES = ("gender", "articleType", "baseColour", "season", "usage", "year",
                    "brandName", "price")


def item_records_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted item records, one row per (item, feature)."""
    return accepted_items(spark, data_dir).cells().select("item_id", "feature", "value")


def item_records_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item record lines that are not counted, each with its reason."""
    return accepted_items(spark, data_dir).rejects


def item_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids on two or more acceptable lines, and whether the lines agree."""
    return _conflicts(accepted_items(spark, data_dir))


def dense_vectors(items: DataFrame, names=CATALOG_FEATURES) -> DataFrame:
    """``item_id, features array<double>`` for items holding exactly ``names``."""
    exact = (F.size("features") == len(names)) & F.forall(
        F.array(*[F.lit(n) for n in names]), lambda n: F.map_contains_key(F.col("features"), n))
    return items.where(exact).select(
        "item_id", F.array(*[F.col("features")[n] for n in names]).alias("features"))


def item_records_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense eight-feature vectors of the accepted items that carry exactly them."""
    return dense_vectors(accepted_items(spark, data_dir).items)


def _long(vectors: DataFrame) -> DataFrame:
    return vectors.select("item_id", "mean", F.explode("z").alias("feature", "value")).select(
        "item_id", "feature", "mean", "value")


def item_vectors_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature minus the item's own mean, one row per (item, feature)."""
    return _long(normalized(accepted_items(spark, data_dir).items, "center"))


def item_vectors_mean_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature divided by the item's own mean; zero-mean items left out."""
    return _long(normalized(accepted_items(spark, data_dir).items, "mean_scale"))


def item_vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature count, mean, raw norm and centred norm per accepted item."""
    stats = with_vector_stats(accepted_items(spark, data_dir).items)
    return stats.select(
        "item_id", "n_features", "mean", "norm_raw",
        map_norm(map_shift("features", "mean")).alias("norm_centered"))


def zero_norm_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted items whose values are all equal, so their centred vector is zero."""
    items = accepted_items(spark, data_dir).items
    vals = F.map_values("features")
    return (items.where(F.array_min(vals) == F.array_max(vals))
            .select("item_id", F.size("features").cast("long").alias("n_features"),
                    F.array_min(vals).alias("value"))
            .withColumn("all_zero", F.col("value") == 0))


def item_vector_lookup(spark: SparkSession, data_dir: str, item_ref="11") -> DataFrame:
    """One item's features, found by an id given as text or as a number."""
    cells = accepted_items(spark, data_dir).cells()
    qid = parse_item_ref(item_ref)
    if qid is None:
        return cells.where(F.lit(False)).select("item_id", "feature", "value")
    return cells.where(F.col("item_id") == F.lit(qid).cast("long")).select(
        "item_id", "feature", "value")
