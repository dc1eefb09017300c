"""Column expressions over item feature maps (``map<string,double>``).

An item is a map from feature name to value, so ragged items keep their own
keys and an absent key is never a stored zero. All functions build JVM-side
higher-order expressions; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NORMALIZE_MODES = ("center", "mean_scale", "none")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def map_sum(m) -> Column:
    return F.aggregate(F.map_values(_c(m)), F.lit(0.0), lambda acc, x: acc + x)


def map_mean(m) -> Column:
    """Average of the item's own values (absent keys take no part).

    The mean of equal values is exactly that value, so they centre to zeros.
    """
    values = F.map_values(_c(m))
    return (F.when(F.array_min(values) == F.array_max(values), F.array_min(values))
            .otherwise(F.try_divide(map_sum(m), F.size(_c(m)).cast("double"))))


def map_norm(m) -> Column:
    """Euclidean norm over all of the item's values."""
    return F.sqrt(F.aggregate(F.map_values(_c(m)), F.lit(0.0), lambda acc, x: acc + x * x))


def map_shift(m, by) -> Column:
    return F.transform_values(_c(m), lambda k, v: v - _c(by))


def map_scale(m, by) -> Column:
    return F.transform_values(_c(m), lambda k, v: F.try_divide(v, _c(by)))


def map_dot(q, c) -> Column:
    """Sum over the keys of ``q`` that ``c`` also holds of ``q[f] * c[f]``."""
    cm = _c(c)
    return F.aggregate(
        F.map_keys(_c(q)), F.lit(0.0),
        lambda acc, k: acc + F.coalesce(F.try_element_at(_c(q), k) * F.try_element_at(cm, k),
                                        F.lit(0.0)))


def map_overlap(q, c) -> Column:
    """Number of keys shared by two maps."""
    cm = _c(c)
    return F.size(F.filter(F.map_keys(_c(q)), lambda k: F.map_contains_key(cm, k)))


def with_vector_stats(items: DataFrame, features: str = "features") -> DataFrame:
    """Add ``n_features``, ``mean``, ``norm_raw``; the mean is its own column so
    lambdas that use it read a value instead of recomputing the sum."""
    return items.withColumns({
        "n_features": F.size(features).cast("long"),
        "mean": map_mean(features),
        "norm_raw": map_norm(features),
    })


def normalized(items: DataFrame, mode: str = "center", features: str = "features") -> DataFrame:
    """Return ``item_id, mean, z, norm`` where ``z`` is the normalised map.

    ``center`` subtracts the item's own mean, ``mean_scale`` divides by it and
    drops items whose mean is exactly 0, ``none`` keeps the raw values. The
    norm is taken over all of the item's features after normalising.
    """
    if mode not in NORMALIZE_MODES:
        raise ValueError(f"normalize must be one of {NORMALIZE_MODES}, not {mode!r}")
    stats = items.select("item_id", features, map_mean(features).alias("mean"))
    if mode == "center":
        z = stats.select("item_id", "mean", map_shift(features, "mean").alias("z"))
    elif mode == "mean_scale":
        z = stats.where(F.col("mean") != 0).select(
            "item_id", "mean", map_scale(features, "mean").alias("z"))
    else:
        z = stats.select("item_id", "mean", F.col(features).alias("z"))
    return z.withColumn("norm", map_norm("z"))
