"""Gap-free ordered numbering without a single-partition window.

``Window.orderBy`` with no partition sends every row to one task. Instead the
rows are range-partitioned on the order key and sorted within partitions; each
row's position is its partition's offset (a prefix sum over per-partition
counts, one small row per partition) plus its index inside the partition. The
numbered rows are checkpointed first, so a recomputation after a lost executor
can never renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import reliable_checkpoint


def dense_positions(df: DataFrame, order: Sequence[str | Column], out_col: str,
                    partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row in ascending ``order``.

    The order key must be unique for the numbering to be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    parted = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = reliable_checkpoint(parted.withColumns({
        "_pid": F.spark_partition_id().cast("long"),
        "_mid": F.monotonically_increasing_id(),
    }))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    # one offset row per partition: a size fixed by the partition count
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, (F.col("_off") + local).cast("long"))
            .drop("_pid", "_mid", "_off"))
