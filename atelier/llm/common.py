"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.session import new_run_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def id_and_text(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` and the given columns alone, with a null text as the empty text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"), *columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared checkpoint storage and read it back.

    What follows then starts from files that outlive any executor, and nothing
    is computed twice.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
