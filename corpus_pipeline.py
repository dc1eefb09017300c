"""From raw documents to a tokenised training corpus, in five stages.

Junk goes, one document of each group of near-duplicates stays, personal data is
masked, sources are interleaved to their weights, and the texts are encoded.
Every stage takes what the one before it kept and is written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm import bpe, mixing, pii, prob_minhash, quality
from atelier.llm.common import read
from atelier.session import new_run_dir


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    rejected = quality.classify(docs, read(spark, data_dir, "labels")).filter("predicted = 0")
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates."""
    others = prob_minhash.near_duplicates(docs).filter("class_id != doc_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.mask_documents(docs)


def _in_mixed_order(docs: DataFrame) -> DataFrame:
    """All documents, sorted by the ``slot`` and ``place`` at which training should read them."""
    order = mixing.mix(docs)
    turns = order.groupBy("doc_id").agg(F.min(F.struct("slot", "place")).alias("_turn"))
    return (docs.join(turns, "doc_id", "left").repartitionByRange("_turn")
            .sortWithinPartitions("_turn").select(*docs.columns, "_turn.slot", "_turn.place"))


def interleave_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, written in the order in which training should read them."""
    return _in_mixed_order(docs).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``tokens`` (little-endian unsigned 32-bit ids), ``slot`` and ``place``.

    Files are read in any order, so the mixed order is worked out again here. It
    is the order of the rows written and that of ``slot``, then ``place``.
    """
    encoded = bpe.encode_documents(_in_mixed_order(docs), bpe.vocabulary_of(), "slot", "place")
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens",
                          "slot", "place")


STAGES = [
    ("quality classifier", drop_junk),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", interleave_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the encoded corpus."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = new_run_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
