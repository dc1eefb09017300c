"""Quality classifier: regularised quadratic discriminant analysis.

Each document becomes a vector of transformed text statistics. The two classes
are Gaussians whose covariances are shrunk towards the pooled one and towards
its diagonal; a score is the posterior probability of good quality, from the
difference of Mahalanobis log-densities. The Cholesky factors are computed once
and sent with the model. Everything learned comes from two rows of sums, which
Spark adds up over all labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.common import id_and_text, read, stored

THRESHOLD = 0.3
FOLDS = 5   # of the documents, one part in so many is held out from learning
STATISTICS = ("words", "word_length", "line_length", "upper", "digits", "ends", "marks",
              "symbols", "distinct_words", "distinct_lines", "word_spread")
_ENDS = np.frombuffer(b".,;:'\"-?()\n", np.uint8)
_UPPER, _DIGITS = slice(65, 91), slice(48, 58)


def statistics(text: bytes) -> list[float]:
    """The text statistics of one document, each on a scale where it is roughly
    normal: logarithms of lengths, square roots of shares."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    n, n_words = max(1, len(text)), max(1, len(words))
    lengths = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    ascii_marks = counts[33:127].sum() - counts[48:58].sum() - counts[65:91].sum() - counts[97:123].sum()
    ends = counts[_ENDS].sum()
    share = lambda part: float(np.sqrt(part / n))
    return [float(np.log1p(len(words))), float(np.log1p(lengths.mean())),
            float(np.log1p(len(words) / max(1, len(lines)))), share(counts[_UPPER].sum()),
            share(counts[_DIGITS].sum()), share(ends), share(counts[33]),
            share(max(0, ascii_marks + counts[10] - ends - counts[33])),
            float(np.sqrt(len(set(words)) / n_words)),
            float(np.sqrt(len(set(lines)) / max(1, len(lines)))), float(np.log1p(lengths.std()))]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its statistics as an array. Null texts count as empty."""

    def run(batches):
        for batch in batches:
            rows = [statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])

    texts = id_and_text(docs)
    return texts.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, x array<double>")


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log-weights of the two classes."""

    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    offsets: list[float]

    def good(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1 for each row of ``x``."""
        bad, good = (offset - np.square((x - mean) @ whitener.T).sum(axis=1) / 2
                     for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-4) -> Discriminant:
    """Learn from rows of ``x`` and ``y`` (0 or 1).

    Only counts, sums and products per class reach the Spark driver. A class
    without documents takes the pooled mean and covariance; without any labels
    every score is one half.
    """
    size = len(STATISTICS)
    x = [F.col("x")[i] for i in range(size)]
    products = [F.sum(x[i] * x[j]) for i in range(size) for j in range(i, size)]
    sums = (labelled.groupBy("y")
            .agg(F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("s"),
                 F.array(*products).alias("p")).collect())
    counts, means, scatter = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in sums:
        second = np.zeros((size, size))
        second[np.triu_indices(size)] = row.p
        second = np.triu(second) + np.triu(second, 1).T
        counts[row.y], means[row.y] = row.n, np.array(row.s) / row.n
        scatter[row.y] = second - row.n * np.outer(means[row.y], means[row.y])
    total = max(1.0, counts.sum())
    pooled = scatter.sum(axis=0) / total + ridge * np.eye(size)
    center = (counts[:, None] * means).sum(axis=0) / total
    model = Discriminant([], [], [])
    for y in (0, 1):
        own = scatter[y] / counts[y] if counts[y] else pooled
        weight = counts[y] / (counts[y] + size)   # few documents lean on the pooled covariance
        own = weight * own + (1 - weight) * pooled
        own = (1 - shrinkage) * own + shrinkage * np.diag(np.diag(pooled)) + ridge * np.eye(size)
        factor = np.linalg.cholesky(own)
        model.means.append(means[y] if counts[y] else center)
        model.whiteners.append(np.linalg.inv(factor))
        model.offsets.append(float(np.log((counts[y] + 1) / (total + 2))
                                   - np.log(np.diag(factor)).sum()))
    return model


def score(features: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score``: the probability of good quality, 0 to 1."""

    def run(batches):
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.good(x))],
                                             ["doc_id", "score"])

    return features.select("doc_id", "x").mapInArrow(run, "doc_id long, score double")


def classify(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Labels other than 0 and 1 and labels of held-out documents are not learned
    from. Repeated documents are scored each; null texts count as empty ones.
    """
    features = stored(text_statistics(docs), "text-statistics")   # one pass over the texts
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("y"))
    known = known.filter(F.col("y").isin(0, 1) & ~held_out(F.col("doc_id"))).distinct()
    scored = score(features, fit(features.join(known, "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a classifier learned from the labels table."""
    return classify(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
