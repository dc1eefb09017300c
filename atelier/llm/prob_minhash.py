"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document is the multiset of its five-word shingles. Every distinct shingle
sends arrivals of a Poisson process whose rate is its count to random registers;
a register remembers the shingle of its earliest arrival, and a shingle stops
once it is later than every register. Registers of two documents agree with
their probability Jaccard similarity. Bands of registers name buckets, and
documents that meet in a bucket are verified on their shingles.

Documents with equal shingles are one node from the start. Buckets are never
expanded into pairs: documents connected by buckets form a cluster, and a task
compares each document with those of its cluster that aren't in its class yet.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.clusters import classes_within, clusters_by_key, joined_labels
from atelier.llm.common import id_and_text, read, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 32, 6   # a pair at the threshold is missed once in 15,000
STRETCH_BYTES = 3_000_000   # text whose shingles are held at a time
_U = np.uint64
_ODD = 0x9E3779B97F4A7C15
_POWER = _U(0x5851F42D4C957F2D)
_INVERSE = _U(pow(0x5851F42D4C957F2D, -1, 1 << 64))
# A-Z in lower case; digits, letters and all non-ASCII bytes make words
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                    else 32 for b in range(256))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every shingle of some texts, in text order.

    A text of fewer words than a shingle has all of them as its only one.
    """
    ends = np.cumsum([len(text) + 1 for text in texts])
    line = np.frombuffer(b" ".join(texts).translate(_WORD_BYTES) + b" ", np.uint8)
    edge = np.flatnonzero(np.diff((line != 32).astype(np.int8), prepend=0))
    begin, end = edge[::2], edge[1::2]
    total = np.cumsum(np.append(_U(0), line * _powers(_POWER, len(line))))
    words = _mixed((total[end] - total[begin]) * _powers(_INVERSE, len(line) + 1)[begin])
    doc = np.searchsorted(ends, begin, side="right")
    n = np.bincount(doc, minlength=len(texts))
    first = np.cumsum(n) - n
    place = np.arange(len(doc)) - first[doc]
    kept = np.flatnonzero((place == 0) | (place + SHINGLE_WORDS <= n[doc]))
    hashes = np.zeros(len(kept), np.uint64)
    for i in range(SHINGLE_WORDS):
        inside = place[kept] + i < n[doc[kept]]
        word = words[np.minimum(kept + i, len(words) - 1)]
        hashes = hashes * _U(_ODD) + np.where(inside, word, _U(i))
    return doc[kept], _mixed(hashes)


def signatures(doc: np.ndarray, items: np.ndarray, weights: np.ndarray, n: int,
               registers: int) -> np.ndarray:
    """For ``n`` documents the item of the earliest arrival in each register."""
    earliest, owner = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    clock, turn = np.zeros(len(items)), 0
    while len(items):
        draw = _mixed(items + _U(turn * _ODD & 0xFFFFFFFFFFFFFFFF))
        clock = clock - np.log(((draw >> _U(11)).astype(float) + 0.5) / (1 << 53)) / weights
        at = doc * registers + (_mixed(draw) % _U(registers)).astype(np.int64)
        np.minimum.at(earliest, at, clock)
        won = earliest[at] == clock
        owner[at[won]] = items[won]
        going = clock < earliest.reshape(n, registers).max(axis=1)[doc]   # later ones can't win
        doc, items, weights, clock = doc[going], items[going], weights[going], clock[going]
        turn += 1
    return owner.reshape(n, registers)


def _counted(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (document, hash) pairs and how often each occurs."""
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1]))[:len(doc)]
    starts = np.flatnonzero(new)
    return doc[starts], hashes[starts], np.diff(np.append(starts, len(doc)))


def _stretches(batch: pa.RecordBatch):
    """(ids, texts) of a batch, about ``STRETCH_BYTES`` of text at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0), batch.column(1)):
        ids.append(doc_id.as_py())
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= STRETCH_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``content`` (equal for equal shingles) and ``bands``, a hash of each band.

    A text without any word is only equal to itself and has no bands.
    """

    def run(batches):
        for batch in batches:
            for ids, texts in _stretches(batch):
                doc, items, counts = _counted(*shingles(texts))
                n = len(ids)
                content = np.zeros((n, 2), np.uint64)
                for half in (0, 1):
                    np.add.at(content[:, half], doc, _mixed(
                        items * _U(2 * half + 1) + counts.astype(np.uint64) * _U(_ODD)))
                worded = np.bincount(doc, minlength=n) > 0
                owners = signatures(doc, items, counts.astype(float), n, BANDS * BAND_ROWS)
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
                for row in range(BAND_ROWS):
                    keys = _mixed(keys * _U(_ODD) + owners[:, row::BAND_ROWS])
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()),
                    pa.array([c.tobytes() if w else b"=" + text
                              for c, w, text in zip(content, worded, texts)], pa.binary()),
                    pa.array([k if w else [] for k, w in zip(keys.view(np.int64), worded)],
                             pa.list_(pa.int64()))], ["doc_id", "content", "bands"])

    texts = id_and_text(docs)
    return texts.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, content binary, bands array<long>")


def shingle_multisets(docs: DataFrame) -> DataFrame:
    """``cluster``, ``doc`` and ``items``: the hashes of all shingles of a text, sorted."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                items = np.sort(shingles([batch.column(2)[i].as_py()])[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + 1], batch.column(1)[i:i + 1], pa.array([items.tobytes()], pa.binary())],
                    ["cluster", "doc", "items"])

    return docs.select("cluster", "doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "cluster long, doc long, items binary")


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Probability Jaccard similarity of two multisets; Jaccard where nothing repeats.

    The sum over i of 1 / sum over j of max(a_j / a_i, b_j / b_i). With items in
    order of a_j : b_j, the larger term is a's up to i and b's beyond it.
    """
    items, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    in_a = np.bincount(at[:len(a)], minlength=len(items)).astype(float)
    in_b = np.bincount(at[len(a):], minlength=len(items)).astype(float)
    order = np.argsort(-in_a / (in_a + in_b), kind="stable")
    in_a, in_b = in_a[order], in_b[order]
    both = (in_a > 0) & (in_b > 0)
    upto, beyond = np.cumsum(in_a)[both], (in_b.sum() - np.cumsum(in_b))[both]
    return float((1 / (upto / in_a[both] + beyond / in_b[both])).sum())


def near_pairs(sets: list[np.ndarray], others: list[np.ndarray] | None = None,
               threshold: float = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near-duplicates that join the same classes as all near pairs do.

    One document at a time is compared with all that aren't in its class yet. Two
    multisets are no more alike than the sum of their smaller shares of each shingle;
    where nothing repeats in either, the number of common shingles decides at once.
    """
    guests, hosts = len(sets), len(others or [])
    everyone = [*sets, *(others or [])]
    size = np.array([len(items) for items in everyone])
    ids = np.unique(np.concatenate(everyone), return_inverse=True)[1]
    cell, count = np.unique(np.repeat(np.arange(len(size)), size) * (ids.max(initial=0) + 1) + ids, return_counts=True)
    owner, item = np.divmod(cell, ids.max(initial=0) + 1)
    ends = np.cumsum(np.bincount(owner, minlength=len(size)))
    plain = np.bincount(owner, minlength=len(size)) == size
    share, own = count / size[owner], np.zeros(ids.max(initial=0) + 1)
    labels, found = np.arange(len(size)), []
    for i in range(guests):
        first = guests if hosts else i + 1
        apart = np.flatnonzero(labels[first:] != labels[i]) + first
        if not len(apart):
            continue
        mine = slice(ends[i - 1] if i else 0, ends[i])
        theirs = slice(ends[first - 1], None)
        own[item[mine]] = share[mine]
        common = np.minimum(own[item[theirs]], share[theirs])
        bound = np.bincount(owner[theirs], common, len(size))[apart]
        shared = np.bincount(owner[theirs], own[item[theirs]] > 0, len(size))[apart]
        own[item[mine]] = 0
        exact = plain[apart] & plain[i]
        near = exact & (np.round(shared / (size[apart] + size[i] - shared), 12) >= threshold)   # a tie counts
        new = list(apart[near])
        for j in apart[~exact & (bound >= threshold - 1e-9)]:
            if round(probability_jaccard(everyone[i], everyone[j]), 12) >= threshold:
                new.append(j)
        if new:
            found += [(i, j) for j in new]
            labels = joined_labels(len(labels), np.full(len(new), i), np.array(new), labels)
    a, b = np.array(found, int).reshape(-1, 2).T
    return a, b - guests if hosts else b


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of its near-duplicates.

    A document without near-duplicates is its own class. Null texts count as
    empty ones, and all empty texts are copies. Rows with one ``doc_id`` are one
    document; a row with a null ``doc_id`` has a null class.
    """
    sketched = stored(sketches(docs), "near-duplicates")
    known = sketched.filter("doc_id is not null")
    copies = stored(known.groupBy("content").agg(F.min("doc_id").alias("first")), "near-duplicates")
    spread = known.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("doc"), F.explode("bands").alias("key")).distinct()
    clusters = clusters_by_key(spread).withColumnRenamed("doc", "doc_id")
    members = stored(shingle_multisets(id_and_text(docs).join(clusters, "doc_id")), "near-duplicates")
    labels = classes_within(members, partial(near_pairs, threshold=threshold)).withColumnRenamed("doc", "first")
    classes = known.select("doc_id", "content").join(copies, "content").join(labels, "first", "left").groupBy(
        "doc_id").agg(F.min(F.coalesce("label", "first")).alias("class_id"))
    return sketched.select("doc_id").join(classes, "doc_id", "left")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
