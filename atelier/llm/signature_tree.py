"""Documents joined by the Jaccard similarity of their word triples, without a miss.

Two sets as similar as asked differ in few shingles. If shingles are dealt by hash
to more pots than that, similar sets agree on all of some pot: what is in a pot is
a key, and documents that share keys form a cluster. Sets differ in size by a tenth
at most, so keys are made for classes of sizes. Within a cluster, signature trees are searched:
a node holds the OR-combined token bitmaps and the size range of what is below it,
and two trees are traversed together, leaving out pairs of nodes whose largest
possible overlap is too small.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.clusters import classes_within, clusters_by_keys
from atelier.llm.common import id_and_text, read, stored
from atelier.llm.wordhash import LOWER, mixed, word_bounds, word_hashes

SHINGLE_WORDS = 3
PERCENT = 90              # of the union lies in the intersection
STRETCH_BYTES = 6_000_000   # text whose shingles are held at a time
FEW = 3                   # shingles of a pot that say too little
FAN = 8                   # nodes below a node
PAIR_BYTES = 1 << 26      # bitmaps compared at a time
_U = np.uint64
_BLANK = np.zeros(256, bool)
_BLANK[list(b" \t\n\x0b\x0c\r")] = True


def _stretches(batches):
    """(ids, texts) of some rows, about ``STRETCH_BYTES`` of text at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= STRETCH_BYTES or len(ids) == 1 << 16:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every distinct shingle, in order of both.

    A text of fewer words than a shingle has all of them as its only one.
    """
    line = np.frombuffer(b"\n".join(texts).translate(LOWER) + b"\n", np.uint8)
    begin, end = word_bounds(~_BLANK[line])
    doc = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), begin, side="right").astype(np.uint16)
    words = word_hashes(line, begin, end)
    n = np.bincount(doc, minlength=len(texts))
    place = np.arange(len(doc)) - (np.cumsum(n) - n)[doc]
    left = n[doc] - place
    starts = np.flatnonzero((place == 0) | (left >= SHINGLE_WORDS))
    hashes = np.zeros(len(starts), np.uint64)
    padded = np.append(words, np.zeros(SHINGLE_WORDS, np.uint64))
    for i in range(SHINGLE_WORDS):
        hashes = mixed(hashes + np.where(left[starts] > i, padded[starts + i], _U(i)))
    doc = doc[starts]
    order = np.argsort(hashes)
    order = order[np.argsort(doc[order], kind="stable")]
    doc, hashes = doc[order], hashes[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1]))[:len(doc)]
    return doc[new], hashes[new]


def size_classes(most: int, percent: int = PERCENT) -> np.ndarray:
    """The least size of each class, so that similar sets are in one class or in neighbours."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def _sums(groups: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """The sum of the hashes of each group, modulo 2 to the 64th."""
    halves = [np.bincount(groups, half.astype(float), n).astype(np.uint64)
              for half in (hashes & _U(0xFFFFFFFF), hashes >> _U(32))]
    return halves[0] + (halves[1] << _U(32))


def pot_keys(doc: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Document number and value of every key: any two similar, different sets share one.

    A class of sizes has keys for its own documents and those of the next class. The
    sets differ in ``apart`` shingles at most, each of which spoils one pot. There are
    ``spare`` pots more than that, so documents with few poor pots can do without those.
    """
    starts = size_classes(int(sizes.max(initial=0)), percent)
    size_class = np.searchsorted(starts, sizes, side="right") - 1
    found = []
    for lower in (0, 1):
        level = size_class - lower
        most = np.where(level >= 0, starts[np.minimum(level + 1, len(starts) - 1)] - 1, 0)
        apart = most * (100 - percent) // percent    # of sizes x and 100 * x / percent
        spare = np.where(apart > 0, 2 + apart // 20, 0)
        pots = np.where(apart > 0, apart + 1 + spare, 0)    # sets that differ in nothing are copies
        first = np.cumsum(pots) - pots
        used = pots[doc] > 0
        pot = first[doc[used]] + (mixed(hashes[used]) % np.maximum(pots, 1)[doc[used]].astype(np.uint64)).astype(np.int64)
        total = int(pots.sum())
        owner = np.repeat(np.arange(len(sizes)), pots)
        value = mixed(mixed(_sums(pot, hashes[used], total) + (np.arange(total) - first[owner]).astype(np.uint64))
                      + level[owner].astype(np.uint64))
        poor = np.bincount(pot, minlength=total) < FEW
        dropped = poor & (np.bincount(owner[poor], minlength=len(sizes)) <= spare)[owner]
        found.append((owner[~dropped], value[~dropped]))
    return tuple(np.concatenate(column) for column in zip(*found))


def described(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (equal for equal sets, null for none) and ``keys``."""

    def run(batches):
        for ids, texts in _stretches(batches):
            doc, hashes = shingle_sets(texts)
            sizes = np.bincount(doc, minlength=len(ids))
            content = np.stack([_sums(doc, mixed(hashes + _U(seed)), len(ids)) for seed in (1, 2)], axis=1)
            owner, keys = pot_keys(doc, hashes, sizes, percent)
            keys = keys[np.argsort(owner, kind="stable")]
            offsets = np.append(0, np.cumsum(np.bincount(owner, minlength=len(ids)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes),
                 pa.array([c.tobytes() if n else None for c, n in zip(content, sizes)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64)))],
                ["doc_id", "n_shingles", "content", "keys"])

    return id_and_text(docs).select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_shingles long, content binary, keys array<long>")


class SignatureTree:
    """Sets in order of size. ``levels`` hold bitmaps, least and largest size of all nodes, sets first."""

    def __init__(self, sets: list[np.ndarray], shared: np.ndarray):
        sizes = np.array([len(items) for items in sets])
        self.order = np.argsort(sizes, kind="stable")
        owner = np.repeat(np.arange(len(sets)), sizes[self.order])
        items = np.concatenate([sets[i] for i in self.order])
        bit = np.searchsorted(shared, items)
        known = np.flatnonzero(shared[np.minimum(bit, len(shared) - 1)] == items) if len(shared) else np.zeros(0, int)
        width = len(shared) // 64 + 1
        cell = owner[known] * width + bit[known] // 64
        by_cell = np.argsort(cell, kind="stable")
        cell, value = cell[by_cell], _U(1) << (bit[known][by_cell] % 64).astype(np.uint64)
        maps = np.zeros(len(sets) * width, np.uint64)
        starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[:len(cell)])
        if len(starts):
            maps[cell[starts]] = np.bitwise_or.reduceat(value, starts)
        self.levels = [(maps.reshape(len(sets), width), sizes[self.order], sizes[self.order])]
        while len(self.levels[-1][0]) > 1:
            maps, least, most = self.levels[-1]
            starts = np.arange(0, len(maps), FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts)))


def _possible(one: tuple, two: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below nodes ``a`` and ``b`` can be similar. For single sets: whether they are."""
    (maps_a, least_a, most_a), (maps_b, least_b, most_b) = one, two
    keep = (most_a[a] * 100 >= percent * least_b[b]) & (most_b[b] * 100 >= percent * least_a[a])
    step = max(1, PAIR_BYTES // (8 * maps_a.shape[1]))
    at = np.flatnonzero(keep)
    for i in range(0, len(at), step):
        now = at[i:i + step]
        overlap = np.bitwise_count(maps_a[a[now]] & maps_b[b[now]]).sum(axis=1, dtype=np.int64)
        keep[now] = overlap * (100 + percent) >= percent * (least_a[a[now]] + least_b[b[now]])
    return keep


def similar_pairs(sets: list[np.ndarray], others: list[np.ndarray] | None = None,
                  percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all similar pairs within ``sets``, or between ``sets`` and ``others``."""
    items, n = np.unique(np.concatenate([*sets, *(others or [])]), return_counts=True)
    shared = items[n > 1]     # whatever is in one set alone adds to its size only
    one = SignatureTree(sets, shared)
    two = one if others is None else SignatureTree(others, shared)
    up, down = len(one.levels) - 1, len(two.levels) - 1
    a, b = np.zeros(1, int), np.zeros(1, int)
    while len(a):
        keep = _possible(one.levels[up], two.levels[down], a, b, percent)
        a, b = a[keep], b[keep]
        if up == down == 0:
            break
        open_one, open_two = up >= down, down >= up
        if open_one:
            up -= 1
            a, b = _opened(a, b, len(one.levels[up][0]))
        if open_two:
            down -= 1
            b, a = _opened(b, a, len(two.levels[down][0]))
        if others is None:
            a, b = a[a <= b], b[a <= b]
    if others is None:
        a, b = a[a < b], b[a < b]
    return one.order[a], two.order[b]


def _opened(nodes: np.ndarray, partners: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """Every node replaced by those below it, each with the node's partner."""
    children = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
    there = children < below
    return children[there], np.repeat(partners, FAN)[there]


def similar_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Documents link if their sets of word triples are similar, those with equal sets
    too. Null texts count as empty; a document without words has no shingles and no
    links. Rows with one ``doc_id`` are one document. A row with a null ``doc_id``
    has no component of its own, only that of others with its shingles.
    """
    known = stored(described(docs, percent), "signature-tree")
    worded = known.filter("content is not null")
    # one document stands for all with its shingles
    firsts = stored(worded.filter("doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("first")),
                    "signature-tree")
    # equal sets have equal keys, so clusters are of contents first
    node = F.xxhash64("content").alias("doc")
    clusters = clusters_by_keys(worded.select(node, "keys")).join(
        firsts.select(node, F.col("first").alias("doc_id")), "doc").drop("doc")

    def sets(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[i:i + 1], batch.column(1)[i:i + 1],
                     pa.array([shingle_sets([batch.column(2)[i].as_py()])[1].tobytes()], pa.binary())],
                    ["cluster", "doc", "items"])

    members = stored(id_and_text(docs).join(clusters, "doc_id").select(
        "cluster", "doc_id", F.col("text").cast("binary")).mapInArrow(sets, "cluster long, doc long, items binary"),
        "signature-tree")
    labels = classes_within(members, partial(similar_pairs, percent=percent))
    classes = worded.select("doc_id", "n_shingles", "content").join(firsts, "content").join(
        labels.withColumnRenamed("doc", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "first").alias("component_id"))
    return classes.unionByName(known.filter("content is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar documents that every document belongs to."""
    return similar_components(read(spark, data_dir, "documents"))
