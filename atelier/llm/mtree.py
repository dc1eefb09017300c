"""Exact top-k search by inner product with M-trees and best-first search.

An inner product becomes a distance when every vector gets one more component
that brings all of them to the same length: the nearest are then the highest
products. An M-tree keeps vectors in pages below nodes that know a pivot, a
covering radius and each child's distance to it, so by the triangle inequality
whole pages and single entries are passed over without a computation.

Vectors are dealt by hash into shards of bounded size, queries into blocks; one
task builds a shard's tree and answers one block with it, and the winners of
all shards are merged. Of equal vectors only as many as a result can hold go
into the trees, so a vector that a third of the rows share costs nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.common import read

SHARD_VECTORS = 4_096
BLOCK_QUERIES = 4_096
PAGE = 512   # entries of a leaf, at most
FANOUT = 16
_HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


@dataclass
class Node:
    """A subtree: its pivot and radius, and for what lies directly below (rows of
    a leaf or child nodes) the vectors and their distances to the pivot."""

    radius: float
    vectors: np.ndarray
    to_parent: np.ndarray
    rows: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)


def build(vectors: np.ndarray, rows: np.ndarray, pivot: np.ndarray) -> Node:
    """The tree over some rows of ``vectors``, below ``pivot``."""
    own = vectors[rows]
    distances = np.linalg.norm(own - pivot, axis=1)
    radius = float(distances.max(initial=0.0))
    if len(rows) <= PAGE:
        return Node(radius, own, distances, rows)
    pivots = own[np.linspace(0, len(rows) - 1, FANOUT).astype(int)]
    nearest = np.argmin((pivots ** 2).sum(axis=1) - 2 * own @ pivots.T, axis=1)
    if np.bincount(nearest).max() > 0.9 * len(rows):   # pivots that don't part the rows
        nearest = np.arange(len(rows)) % FANOUT
    used = np.unique(nearest)
    children = [build(vectors, rows[nearest == p], pivots[p]) for p in used]
    return Node(radius, pivots[used], np.linalg.norm(pivots[used] - pivot, axis=1), None, children)


def search(root: Node, pivot: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int,
           ceiling: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the ``k`` best rows, ties to the smaller id.

    ``ceiling`` is the squared length that all vectors were brought to.
    """
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    reach = math.inf   # distance of the k-th best so far
    square = float(query @ query) + ceiling
    slack = 1e-9 * (1 + math.sqrt(square))
    queue = [(0.0, 0, root, float(np.linalg.norm(query - pivot)))]
    entered = 1
    while queue:
        bound, _, node, away = heappop(queue)
        if bound > reach + slack:
            break
        # |d(query, parent) - d(entry, parent)| never exceeds d(query, entry)
        gap = np.abs(away - node.to_parent)
        if node.rows is not None:
            near = gap <= reach + slack
            best = np.concatenate([best, np.rint(node.vectors[near] @ query)])
            best_ids = np.concatenate([best_ids, ids[node.rows[near]]])
            top = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[top], best_ids[top]
            if len(best) == k:
                reach = math.sqrt(max(0.0, square - 2 * best[-1]))
            continue
        for child in np.flatnonzero(gap - [c.radius for c in node.children] <= reach + slack):
            distance = float(np.linalg.norm(query - node.vectors[child]))
            least = max(0.0, distance - node.children[child].radius)
            if least <= reach + slack:
                heappush(queue, (least, entered, node.children[child], distance))
                entered += 1
    return best_ids, best


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def quantised(vector: Column, scale: int = 64) -> Column:
    """Components as whole numbers, ``floor(scale * x)``; null for a vector that is
    null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < F.lit(math.inf), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's best candidates.

    Both frames hold ``vec_id`` and ``v``, an array of whole numbers. A query's
    own ``vec_id`` is no candidate for it. Rows with a null take no part, equal
    rows count once, and shorter vectors are filled up with zeros.
    """
    queries, candidates = (df.select("vec_id", "v").dropna().distinct() for df in (queries, candidates))
    copies = Window.partitionBy("v").orderBy("vec_id")
    candidates = candidates.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    square = F.aggregate("v", F.lit(0).cast("long"), lambda total, x: total + x * x)
    n, width, ceiling = candidates.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
    n_queries, query_width = queries.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(width or 0, query_width or 0)
    shards, blocks = -(-n // SHARD_VECTORS), -(-n_queries // BLOCK_QUERIES)

    def answer(rows: pa.Table, asked: pa.Table) -> pa.Table:
        hits: list[tuple] = [(np.zeros(0, np.int64),) * 3]
        if len(rows) and len(asked):
            ids, vectors = rows["vec_id"].to_numpy(), _matrix(rows["v"], width)
            lift = np.sqrt(np.maximum(0, ceiling - np.square(vectors).sum(axis=1)))
            vectors = np.column_stack([vectors, lift])
            pivot = vectors.mean(axis=0)
            tree = build(vectors, np.arange(len(ids)), pivot)
            wanted = np.column_stack([_matrix(asked["v"], width), np.zeros(len(asked))])
            for query_id, query in zip(asked["vec_id"].to_pylist(), wanted):
                found, score = search(tree, pivot, ids, query, k + 1, float(ceiling))
                other = found != query_id
                hits.append((np.full(int(other.sum()), query_id), found[other],
                             score[other].astype(np.int64)))
        return pa.Table.from_arrays([pa.array(np.concatenate(part)) for part in zip(*hits)], schema=_HITS)

    deal = lambda df, own, own_n, other, other_n: (
        df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, own_n))))
        .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"),
                                                 F.lit(max(1, other_n) - 1).cast("long"))))
        .select("shard", "block", "vec_id", "v"))
    hits = (deal(candidates, "shard", shards, "block", blocks).groupBy("shard", "block")
            .cogroup(deal(queries, "block", blocks, "shard", shards).groupBy("shard", "block"))
            .applyInArrow(answer, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` highest inner products for every ``every``-th embedding, against all."""
    vectors = read(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), quantised(F.col("embedding")).alias("v"))
    return top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)
