"""Groups of linked documents: connected components, and comparing within clusters.

Candidates for a link are given as clusters of documents. A cluster is split into
blocks that one task can hold. Every block is searched on its own first; once its
documents are joined into classes, only documents outside a cluster's main class
still have to meet the other blocks. So a large group of copies costs its size,
not the square of it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.llm.common import stored
from atelier.llm.wordhash import mixed

BLOCK_DOCS = 2048
BLOCK_ITEMS = 1_000_000    # all items of a block's documents
JOB = "clusters"


def _roots(hooks: DataFrame) -> DataFrame:
    """``node`` and the root of the tree in which it hangs, by doubling every step."""
    while True:
        above = hooks.select(F.col("node").alias("up"), F.col("up").alias("top"))
        hooks = stored(hooks.join(above, "up", "left").select(
            "node", F.coalesce("top", "up").alias("up"), F.col("top").isNotNull().alias("moved")), JOB)
        if hooks.filter("moved").isEmpty():
            return hooks.select("node", "up")
        hooks = hooks.drop("moved")


def components(links: DataFrame) -> DataFrame:
    """``doc`` and ``label``, the smallest document reachable by ``links`` (``a``, ``b``).

    Every node hangs itself on its smallest neighbour, and steps are doubled until
    all know their root. Trees are then nodes of the next turn. Turns and doublings
    grow with the logarithm of the longest chain.
    """
    edges = stored(links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), JOB)
    labels = edges.select(F.explode(F.array("node", "other")).alias("doc")).distinct().withColumn("label", F.col("doc"))
    while not edges.isEmpty():
        roots = _roots(edges.groupBy("node").agg(F.min("other").alias("up")))
        top = lambda name: roots.select(F.col("node").alias(name), F.col("up").alias(f"{name}_up"))
        ends = edges.join(top("node"), "node", "left").join(top("other"), "other", "left").select(
            F.coalesce("node_up", "node").alias("a"), F.coalesce("other_up", "other").alias("b"))
        edges = stored(ends.filter("a != b").select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), JOB)
        labels = stored(labels.join(top("label"), "label", "left").select(
            "doc", F.coalesce("label_up", "label").alias("label")), JOB)
    return labels


def clusters_by_key(spread: DataFrame) -> DataFrame:
    """``doc`` and ``cluster`` of all that are connected by common keys; ``spread`` has a row for each ``doc`` and ``key``."""
    crowded = spread.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    held = stored(spread.join(crowded, "key"), JOB)
    return components(held.join(held.groupBy("key").agg(F.min("doc").alias("first")), "key").select(
        F.col("doc").alias("a"), F.col("first").alias("b"))).withColumnRenamed("label", "cluster")


def clusters_by_keys(lists: DataFrame) -> DataFrame:
    """``doc`` and ``cluster`` of all that are connected by common keys; ``lists`` hold ``doc`` and its array of ``keys``.

    Whatever shares keys within a batch is joined there. A key is then shuffled once
    for a batch and not for every document that has it.
    """

    def run(batches):
        for batch in batches:
            docs, row = np.unique(np.asarray(batch.column(0)), return_inverse=True)
            owner = np.repeat(row, np.asarray(pc.list_value_length(batch.column(1))))
            keys, first, group = np.unique(np.asarray(batch.column(1).flatten()), return_index=True, return_inverse=True)
            first = owner[first]
            shared = owner != first[group]
            labels = joined_labels(len(docs), owner[shared], first[group][shared])
            moved = np.flatnonzero(labels != np.arange(len(docs)))
            roots = np.unique(labels[moved])
            key_of = lambda at: mixed(docs[at].view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys, key_of(labels[moved]), key_of(roots)])),
                 pa.array(docs[np.concatenate([labels[first], moved, roots])])], ["key", "doc"])

    held = lists.select("doc", "keys").mapInArrow(run, "key long, doc long")
    links = held.select(F.col("doc").alias("a"), F.min("doc").over(Window.partitionBy("key")).alias("b"))
    return components(links).withColumnRenamed("label", "cluster")


def joined_labels(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """The smallest position reachable from each of ``n`` by the links ``a`` to ``b``."""
    labels = np.arange(n) if labels is None else labels
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        # whole classes move, not the linked rows alone
        np.minimum.at(labels, before[a], low)
        np.minimum.at(labels, before[b], low)
        labels = labels[labels]
        if (labels == before).all():
            return labels


Find = Callable[[list[np.ndarray], "list[np.ndarray] | None"], tuple[np.ndarray, np.ndarray]]


def _searched(find: Find):
    """Search one block, or its guests against it; each document is linked to the first of its class."""

    def run(table: pa.Table) -> pa.Table:
        docs = np.asarray(table["doc"].combine_chunks())
        items = [np.frombuffer(x.as_py(), np.uint64) for x in table["items"]]
        guest = np.asarray(table["guest"].combine_chunks().cast(pa.int8())).astype(bool)
        home, away = np.flatnonzero(~guest), np.flatnonzero(guest)
        pick = lambda at: [items[i] for i in at]
        if len(away):
            a, b = find(pick(away), pick(home))
            a, b = away[a], home[b]
        else:
            a, b = find(pick(home), None)
            a, b = home[a], home[b]
        labels = joined_labels(len(docs), a, b)
        low = np.full(len(docs), np.iinfo(np.int64).max)
        np.minimum.at(low, labels, docs)
        linked = low[labels] != docs
        return pa.table({"a": docs[linked], "b": low[labels][linked]})

    return run


def classes_within(members: DataFrame, find: Find, block_docs: int = BLOCK_DOCS,
                   block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``doc`` and ``label``, the smallest document reachable by links within clusters, where that is another.

    ``members`` hold ``cluster``, ``doc`` and ``items`` (64-bit hashes as bytes).
    ``find`` returns the positions of linked pairs within one list of documents, or
    between two lists.
    """
    sizes = members.groupBy("cluster").agg(
        F.count("*").alias("n"), F.sum(F.octet_length("items") / 8).alias("weight"), F.min("doc").alias("first"))
    blocks = F.ceil(F.greatest(F.col("n") / block_docs, F.col("weight") / block_items, F.lit(1))).cast("int")
    sizes = stored(sizes.select("cluster", "first", blocks.alias("blocks")), JOB)
    # the first document of a cluster is in all blocks, so most of their classes are joined by it
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    home = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    own = members.join(sizes, "cluster").withColumn("guest", F.lit(False))
    dealt = own.withColumn("block", F.explode(F.when(F.col("doc") == F.col("first"), all_blocks).otherwise(F.array(home))))
    search = lambda rows, *keys: stored(
        rows.select(*keys, "doc", "items", "guest").groupBy(*keys).applyInArrow(_searched(find), "a long, b long"), JOB)
    links = search(dealt, "cluster", "block")
    if sizes.filter("blocks > 1").isEmpty():    # every class has been seen as a whole
        return links.select(F.col("a").alias("doc"), F.col("b").alias("label"))
    labelled = own.filter("blocks > 1").join(components(links).withColumnRenamed("label", "class"), "doc", "left").withColumn(
        "class", F.coalesce("class", "doc"))
    main = labelled.groupBy("cluster", "class").agg(F.count("*").alias("n")).groupBy("cluster").agg(
        F.max_by("class", F.struct("n", "class")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
    main = stored(main.filter("others > 0").select(
        "cluster", "main", F.ceil(F.col("others") / block_docs).cast("int").alias("shares")), JOB)
    placed = labelled.join(main, "cluster").withColumn("block", home).withColumn(
        "share", F.pmod(F.xxhash64("doc"), F.col("shares")).cast("int"))
    hosts = placed.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    guests = placed.filter("class != main").withColumn("block", F.explode(all_blocks)).withColumn("guest", F.lit(True))
    return components(links.unionByName(search(hosts.unionByName(guests), "cluster", "block", "share")))
