"""Mixing sources to target weights by Pfair scheduling.

Documents of a source are dealt into blocks. A source with weight ``w`` should
have had ``w * t`` blocks after ``t`` slots, so its block ``j`` may not run
before slot ``floor(j / w)`` and must have run by slot ``ceil((j + 1) / w)``.
Taking the released block with the earliest deadline in every slot keeps each
source less than one block away from its target at all times.

Each source has a schedule of its own, from its exact weight and over all of its
blocks. Only names, weights and numbers of blocks are needed to work out the
slots, which one task does in a single pass; documents then join their block.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice
from math import fsum

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.common import read

BLOCK_DOCUMENTS = 8
REST = ""   # name of the stream of all documents whose source is null or has no weight
SHARES = 1_000   # parts of a source that are numbered apart
PLAN_ROWS = 100_000   # slots that are handed on at a time
_UNIT = 1 << 53   # weights are whole numbers of this part of their sum, as exact as a double
_STREAM_BITS = 32


def schedule(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Stream, number of its block and slot, for all ``blocks`` of every stream.

    Releases and deadlines are computed in whole numbers. On a single line of
    slots the earliest deadline meets every deadline, whichever of equal ones
    goes first. Slots for which no block is released stay empty.
    """
    total = fsum(weights)
    own = [max(1, round(weight / total * _UNIT)) for weight in weights]
    period = sum(own)
    # heaps of times with the number of the stream in the lower bits
    stream = (1 << _STREAM_BITS) - 1
    ready = [-(-period // n) << _STREAM_BITS | i for i, n in enumerate(own) if blocks[i]]
    heapify(ready)
    waiting: list[int] = []
    turn, slot = [0] * len(own), 0
    while ready or waiting:
        if not ready:
            slot = max(slot, waiting[0] >> _STREAM_BITS)
        while waiting and waiting[0] >> _STREAM_BITS <= slot:
            i = heappop(waiting) & stream
            heappush(ready, -(-(turn[i] + 1) * period // own[i]) << _STREAM_BITS | i)
        i = heappop(ready) & stream
        yield i, turn[i], slot
        slot += 1
        turn[i] += 1
        if turn[i] < blocks[i]:
            heappush(waiting, turn[i] * period // own[i] << _STREAM_BITS | i)


def _planned(streams: DataFrame) -> DataFrame:
    """``stream``, ``block`` and ``slot`` from each stream's ``weight`` and number of ``blocks``."""

    def run(batches):
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        if not rows:
            return
        names, weights, blocks = zip(*rows)
        names, plan = pa.array(names), schedule(weights, blocks)
        while rows := list(islice(plan, PLAN_ROWS)):
            stream, block, slot = (pa.array(column, pa.int64()) for column in zip(*rows))
            yield pa.RecordBatch.from_arrays([names.take(stream), block, slot], ["stream", "block", "slot"])

    # one row per stream
    return (streams.select("stream", "weight", "blocks").repartition(1)
            .mapInArrow(run, "stream string, block long, slot long"))


def mix(docs: DataFrame, weights: Mapping[str, float] | None = None,
        block_documents: int = BLOCK_DOCUMENTS, power: float = 0.5) -> DataFrame:
    """``doc_id``, ``source``, ``stream``, ``block`` (of its stream), ``slot`` and ``place``.

    Reading by ``slot``, then ``place``, interleaves the sources to their
    weights. Nothing is dropped or repeated: where a source is used up, its
    later slots stay empty. Without ``weights``, each source has its number of
    documents to the given ``power``. With them, sources that have none, and
    null ones, form one stream under the weight of ``REST`` (the mean weight if
    that isn't given). Within a source the order is a fixed shuffle; repeated
    rows are all placed.
    """
    stream = F.coalesce(F.col("source"), F.lit(REST))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", stream.alias("stream"),
                       F.xxhash64("doc_id").alias("order"))
    if weights is not None:
        given = {source: float(weight) for source, weight in weights.items() if weight > 0}
        given.setdefault(REST, sum(given.values()) / len(given) if given else 1.0)
        known = F.broadcast(docs.sparkSession.createDataFrame(
            list(given.items()), "stream string, weight double"))
        rows = (rows.join(known, "stream", "left")
                .withColumn("stream", F.when(F.col("weight").isNull(), REST).otherwise(F.col("stream")))
                .drop("weight"))
    # a stream is numbered share by share, so that no task numbers a whole source
    dealt = rows.withColumn("share", F.pmod("order", F.lit(SHARES)))
    counts = dealt.groupBy("stream", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("stream").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("stream", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("stream", "share").orderBy("order", "doc_id")
    nth = F.col("nth") + F.col("offset")
    numbered = (dealt.withColumn("nth", F.row_number().over(within) - 1).join(offsets, ["stream", "share"])
                .select("doc_id", "source", "stream", F.floor(nth / block_documents).alias("block"),
                        (nth % block_documents).alias("place")))
    streams = counts.groupBy("stream").agg(F.sum("n").alias("n")).withColumn(
        "blocks", F.ceil(F.col("n") / block_documents))
    streams = (streams.withColumn("weight", F.pow("n", F.lit(power))) if weights is None
               else streams.join(known, "stream"))
    return (numbered.join(_planned(streams), ["stream", "block"])
            .select("doc_id", "source", "stream", "block", "slot", "place"))


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which to read all documents so that small sources are heard early."""
    return mix(read(spark, data_dir, "documents"))
