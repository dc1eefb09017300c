"""Document fingerprints: a homomorphic multiset hash over paragraphs.

A document is the multiset of its paragraphs. Each paragraph has a wide vector
hashed from it, and a fingerprint is the sum of its paragraphs' vectors, lane by
lane, modulo powers of two. So the order of paragraphs doesn't matter, and a
paragraph is inserted or deleted by adding or subtracting its own fingerprint,
without the rest of the text.

The vector has two parts. ``PARAGRAPH_BITS`` wide lanes are hashed from the whole
paragraph: they decide whether two documents have the same paragraphs. Narrow lanes
are the sum of one bit vector for each of its clauses. Read as sums of +1 and -1,
they tell how much two documents share: the squared length of their difference
grows with the clauses in which they differ.

Narrow lanes lie four to a long, each with a spare bit above it that catches the
carry and is cleared after every addition. Everything is plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.common import id_and_text, read

LANE_BITS, LANE_STRIDE, LANES_PER_WORD = 14, 15, 4
SEEDS = (0, 1)   # one 64-bit hash of a clause for each; 60 of its bits are used
PARAGRAPH_SEEDS = (2, 3)   # one wide lane for each
PARAGRAPH_BITS = 60
PARAGRAPH_ENDS = r"\n+"
CLAUSE_ENDS = r"[\n.,;:!?]+"   # a new line ends a paragraph and with it a clause
_LANE = (1 << LANE_BITS) - 1
_ONES = sum(1 << LANE_STRIDE * lane for lane in range(LANES_PER_WORD))
_LANES = _LANE * _ONES
_SPARE = (_LANE + 1) * _ONES
_NARROW_WORDS = len(SEEDS) * LANE_STRIDE + 1   # the last one counts clauses
_WIDE = (1 << PARAGRAPH_BITS) - 1
BUCKETS_PER_PARTITION = 8


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: packed narrow lanes, the number of clauses, wide lanes.

    Texts have equal fingerprints if they have the same paragraphs, in any order; empty
    lines don't count. The empty text, like a null one, has only zeros.
    """
    pieces = lambda ends: F.filter(F.split(F.coalesce(text, F.lit("")), ends), lambda piece: piece != "")
    hashes = lambda found: F.array(*[_hashes(found, seed) for seed in SEEDS])
    narrow = _let(_let(pieces(CLAUSE_ENDS), hashes), lambda both: F.array(
        *[_lanes(both[i], shift) for i in range(len(SEEDS)) for shift in range(LANE_STRIDE)],
        F.size(both[0]).cast("long").bitwiseAND(_LANE)))
    wide = _let(pieces(PARAGRAPH_ENDS), lambda found: F.array(*[_wide_lane(found, seed) for seed in PARAGRAPH_SEEDS]))
    return F.concat(narrow, wide)


def _wide_lane(paragraphs: Column, seed: int) -> Column:
    return F.aggregate(_hashes(paragraphs, seed), F.lit(0).cast("long"),
                       lambda total, h: (total + h.bitwiseAND(_WIDE)).bitwiseAND(_WIDE))


def _hashes(clauses: Column, seed: int) -> Column:
    return F.transform(clauses, lambda c: F.xxhash64(c, F.lit(seed)))


def _lanes(hashes: Column, shift: int) -> Column:
    """How many hashes have each of the bits ``shift``, ``shift + LANE_STRIDE``, ..."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
        total + F.shiftrightunsigned(h, shift).bitwiseAND(_ONES)).bitwiseAND(_LANES))


def _narrow(words: Column) -> Column:
    return F.slice(words, 1, _NARROW_WORDS)


def _wide(words: Column) -> Column:
    return F.slice(words, _NARROW_WORDS + 1, len(PARAGRAPH_SEEDS))


def _narrow_difference(whole: Column, part: Column) -> Column:
    return F.zip_with(_narrow(whole), _narrow(part), lambda a, b: (a.bitwiseOR(_SPARE) - b).bitwiseAND(_LANES))


def inserted(whole: Column, part: Column) -> Column:
    """The fingerprint of a document after paragraphs are added to it."""
    return F.concat(F.zip_with(_narrow(whole), _narrow(part), lambda a, b: (a + b).bitwiseAND(_LANES)),
                    F.zip_with(_wide(whole), _wide(part), lambda a, b: (a + b).bitwiseAND(_WIDE)))


def deleted(whole: Column, part: Column) -> Column:
    """The fingerprint of a document after paragraphs are taken out of it."""
    return F.concat(_narrow_difference(whole, part), F.zip_with(
        _wide(whole), _wide(part), lambda a, b: (a.bitwiseOR(_WIDE + 1) - b).bitwiseAND(_WIDE)))


def _length(words: Column) -> Column:
    """Squared length of narrow lanes read as sums of +1 and -1 per clause."""
    half = (_LANE + 1) // 2
    clauses = F.element_at(words, -1)

    def squares(word: Column, n: Column) -> Column:
        lanes = [(2 * F.shiftright(word, LANE_STRIDE * i).bitwiseAND(_LANE) - n + half)
                 .bitwiseAND(_LANE) - half for i in range(LANES_PER_WORD)]
        return sum((F.pow(lane, F.lit(2)) for lane in lanes[1:]), F.pow(lanes[0], F.lit(2)))

    lanes_only = F.slice(words, F.lit(1), F.size(words) - 1)
    return _let(clauses, lambda n: F.aggregate(
        lanes_only, F.lit(0.0), lambda total, word: total + squares(word, n)))


def likeness(a: Column, b: Column) -> Column:
    """About how much of two documents is shared, from 0 to 1, by fingerprints alone."""
    own = _length(_narrow(a)) + _length(_narrow(b))
    return F.when(own == 0, F.lit(1.0)).otherwise(
        F.greatest(F.lit(0.0), F.lit(1.0) - _length(_narrow_difference(a, b)) / own))


def as_text(fingerprint_: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(fingerprint_, lambda w: F.lpad(F.hex(w), 15, "0")), "")


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``next``: the given columns of the document that follows in descending
    ``doc_id``; after the last one comes the first.

    Documents are dealt into buckets of neighbouring ids, equally full by
    quantiles, and moved once. The first document of each bucket is also sent
    to the bucket before. Null ids come last, equal ids in order of ``columns``.
    """
    spark = docs.sparkSession
    n = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 20 * n)).first()[0]
    cuts = sorted(set(cuts or [0]))
    steps = [1 << i for i in range(len(cuts).bit_length() - 1, -1, -1)]
    bounds = F.lit(cuts).cast("array<bigint>")
    bucket = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))
    placed = docs.withColumn("_bucket", bucket)
    # one row per bucket
    firsts = [tuple(row) for row in placed.groupBy("_bucket").agg(F.max("doc_id").alias("first"))
              .filter("first is not null").orderBy("_bucket").collect()]
    guests = [(first, host) for (_, first), (host, _) in zip(firsts, firsts[1:] + firsts[:1])]
    guests = spark.createDataFrame(guests, "_first long, _host int")
    both = F.array(F.struct(F.col("_bucket"), F.lit(False).alias("_guest")),
                   F.struct(F.col("_host").alias("_bucket"), F.lit(True).alias("_guest")))
    dealt = (placed.join(F.broadcast(guests), F.col("doc_id") == F.col("_first"), "left")
             .withColumn("_place", F.explode(F.filter(both, lambda p: p["_bucket"].isNotNull()))))
    order = Window.partitionBy("_place._bucket").orderBy(
        F.col("_place._guest"), F.col("doc_id").desc_nulls_last(), *columns)
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(order))
            .filter(~F.col("_place._guest")).drop("_bucket", "_first", "_host", "_place"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, whose last third is
    replaced by the beginning of the next document, and compare them."""
    texts = id_and_text(read(spark, data_dir, "documents"))
    hashed = texts.withColumn("own", fingerprint(F.col("text")))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - third),
                      F.coalesce(F.substr("next.text", F.lit(1), third), F.lit("")))
    compared = (with_next(hashed, "text", "own")
                .select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "own",
                        F.coalesce("next.own", "own").alias("following"))
                .withColumn("changed", fingerprint(F.col("edited"))))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
