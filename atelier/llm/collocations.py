"""Phrases of two and three words whose words belong together, for every language.

Phrases are counted in a trie of word ids. Its shallow top is fixed: a path lies
below its first word; below a word that is very frequent, subtrees are burst by
the second word, and where that is very frequent too, by the third. So no subtree
is large. A task counts the paths of a stretch of text in sorted containers and,
when they are full, spills them as sorted runs, one for each partition of
subtrees. The runs of a partition are merged, and phrases that occur often enough
are kept. Word ids are hashes that all words of the corpus have been checked for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.common import read, stored
from atelier.llm.wordhash import LOWER, mixed, text_hash, word_bounds, word_hashes

MIN_COUNT = 10            # a phrase occurs at least so often
ABSORBED_PERCENT = 50     # a phrase goes if a longer one makes up so much of it
SCALE = 1_000_000         # of the score
TOP = 2000                # phrases for each language
NO_LANGUAGE = "und"
HOT_SHARE = 1000          # a word with more than one in so many occurrences bursts its subtree
STRETCH_BYTES = 4_000_000   # text whose words are looked up at a time
RUN_WORDS = 1_000_000     # paths held by the containers of a task before they are spilled
SLICE_WORDS = 250_000     # added to the containers at a time
PART_WORDS = 1_000_000    # paths whose subtrees are merged in one group, at most
_WORD_BITS = 21           # number the words of a run
_U = np.uint64
_END, _PAIR = 0, 1        # in place of a third word: the piece ends; the total of a burst pair
# 0: part of a word, 1: blank, 2: ends a piece
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2

RUN_SCHEMA = ("part long, firsts array<long>, first_size array<int>, seconds array<long>, "
              "second_size array<int>, thirds array<long>, n array<int>")
PHRASE_SCHEMA = "w1 long, w2 long, w3 long, n long"


def _stretches(batches):
    """(texts, languages) of some rows, about ``STRETCH_BYTES`` at a time."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column(0), batch.column(1)):
            texts.append(text.as_py())
            langs.append(lang.as_py())
            size += len(texts[-1])
            if size >= STRETCH_BYTES:
                yield texts, langs
                texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


class _Words:
    """The words of some texts: ``ids`` (equal for one word of one language), and how
    many words ``follow`` each in its piece, two at most."""

    def __init__(self, texts: list[bytes], langs: list[str], seed: int):
        self.langs = langs
        self.line = np.frombuffer(b"\n".join(texts).translate(LOWER) + b"\n", np.uint8)
        kind = _KIND[self.line]
        self.begin, self.end = word_bounds(kind == 0)
        self.doc = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), self.begin, side="right")
        of = {lang: text_hash(lang.encode(), seed) for lang in set(langs)}
        salt = np.array([of[lang] for lang in langs], np.uint64)
        ids = mixed(word_hashes(self.line, self.begin, self.end, seed) ^ salt[self.doc])
        self.ids = np.maximum(ids, _U(2))   # 0 and 1 are marks
        stops = np.flatnonzero(kind == 2)
        piece = np.searchsorted(stops, self.begin)
        self.follow = np.zeros(len(ids), np.uint8)
        for ahead in (1, 2):
            self.follow[:-ahead] += piece[ahead:] == piece[:-ahead]

    def text(self, i: int) -> str:
        return self.line[self.begin[i]:self.end[i]].tobytes().decode()


def word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """``id``, ``lang``, ``word`` and ``n`` of every word, ``clash`` where an id has several words."""

    def run(batches):
        for stretch, langs in _stretches(batches):
            words = _Words(stretch, langs, seed)
            ids, at, n = np.unique(words.ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids.view(np.int64)), pa.array([langs[d] for d in words.doc[at]], pa.string()),
                 pa.array([words.text(i) for i in at], pa.string()), pa.array(n)], ["id", "lang", "word", "n"])

    counted = texts.mapInArrow(run, "id long, lang string, word string, n long")
    name = F.struct("lang", "word")
    return counted.groupBy("id").agg(F.min(name).alias("name"), F.max(name).alias("last"), F.sum("n").alias("n")).select(
        "id", "name.lang", "name.word", "n", (F.col("name") != F.col("last")).alias("clash"))


def _parts(first: np.ndarray, second: np.ndarray, third: np.ndarray, hot: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each path: by its first word, or further words where the trie is burst."""
    burst = np.isin(first, hot)
    twice = burst & np.isin(second, hot)
    prefix = np.where(burst, mixed(first) + second, first)
    return (mixed(np.where(twice, mixed(prefix) + third, prefix)) % _U(parts)).astype(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def _runs(ids: np.ndarray, follow: np.ndarray, hot: np.ndarray, parts: int) -> pa.RecordBatch:
    """Count the paths that start at each word with a successor; one sorted run for each partition."""
    known, local = np.unique(ids, return_inverse=True)
    local = np.append(local.astype(np.uint64) + _U(2), np.zeros(2, np.uint64))
    start = np.flatnonzero(follow)
    bits = _U(_WORD_BITS)
    third = np.where(follow[start] > 1, local[start + 2], _U(_END))
    path = (local[start] << (bits + bits)) | (local[start + 1] << bits) | third
    path.sort()
    new = np.flatnonzero(np.append(True, path[1:] != path[:-1])[:len(path)])
    n = np.diff(np.append(new, len(path)))
    path = path[new]
    known = np.append(np.arange(2, dtype=np.uint64), known)
    first, second, third = (known[((path >> _U(shift * _WORD_BITS)) & _U((1 << _WORD_BITS) - 1)).astype(np.int64)]
                            for shift in (2, 1, 0))
    # the leaves of a burst pair go different ways: its total goes a way of its own
    both = np.flatnonzero(np.isin(first, hot) & np.isin(second, hot))
    if len(both):
        starts = np.flatnonzero(np.append(True, np.diff((path[both] >> bits).view(np.int64)) != 0))
        total = np.add.reduceat(n[both], starts)
        at = both[starts]
        first, second = np.append(first, first[at]), np.append(second, second[at])
        third, n = np.append(third, np.full(len(at), _PAIR, np.uint64)), np.append(n, total)
    part = _parts(first, second, third, hot, parts)
    order = np.argsort(part, kind="stable")
    part, first, second, third, n = part[order], first[order], second[order], third[order], n[order]
    changed = lambda x: np.append(True, x[1:] != x[:-1])[:len(x)]
    new_part = changed(part)
    new_first = new_part | changed(first)
    new_second = new_first | changed(second)
    tops, seconds = np.flatnonzero(new_first), np.flatnonzero(new_second)
    inside = np.flatnonzero(new_part)
    per_part = lambda starts: np.diff(np.append(np.searchsorted(starts, inside), len(starts)))
    widths = lambda starts, below: np.diff(np.append(np.searchsorted(below, starts), len(below))).astype(np.int32)
    leaves = np.arange(len(part))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[inside]),
         _lists(first[tops].view(np.int64), per_part(tops)), _lists(widths(tops, seconds), per_part(tops)),
         _lists(second[seconds].view(np.int64), per_part(seconds)), _lists(widths(seconds, leaves), per_part(seconds)),
         _lists(third.view(np.int64), per_part(leaves)), _lists(n.astype(np.int32), per_part(leaves))],
        ["part", "firsts", "first_size", "seconds", "second_size", "thirds", "n"])


def _merged(hot: np.ndarray, min_count: int):
    """Merge the runs of a partition and return its frequent phrases."""

    def run(table: pa.Table) -> pa.Table:
        flat = lambda name: np.concatenate(
            [np.asarray(chunk.flatten()) for chunk in table[name].chunks] or [np.zeros(0, np.int64)])
        second_size = flat("second_size")
        second = np.repeat(flat("seconds"), second_size)
        first = np.repeat(np.repeat(flat("firsts"), flat("first_size")), second_size)
        third, n = flat("thirds"), flat("n").astype(np.int64)
        order = np.lexsort((third, second, first))
        first, second, third, n = first[order], second[order], third[order], n[order]
        pair = np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))
        leaf = np.flatnonzero(pair | np.append(True, third[1:] != third[:-1]))
        pair = np.flatnonzero(pair)
        burst = np.isin(first.view(np.uint64), hot) & np.isin(second.view(np.uint64), hot)
        # a burst pair counts by its totals alone, wherever its leaves are
        pairs_n = np.add.reduceat(np.where(burst & (third != _PAIR), 0, n), pair)
        leaves_n = np.add.reduceat(n, leaf)
        often = pair[pairs_n >= min_count]
        leaves = (leaves_n >= min_count) & (third[leaf] != _END) & (third[leaf] != _PAIR)
        grown = leaf[leaves]
        return pa.table({
            "w1": np.append(first[often], first[grown]), "w2": np.append(second[often], second[grown]),
            "w3": pa.array(np.append(third[often], third[grown]), mask=np.arange(len(often) + len(grown)) < len(often)),
            "n": np.append(pairs_n[pairs_n >= min_count], leaves_n[leaves])})

    return run


def phrase_counts(texts: DataFrame, seed: int, hot: list[int], words: int, min_count: int) -> DataFrame:
    """``w1``, ``w2``, ``w3`` (null for a pair) and ``n`` of every phrase that occurs ``min_count`` times.

    ``hot`` are the ids of the very frequent words, ``words`` is how many words the texts have.
    """
    parts = words // PART_WORDS + 1
    hot = np.array(hot, np.int64).view(np.uint64)

    def run(batches):
        ids, follow, held = [], [], 0
        for stretch, langs in _stretches(batches):
            found = _Words(stretch, langs, seed)
            for at in range(0, len(found.ids), SLICE_WORDS):
                # two more words are looked at; no path starts there
                to = min(len(found.ids), at + SLICE_WORDS + 2)
                starts = found.follow[at:to].copy()
                starts[SLICE_WORDS:] = 0
                if held + len(starts) > RUN_WORDS:
                    yield _runs(np.concatenate(ids), np.concatenate(follow), hot, parts)
                    ids, follow, held = [], [], 0
                ids.append(found.ids[at:to])
                follow.append(starts)
                held += len(starts)
        if held:
            yield _runs(np.concatenate(ids), np.concatenate(follow), hot, parts)

    return texts.mapInArrow(run, RUN_SCHEMA).groupBy("part").applyInArrow(_merged(hot, min_count), PHRASE_SCHEMA)


def _score(a: str, first: str, rest: str) -> Column:
    """floor(SCALE * a * a / (first * rest)) in whole numbers of up to 38 digits."""
    wide = lambda name: f"cast({name} as decimal(19, 0))"
    return F.expr(f"cast({wide(a)} * {wide(a)} as decimal(38, 0)) * {SCALE} div "
                  f"({wide(first)} * {wide(rest)})")


def best_per_group(rows: DataFrame, group: str, order: list[Column], k: int, spread: str) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``.

    Rows are ranked in shares of a group first, so that one task sees k rows of each share at most.
    """
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = F.pmod(F.xxhash64(spread), F.lit(shares))
    first = rows.withColumn("_place", F.row_number().over(Window.partitionBy(group, share).orderBy(*order)))
    ranked = first.filter(F.col("_place") <= k).drop("_place").withColumn(
        "rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of the best phrases.

    A phrase that occurs ``a`` times is cut in two where its parts, which occur
    ``l`` and ``r`` times, belong together least. ``n`` is how many words the
    language has. Phrases that mostly occur within a longer one are left out.
    Null texts count as empty, rows with a null language as ``und``; every row
    counts, repeated ones too. Without frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
                        F.coalesce(F.col("lang"), F.lit(NO_LANGUAGE)).alias("lang"))
    seed = 0
    while not (words := stored(word_counts(texts, seed), "collocations")).filter("clash").isEmpty():
        seed += 1   # two words share an id: draw all ids anew
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    total = words.agg(F.sum("n")).first()[0] or 0
    # fewer than HOT_SHARE words can be this frequent
    hot = [row.id for row in words.filter(F.col("n") * HOT_SHARE > total).select("id").collect()]
    phrases = stored(phrase_counts(texts, seed, hot, total, min_count), "collocations")
    often = words.filter(F.col("n") >= min_count)
    pairs, triples = phrases.filter("w3 is null").drop("w3"), phrases.filter("w3 is not null")
    word = lambda i: often.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"text{i}"), F.col("n").alias(f"n{i}"),
                                  *(["lang"] if i == 1 else []))
    inner = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))
                                     ).alias("pair"), "n").groupBy("pair").agg(F.max("n").alias("longer")).select("pair.*", "longer")
    kept = pairs.join(inner, ["w1", "w2"], "left").filter(
        F.coalesce(100 * F.col("longer") < ABSORBED_PERCENT * F.col("n"), F.lit(True)))
    two = kept.join(word(1), "w1").join(word(2), "w2").select(
        "lang", F.concat_ws(" ", "text1", "text2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"),
        F.col("n2").alias("r"), _score("n", "n1", "n2").alias("score"))
    head = pairs.withColumnRenamed("n", "head")
    rest = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("n").alias("rest"))
    cut = lambda first, rest: F.struct(_score("n", first, rest).alias("score"), F.col(first).alias("l"), F.col(rest).alias("r"))
    three = (triples.join(head, ["w1", "w2"]).join(rest, ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
             .withColumn("one", cut("n1", "rest")).withColumn("two", cut("head", "n3"))
             .withColumn("cut", F.when(F.expr("two.score < one.score"), F.col("two")).otherwise(F.col("one")))
             .select("lang", F.concat_ws(" ", "text1", "text2", "text3").alias("phrase"), F.col("n").alias("a"),
                     "cut.l", "cut.r", "cut.score"))
    best = best_per_group(two.unionByName(three), "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "phrase")
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read(spark, data_dir, "documents"))
