"""What each filter removes, in every order in which the filters can be applied.

Five filters can run in 120 orders, and what a filter removes depends on those
before it. Each part of the corpus is reduced to counts of its failure masks (which
filters a document fails), and these to a decision diagram: a node asks whether
one filter fails, a leaf holds the counts of one mask. Two filters that stand next to each
other change places by rebuilding their two levels alone. All orders are reached by such swaps, and in
each of them the path on which every filter passes gives the steps.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.common import id_and_text, read

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80   # of the words
MAX_CAPITALS_PERCENT = 10   # of the characters
SYMBOLS = "[#$%&*|]"
BLANKS = r"[ \t-\r]+"
COUNTS = ("n", "good", "toxic")
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: str) -> list[Column]:
    """Whether a text fails each filter but the last, which asks for copies."""
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    n = F.size(words)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [n < MIN_WORDS, F.size(F.array_distinct(words)) * 100 < n * MIN_DISTINCT_PERCENT,
            capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT, F.col(text).rlike(SYMBOLS)]


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``mask`` (bit i: fails filter i) and the counts ``n``, ``good`` and ``toxic``.

    Of identical texts all but that with the smallest id fail the last filter. So every
    document is counted as a copy first, and the first one of each text moves
    to the mask without that bit. No row is joined to its copies.
    """
    copy = 1 << (len(FILTERS) - 1)
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures("text"))), F.lit(0))
    judged = id_and_text(docs, F.coalesce(F.col("lang"), F.lit("")).alias("part")).select(
        "doc_id", "part", F.sha2(F.col("text").cast("binary"), 256).alias("content"), bits.alias("mask"))
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    marked = judged.join(marks, "doc_id", "left").groupBy("doc_id", "part", "content", "mask").agg(
        F.count("*").alias("n"), *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("good", "toxic")])
    row = F.struct("doc_id", "part", "mask", *COUNTS)
    texts = marked.groupBy("content", "part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS], F.min(row).alias("first"))
    firsts = texts.groupBy("content").agg(F.min("first").alias("first")).select("first.*")
    moved = firsts.select("part", F.explode(F.array(
        F.struct(F.col("mask").alias("mask"), *COUNTS),
        F.struct((F.col("mask") + copy).alias("mask"), *[(-F.col(c)).alias(c) for c in COUNTS]))).alias("c")).select("part", "c.*")
    return texts.select("part", (F.col("mask") + copy).alias("mask"), *COUNTS).unionByName(moved).groupBy(
        "part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])


class Diagram:
    """A reduced decision diagram over failure masks whose leaves are counts.

    A node is ``(passes, fails)``, the nodes below it; equal nodes are one object.
    ``order`` names the filter that each level asks about.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        self._nodes: dict = {}
        self._weights: dict[int, tuple[int, ...]] = {}
        self.root = self._build(counts, 0, 0)

    def _node(self, passes, fails=None):
        node = self._nodes.setdefault((id(passes), id(fails)) if fails else passes, (passes, fails))
        if id(node) not in self._weights:
            self._weights[id(node)] = passes if fails is None else tuple(
                a + b for a, b in zip(self.weight(passes), self.weight(fails)))
        return node

    def _build(self, counts, level: int, mask: int):
        if level == len(self.order):
            return self._node(tuple(counts.get(mask, (0,) * len(COUNTS))))
        return self._node(self._build(counts, level + 1, mask), self._build(counts, level + 1, mask | 1 << level))

    def weight(self, node) -> tuple[int, ...]:
        """The counts of all leaves below a node."""
        return self._weights[id(node)]

    def swap(self, level: int) -> None:
        """Let ``level`` and the next change places; the levels below stay as they are."""
        self.order[level:level + 2] = self.order[level + 1], self.order[level]
        done: dict = {}

        def rebuilt(node, above: int):
            if id(node) not in done:
                passes, fails = node
                done[id(node)] = (
                    self._node(rebuilt(passes, above - 1), rebuilt(fails, above - 1)) if above else
                    self._node(self._node(passes[0], fails[0]), self._node(passes[1], fails[1])))
            return done[id(node)]

        self.root = rebuilt(self.root, level)

    def steps(self):
        """For each level: its filter, the counts that stay, and those that it removes."""
        node = self.root
        for number in self.order:
            passes, fails = node
            yield number, self.weight(passes), self.weight(fails)
            node = passes


def adjacent_swaps(n: int):
    """Levels whose swaps, one after the other, lead through all orders of ``n`` filters."""
    if n < 2:
        return
    inner = [*adjacent_swaps(n - 1), None]
    for turn, swap in enumerate(inner):
        down = turn % 2 == 0     # the last filter moves to the front and back
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        if swap is not None:
            yield swap + down


def audited(rows: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from the counts of its masks."""
    counts = {int(row.mask): tuple(int(getattr(row, c)) for c in COUNTS) for row in rows.itertuples()}
    failing = [sum(c[0] for mask, c in counts.items() if mask >> i & 1) for i in range(len(FILTERS))]
    alone = [counts.get(1 << i, (0,))[0] for i in range(len(FILTERS))]
    diagram, found, shapley = Diagram(counts, len(FILTERS)), [], [0] * len(FILTERS)
    for swap in [None, *adjacent_swaps(len(FILTERS))]:
        if swap is not None:
            diagram.swap(swap)
        name = "".join(FILTERS[i] for i in diagram.order)
        for step, (i, kept, (removed, good, toxic)) in enumerate(diagram.steps(), 1):
            shapley[i] += removed
            found.append((i, name, step, kept[0], removed, failing[i] - removed, alone[i], good, toxic))
    return pd.DataFrame([(rows["part"].iloc[0], *row, shapley[i]) for i, *row in found],
                        columns=[column.split()[0] for column in AUDIT_SCHEMA.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part (the language), order of the filters and step.

    Null texts and languages count as empty. A document without labels is neither
    good nor toxic; one with several is what any of them says. Rows that share
    an id aren't copies of each other. An empty table has no parts.
    """
    return mask_counts(docs, labels).groupBy("part").applyInPandas(audited, AUDIT_SCHEMA)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every language, for all orders."""
    return audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


# What the query returns, as SQL over tables of the same names
FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(regexp_split_to_array(coalesce(text, ''), '[ \t-\r]+'), lambda w: w <> '') AS words
    FROM documents),
marks AS (
    SELECT doc_id, max((quality = 1)::INT) AS good, max((toxic = 1)::INT) AS toxic FROM labels GROUP BY doc_id),
failures AS (
    SELECT part, coalesce(good, 0) AS good, coalesce(toxic, 0) AS toxic,
           {'A': len(words) < 100,
            'B': 100 * len(list_distinct(words)) < 80 * len(words),
            'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
            'D': regexp_matches(text, '[#$%&*|]'),
            'E': rank() OVER (PARTITION BY text ORDER BY doc_id) > 1} AS fails
    FROM texts LEFT JOIN marks USING (doc_id)),
filters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
cells AS (
    SELECT part, good, toxic, [CASE WHEN fails.A THEN 'A' END, CASE WHEN fails.B THEN 'B' END,
        CASE WHEN fails.C THEN 'C' END, CASE WHEN fails.D THEN 'D' END, CASE WHEN fails.E THEN 'E' END] AS failed,
        count(*) AS n
    FROM failures GROUP BY ALL),
orders AS (
    SELECT '' AS filter_order
    UNION ALL SELECT filter_order || f FROM orders, filters WHERE NOT contains(filter_order, f)),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step:step] AS f, filter_order[1:step - 1] AS earlier
    FROM orders, range(1, 6) AS s(step) WHERE length(filter_order) = 5),
judged AS (
    SELECT cells.*, steps.*, list_contains(failed, f) AS fails_here,
           len(list_filter(failed, lambda x: contains(earlier, x))) > 0 AS gone
    FROM cells, steps),
counted AS (
    SELECT part, filter_order, step, f,
           coalesce(sum(n) FILTER (NOT gone AND NOT coalesce(fails_here, false)), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (NOT gone AND fails_here), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (gone AND fails_here), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (fails_here AND len(list_filter(failed, lambda x: x IS NOT NULL)) = 1), 0)::BIGINT
               AS unique_fails,
           coalesce(sum(n) FILTER (NOT gone AND fails_here AND good = 1), 0)::BIGINT AS good_lost,
           coalesce(sum(n) FILTER (NOT gone AND fails_here AND toxic = 1), 0)::BIGINT AS toxic_lost
    FROM judged GROUP BY ALL)
SELECT * EXCLUDE (f), (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley FROM counted
"""
