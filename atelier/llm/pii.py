"""Personal data: labelers vote on candidate spans and a learned classifier decides.

Strict patterns find e-mail and IP addresses, card and phone numbers; what they
find always counts. Looser patterns propose more spans. Regex, gazetteer and
context labelers vote for, against or not at all on every span, and without any
hand-made labels expectation-maximisation estimates how reliable each labeler
is. The resulting probabilities train a naive Bayes classifier on properties of
the spans, and it decides on the looser ones.

Texts are read once. Learning sees only counts: of vote patterns (at most
``3 ** 4`` for each kind) and of the few values that the properties have.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.common import id_and_text, read, stored

KINDS = ("email", "ip", "card", "phone", "secret")
#: Patterns whose valid matches always count. Where a match can begin inside a
#: run of its characters, \G and a look-behind keep the search linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns whose matches the classifier judges.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "secret": r"(?i)(?<![a-z])(?:password|passwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}\"?[a-z0-9_-]{8,}+\"?",
}
#: Words of the gazetteer labeler: endings and beginnings that real ones have.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
    "ip": r"^(?!0|127\.|255\.|22[4-9]\.|23[0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+(?:1|2[07]|3[0-469]|4[0-13-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(?[2-9])",
    "secret": r"(?i)(?=.*[0-9])(?=.*[=:].*[a-z])",
}
#: Words just before a span that speak for or against personal data.
SPEAKS_FOR = r"(?i)(?:mail|contact|call|phone|tel|mobile|fax|reach|card|visa|server|host|login|write)\W{0,4}$"
SPEAKS_AGAINST = r"(?i)(?:version|release|section|page|isbn|issn|order|invoice|part|rfc|figure|no)\W{0,4}$"
LABELERS = ("strict", "gazetteer", "context", "edges")
CONTEXT_CHARS = 24
SPAN = "struct<kind: string, start: int, end: int, value: string>"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All non-overlapping matches from the left, as spans in characters."""
    empty = F.array().cast(f"array<{SPAN}>")

    def spans(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

        def step(done: Column, pair: Column) -> Column:
            begin = done["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["value"])
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"),
                            pair["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                           lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        return F.when(F.size(found) == 0, empty).otherwise(
            F.aggregate(pairs, start, step, lambda done: done["spans"]))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    reverse = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(reverse, lambda d, i: F.when(i % 2 == 1, doubled(d.cast("int")))
                    .otherwise(d.cast("int"))),
        F.lit(0), lambda sum_, d: sum_ + F.coalesce(d, F.lit(0)))
    return total % 10 == 0


def strict_spans(text: Column) -> Column:
    """Valid matches of the strict patterns, by kind as listed, then by start."""
    octet = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    card_length = lambda v: F.length(_digits(v))
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^(?:{octet}|0+)(?:\.(?:{octet}|0+)){{3}}$"),
        "card": lambda s: card_length(s["value"]).between(16, 19) & passes_luhn(_digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(8, 15),
    }
    return F.concat(*[F.filter(matches(text, pattern, kind), valid[kind])
                      for kind, pattern in STRICT.items()])


def _judged(text: Column, span: Column, strict: bool) -> Column:
    """A span with its votes (1, 0 or null) and the properties to learn from."""
    before = F.substr(text, F.greatest(F.lit(1), span["start"] + 1 - CONTEXT_CHARS),
                      F.least(F.lit(CONTEXT_CHARS), span["start"]))
    after = F.substr(text, span["end"] + 1, F.lit(1))
    known = F.lit(False)
    for kind, pattern in GAZETTEER.items():
        known = known | ((span["kind"] == kind) & span["value"].rlike(pattern))
    votes = (
        F.lit(1 if strict else None).cast("int"),
        known.cast("int"),
        F.when(before.rlike(SPEAKS_AGAINST), 0).when(before.rlike(SPEAKS_FOR), 1),
        F.when(before.rlike(r"[\p{L}0-9]$") | after.rlike(r"^[\p{L}0-9]"), 0).otherwise(1),
    )
    properties = F.array(
        F.concat(F.lit("length "), F.least(F.length(span["value"]) / 4, F.lit(12)).cast("int")),
        F.concat(F.lit("digits "), F.least(F.length(_digits(span["value"])), F.lit(20))),
        F.concat(F.lit("before "), F.coalesce(votes[2], F.lit(-1))),
        F.concat(F.lit("known "), votes[1]),
        F.concat(F.lit("edges "), votes[3]))
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    F.lit(strict).alias("strict"),
                    F.struct(*[v.alias(name) for v, name in zip(votes, LABELERS)]).alias("votes"),
                    F.transform(properties, lambda p: F.concat_ws(" ", span["kind"], p)).alias("properties"))


def with_candidates(docs: DataFrame, out: str) -> DataFrame:
    """Add the array column ``out``: strict spans first, then loose ones that touch none of them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    strict, loose = f"{out}_strict", f"{out}_loose"
    found = docs.withColumns({
        strict: strict_spans(text),
        loose: F.concat(*[matches(text, pattern, kind) for kind, pattern in LOOSE.items()])})
    apart = F.filter(loose, lambda s: ~F.exists(
        strict, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.withColumn(out, F.concat(
        F.transform(strict, lambda s: _judged(text, s, True)),
        F.transform(apart, lambda s: _judged(text, s, False)))).drop(strict, loose)


def _cast(votes: tuple) -> list[tuple[int, int]]:
    return [(labeler, vote) for labeler, vote in enumerate(votes) if vote is not None]


def estimate_reliabilities(patterns: list[tuple[str, tuple, int]], rounds: int = 50) -> list[float]:
    """Probability that spans with each vote pattern are personal data.

    ``patterns`` holds (kind, votes, count). Expectation-maximisation for one
    hidden class per span: the share of true spans per kind and how often each
    labeler votes for or against spans of both classes are estimated in turn
    with the probabilities, starting from the majority of votes. No vote says
    nothing.
    """
    truth = []
    for _, votes, _ in patterns:
        cast = _cast(votes)
        truth.append((sum(vote for _, vote in cast) + 1) / (len(cast) + 2))
    for _ in range(rounds):
        share: dict = {}
        habit: dict = {}
        for (kind, votes, count), p in zip(patterns, truth):
            for real, weight in ((1, p * count), (0, (1 - p) * count)):
                share[kind, real] = share.get((kind, real), 1.0) + weight
                for cast in _cast(votes):
                    habit[real, cast] = habit.get((real, cast), 1.0) + weight
        truth = []
        for kind, votes, _ in patterns:
            odds = math.log(share[kind, 1] / share[kind, 0])
            for labeler, vote in _cast(votes):
                right, wrong = (habit[real, (labeler, vote)] / sum(
                    habit.get((real, (labeler, v)), 1.0) for v in (0, 1)) for real in (1, 0))
                odds += math.log(right / wrong)
            truth.append(1 / (1 + math.exp(-max(-500.0, min(500.0, odds)))))
    return truth


def learn_weights(found: DataFrame) -> dict[str, float]:
    """Log-odds of each property, from all candidate spans of a corpus."""
    spans = found.select(F.explode("spans").alias("s")).select("s.*")
    by = ["kind", *(f"votes.{name}" for name in LABELERS)]
    patterns = [(row[0], tuple(row[1:-1]), row[-1])
                for row in spans.groupBy(*by).count().orderBy(*by).collect()]
    if not patterns:
        return {}
    truth = estimate_reliabilities(patterns)
    weigh = spans.sparkSession.createDataFrame(
        [(kind, *votes, p) for (kind, votes, _), p in zip(patterns, truth)],
        "k string, " + ", ".join(f"v{i} int" for i in range(len(LABELERS))) + ", p double")
    same = F.col("kind") == F.col("k")
    for i, name in enumerate(LABELERS):
        same = same & F.col(f"votes.{name}").eqNullSafe(F.col(f"v{i}"))
    sums = (spans.join(F.broadcast(weigh), same).select(F.explode("properties").alias("property"), "p")
            .groupBy("property").agg(F.sum("p").alias("real"), F.sum(1 - F.col("p")).alias("not")))
    return {row["property"]: math.log((row["real"] + 0.5) / (row["not"] + 0.5)) for row in sums.collect()}


def accepted(spans: Column, weights: dict[str, float]) -> Column:
    """The strict spans and the loose ones whose properties have log-odds above zero in sum."""
    if not weights:
        return F.filter(spans, lambda s: s["strict"])
    odds = F.create_map(*[F.lit(x) for item in sorted(weights.items()) for x in item])
    total = lambda s: F.aggregate(s["properties"], F.lit(0.0), lambda sum_, p: (
        sum_ + F.coalesce(F.element_at(odds, p), F.lit(0.0))))
    return F.filter(spans, lambda s: s["strict"] | (total(s) > 0))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (with kind, start, end, strict) of every document.

    Ends are exclusive and count characters. Null and empty texts have no spans;
    repeated rows are scanned each.
    """
    found = stored(with_candidates(id_and_text(docs), "spans").drop("text"), "personal-data")
    return found.select("doc_id", accepted(F.col("spans"), learn_weights(found)).alias("spans"))


def mask_documents(docs: DataFrame) -> DataFrame:
    """The documents with every piece of personal data replaced by its kind in brackets.

    All columns and rows stay; ``n_chars`` follows the new text. The classifier
    learns from the same documents first, so texts are read twice.
    """
    known = stored(with_candidates(id_and_text(docs), "spans").select("spans")
                   .filter(F.size("spans") > 0), "personal-data")
    out = with_candidates(docs, "_personal")
    text = masked(F.col("text"), accepted(F.col("_personal"), learn_weights(known)))
    return (out.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, as ``[email]``.

    Of overlapping spans, the one that starts first names the whole stretch.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        fresh = F.array(F.substr(text, done["at"] + 1, s["start"] - done["at"]),
                        F.concat(F.lit("["), s["kind"], F.lit("]")))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], F.concat(done["parts"], fresh))
                        .otherwise(done["parts"]).alias("parts"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_start, start, step, lambda done: F.concat(
            F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1, F.length(text)))))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, spans and a digest of the strict ones."""
    listed = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(
        F.array_position(listed, s["kind"]).alias("kind_no"), s["start"].alias("start"),
        s["end"].alias("end"), s["strict"].alias("strict"), s["kind"].alias("kind"))))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(
        "spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return (personal_data(read(spark, data_dir, "documents")).withColumn("spans", ordered)
            .select("doc_id", count("email"), count("ip"), count("card"), count("phone"),
                    F.sha2(written(F.filter("spans", lambda s: s["strict"])), 256).alias("base_sha256"),
                    written(F.col("spans")).alias("spans")))
