"""License scans: short notices found in whole texts, with spelling errors allowed.

A text is reduced to its words in lower case. A notice with at most ``k`` edits
holds at least one of ``k + 1`` parts of the notice unchanged (pigeonhole), so
plain substring search for the parts finds every place worth a look, and the
regex library's bounded-error matching decides there and counts the edits.
"""

from __future__ import annotations

import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.common import id_and_text, read

#: Phrases that count wherever their words stand consecutively.
PHRASES = (("mit", "mit license"), ("apache", "apache license"),
           ("gpl", "general public license"))
#: Opening words of well-known notices, in the words they reduce to.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("cc", "licensed under a creative commons attribution"),
    ("gpl", "licensed under the gnu general public license version"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "licensed under the mit license"),
    ("mpl", "subject to the terms of the mozilla public license"),
)
ERROR_SHARE = 0.06   # edits allowed per character; parts searched for then have 12 or more

# bytes to words: A-Z in lower case, digits, a-z and all non-ASCII kept, the rest a space
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                    else 32 for b in range(256))
FOUND = ("doc_id long, n_words long, "
         "phrases array<struct<label: string, start: long>>, "
         "notices array<struct<label: string, start: long, end: long, edits: int, "
         "likeness: double>>")


class Notice:
    """One notice with its exact parts and its bounded-error pattern."""

    def __init__(self, label: str, text: str, error_share: float = ERROR_SHARE):
        self.label, self.text, self.errors = label, text.encode(), int(len(text) * error_share)
        cuts = [len(text) * part // (self.errors + 1) for part in range(self.errors + 2)]
        self.seeds = [(begin, self.text[begin:end]) for begin, end in zip(cuts, cuts[1:])]
        self.match = regex.compile(rb"(?be)(?:%s){e<=%d}" % (regex.escape(self.text), self.errors))

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """Non-overlapping matches in ``text``: start, end (exclusive), edits."""
        windows = []
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                begin = at - offset - self.errors
                windows.append((max(0, begin), begin + len(self.text) + 2 * self.errors))
                at = text.find(seed, at + 1)
        found, unread = [], _merged(windows)
        while unread:
            begin, end = unread.pop()
            # the best match comes first, others can stand on both sides of it
            if match := self.match.search(text, begin, end):
                found.append((*match.span(), sum(match.fuzzy_counts)))
                unread += [[begin, match.start()], [match.end(), end]]
        return sorted(found)


def _merged(windows: list[tuple[int, int]]) -> list[list[int]]:
    """Overlapping windows as one."""
    merged: list[list[int]] = []
    for begin, end in sorted(windows):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    return merged


def scan_text(text: bytes, phrases: list[tuple[str, bytes]], notices: list[Notice]) -> tuple:
    """Word count, phrase places and notice places (in words) of one text."""
    words = text.translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    word_at = lambda at: line.count(b" ", 0, at + 1) - 1
    exact = [{"label": label, "start": word_at(m.start())}
             for label, phrase in phrases if phrase in line
             for m in re.finditer(b"(?=" + phrase + b")", line)]
    fuzzy = []
    for notice in notices:
        for begin, end, edits in notice.spans(line):
            fuzzy.append({"label": notice.label, "start": max(0, word_at(begin)),
                          "end": word_at(end - 1) + (line[end - 1:end] != b" "), "edits": edits,
                          "likeness": 1 - edits / len(notice.text)})
    return len(words), exact, fuzzy


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES,
                  error_share: float = ERROR_SHARE) -> DataFrame:
    """Per document its number of words, every place of a phrase and every notice.

    Places are word numbers from 0, ends exclusive. A null or empty text has no
    words and no places; repeated rows are scanned each; whole texts are read.
    """
    wanted = [(label, b" " + phrase.encode() + b" ") for label, phrase in phrases]
    fuzzy = [(label, text, error_share) for label, text in notices]

    def run(batches):
        compiled = [Notice(*notice) for notice in fuzzy]
        for batch in batches:
            found = [scan_text(text.as_py(), wanted, compiled) for text in batch.column(1)]
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": doc, "n_words": n, "phrases": exact, "notices": close}
                 for doc, (n, exact, close) in zip(batch.column(0).to_pylist(), found)],
                schema=_SCHEMA)

    texts = id_and_text(docs)
    return texts.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, FOUND)


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()),
                                    ("end", pa.int64()), ("edits", pa.int32()),
                                    ("likeness", pa.float64())])))])


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in every document, with a score from 0 to 1: how
    closely the best notice is matched (1 for an exact phrase, 0 for none)."""
    labels = lambda *found: F.array_join(F.array_sort(F.array_distinct(F.concat(*found))), ",")
    exact, close = F.col("phrases.label"), F.col("notices.label")
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        labels(exact).alias("base_labels"), labels(exact, close).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"))
