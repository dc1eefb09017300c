"""Removal of passages that an earlier document already has.

A byte goes if some string of ``LENGTH`` bytes covers it that also stands in a
document with a smaller id. Strings are compared by suffix sorting with
bucket-pointer refinement: suffixes start in buckets by their first bytes, and a
bucket is split by the buckets in which its suffixes stand some bytes later, so
that every refinement doubles the compared depth without reading text again.

Only suffixes that can repeat are sorted. Each string has a smallest hashed
gram, and neighbouring strings with the same one form a piece of text. Equal
strings share their gram, so documents are first compared by gram alone: one
whose pieces with a gram are those of an earlier document repeats them in full,
and a gram that no other document has needs no further look. What is left, such
as the ends of shared passages, is one piece per version of the text around a
gram, however many documents have it; those are brought together and sorted.
Where a gram has too many of them for one task, shares of them are sorted apart,
and the first of each string in every share are compared in the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.common import id_and_text, read, stored

LENGTH, GRAM = 50, 20
GROUP_BYTES = 8_000_000   # text that one task reads at a time
STRETCH_BYTES = 2_000_000
_U = np.uint64
_POWER = 0x5851F42D4C957F2D
_INVERSE = pow(_POWER, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _eights(text: bytes) -> np.ndarray:
    """The eight bytes from each position on, zeros after the end, as one number."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:len(values) - width + done], values[width - done:])


def pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of strings with one smallest gram: text number, start, count, gram and a
    hash of the text that the run covers."""
    ends = np.cumsum([len(text) for text in texts])
    line = b"".join(texts)
    if len(line) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    eights = _eights(line)
    n = len(line) - GRAM + 1
    grams = eights[:n]
    for later in (8, GRAM - 8):
        grams = _mixed(grams * _U(_POWER)) + eights[later:later + n]
    least = _lowest(_mixed(grams), LENGTH - GRAM + 1)
    at = np.arange(len(least))
    text = np.searchsorted(ends, at, side="right")
    inside = at + LENGTH <= ends[text]
    at, text, least = at[inside], text[inside], least[inside]
    new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))[:len(at)]
    first = np.flatnonzero(new)
    start, count = at[first], np.diff(np.append(first, len(at)))
    powers = lambda base, size: np.multiply.accumulate(np.append(_U(1), np.full(size - 1, _U(base))))
    total = np.cumsum(np.append(_U(0), (np.frombuffer(line, np.uint8) + _U(1)) * powers(_POWER, len(line))))
    covered = (total[start + count + LENGTH - 1] - total[start]) * powers(_INVERSE, len(line))[start]
    begins = ends - [len(t) for t in texts]
    return (text[first], start - begins[text[first]], count, least[first],
            _mixed(covered + count.astype(np.uint64)))


def refined(buckets: np.ndarray, later: int) -> np.ndarray:
    """Split buckets by the buckets ``later`` positions on; lone suffixes stay as they are."""
    crowded = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
    beyond = np.minimum(crowded + later, len(buckets) - 1)
    keys = buckets[crowded] * len(buckets) + buckets[beyond]
    order = np.argsort(keys)
    keys = keys[order]
    leaders = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1])[:len(keys)],
                                             np.arange(len(keys)), 0))
    # a bucket is named by one of its suffixes, so names never collide
    names = np.arange(len(buckets))
    names[crowded[order]] = crowded[order][leaders]
    return names


def string_classes(line: bytes) -> np.ndarray:
    """A number for each position, equal where the next ``LENGTH`` bytes are."""
    _, buckets = np.unique(_eights(line), return_inverse=True)
    depth = 8
    while depth < LENGTH:
        later = min(depth, LENGTH - depth)
        buckets, depth = refined(buckets, later), depth + later
    return buckets


def _prime_from(n: int) -> int:
    while any(n % d == 0 for d in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def _stretches(ids: list, texts: list[bytes]):
    """Consecutive documents, about ``STRETCH_BYTES`` at a time."""
    begin = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= STRETCH_BYTES or end == len(texts):
            yield np.array(ids[begin:end], np.int64), texts[begin:end]
            begin, size = end, 0


def _packed(by: np.ndarray, parts: int, *columns: np.ndarray) -> list[pa.Array]:
    """Rows dealt to ``parts``: each part's number and its share of every column as bytes."""
    order = np.argsort(by, kind="stable")
    cuts = np.searchsorted(by[order], np.arange(1, parts))
    return [pa.array(np.arange(parts)), *(
        pa.array([share.tobytes() for share in np.split(column[order], cuts)], pa.binary())
        for column in columns)]


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _versions(text: np.ndarray, gram: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each text's grams once: a piece that has it and a hash of all its pieces that do;
    then the number of every piece's gram in this list."""
    order = np.lexsort((gram, text))
    new = np.append(True, (np.diff(text[order]) != 0) | (np.diff(gram[order]) != 0))[:len(order)]
    first = np.flatnonzero(new)
    version = np.add.reduceat(piece[order], first) if len(first) else piece
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[first], _mixed(version), which


def _key(doc: np.ndarray, gram: np.ndarray, version: np.ndarray) -> np.ndarray:
    """One number for a document's version of the text around a gram."""
    return _mixed(_mixed(doc.astype(np.uint64) * _U(_POWER) + gram) * _U(_POWER) + version)


def _compared(doc: np.ndarray, gram: np.ndarray, version: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which entries repeat a smaller document's version, and which are the first of
    several versions."""
    order = np.lexsort((doc, version, gram))
    doc, gram, version = doc[order], gram[order], version[order]
    new_gram = np.append(True, gram[1:] != gram[:-1])[:len(gram)]
    first = new_gram | np.append(True, version[1:] != version[:-1])[:len(gram)]
    # a row that occurs twice is no repeat of itself
    repeat = doc > doc[np.maximum.accumulate(np.where(first, np.arange(len(doc)), 0))]
    group = np.cumsum(new_gram)
    several = np.bincount(group, weights=first)[group] > 1 if len(group) else first
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return repeat[back], (several & first)[back]


def repeated_grams(texts: DataFrame, parts: int) -> DataFrame:
    """``part`` of the documents and, packed, ``keys`` and ``whole``: the versions that
    repeat an earlier document, as a whole or perhaps to some extent."""

    def ask(batches):
        for batch in batches:
            for ids, own in _stretches(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                text, _, _, gram, piece = pieces(own)
                one, version, _ = _versions(text, gram, piece)
                doc, gram = ids[text[one]], gram[one]
                # what repeats within the stretch is settled: its key goes to the document's part
                settled, _ = _compared(doc, gram, version)
                to = np.where(settled, doc % parts, (gram % _U(parts)).astype(np.int64))
                yield pa.RecordBatch.from_arrays(_packed(
                    to, parts, np.where(settled, 0, doc), np.where(settled, _key(doc, gram, version), gram),
                    np.where(settled, _U(0), version), settled),
                    ["part", "docs", "grams", "versions", "settled"])

    def answer(asked: pa.Table) -> pa.Table:
        doc, gram, version, settled = (_joined(asked, name, kind) for name, kind in (
            ("docs", np.int64), ("grams", np.uint64), ("versions", np.uint64), ("settled", bool)))
        known = gram[settled]
        doc, gram, version = doc[~settled], gram[~settled], version[~settled]
        whole, some = _compared(doc, gram, version)
        told = np.flatnonzero(whole | some)
        return pa.Table.from_arrays(_packed(
            np.append(np.full(len(known), asked["part"][0].as_py()), doc[told] % parts), parts,
            np.append(known, _key(doc[told], gram[told], version[told])),
            np.append(np.ones(len(known), bool), whole[told])), ["part", "keys", "whole"])

    return (texts.mapInArrow(ask, "part long, docs binary, grams binary, versions binary, settled binary")
            .groupBy("part").applyInArrow(answer, "part long, keys binary, whole binary"))


_PLACES = pa.schema([(name, pa.int64()) for name in ("doc", "row", "start", "count")])
_PIECES = pa.schema([*_PLACES, ("gram", pa.int64()), ("text", pa.binary())])


def repeated_pieces(texts: DataFrame, grams: DataFrame) -> DataFrame:
    """``doc``, ``row``, ``start`` and ``count`` of strings that repeat, and of pieces still
    to be compared, which have their ``gram`` and ``text``."""

    def find(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        known = _joined(repeated, "keys", np.uint64)
        order = np.argsort(known)
        known, whole = np.append(known[order], _U(0)), np.append(_joined(repeated, "whole", bool)[order], False)
        found = [_PIECES.empty_table()]
        done = 0
        for ids, own in _stretches(docs["doc_id"].to_pylist(), docs["text"].to_pylist()):
            rows, done = docs["row"][done:done + len(ids)].to_numpy(), done + len(ids)
            text, start, count, gram, piece = pieces(own)
            one, version, which = _versions(text, gram, piece)
            wanted = _key(ids[text[one]], gram[one], version)[which]
            at = np.searchsorted(known[:-1], wanted)
            hit = known[at] == wanted
            full, some = np.flatnonzero(hit & whole[at]), np.flatnonzero(hit & ~whole[at])
            if len(full):   # neighbouring pieces as one
                last = start[full] + count[full]
                new = np.append(True, (text[full][1:] != text[full][:-1]) | (start[full][1:] != last[:-1]))
                first = np.flatnonzero(new)
                found.append(pa.table([
                    ids[text[full][first]], rows[text[full][first]], start[full][first], np.add.reduceat(count[full], first),
                    pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.binary())], schema=_PIECES))
            words = [own[t][begin:begin + n + LENGTH - 1]
                     for t, begin, n in zip(*(x[some].tolist() for x in (text, start, count)))]
            found.append(pa.table([ids[text[some]], rows[text[some]], start[some], count[some], gram[some].view(np.int64),
                                   pa.array(words, pa.binary())], schema=_PIECES))
        return pa.concat_tables(found)

    return texts.groupBy("part").cogroup(grams.groupBy("part")).applyInArrow(
        find, "doc long, row long, start long, count long, gram long, text binary")


def dealt_pieces(found: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Pieces still to be compared with the ``part`` that sorts them, about ``group_bytes``
    at most, and the number of ``shares`` of their gram if it is too much for one part."""
    open_ = found.filter("text is not null")
    size = F.sum(F.octet_length("text"))
    parts = F.lit((open_.agg(size).first()[0] or 0) * 2 // group_bytes + 1)
    share = group_bytes / 4
    # at most four rows per group_bytes of pieces
    crowded = open_.groupBy("gram").agg(F.ceil(size / share).alias("shares")).filter("shares > 1")
    which = F.coalesce(F.pmod(F.xxhash64("row", "start"), "shares"), F.lit(0))
    return (open_.join(F.broadcast(crowded), "gram", "left")
            .withColumn("part", F.pmod(F.pmod("gram", parts) + which, parts)))


def repeated_strings(dealt: DataFrame) -> DataFrame:
    """``doc``, ``row``, ``start`` and ``count`` of the strings of some pieces that a smaller document has."""

    def sort(table: pa.Table) -> pa.Table:
        doc, row, start = (table[name].to_numpy() for name in ("doc", "row", "start"))
        split = table["shares"].is_valid().to_numpy()
        words = table["text"].to_pylist()
        line = b"".join(words)
        classes = string_classes(line)
        sizes = np.array([len(word) for word in words])
        counts = sizes - LENGTH + 1
        whose = np.repeat(np.arange(len(words)), counts)
        offset = np.arange(len(whose)) - (np.cumsum(counts) - counts)[whose]
        at = offset + (np.cumsum(sizes) - sizes)[whose]
        lowest = np.full(len(classes), np.iinfo(np.int64).max)
        np.minimum.at(lowest, classes[at], doc[whose])
        late = lowest[classes[at]] < doc[whose]
        hit = np.flatnonzero(late)
        new = np.append(True, (np.diff(hit) != 1) | (np.diff(whose[hit]) != 0))[:len(hit)]
        first = np.flatnonzero(new)
        repeats = _sorted(doc[whose[hit[first]]], row[whose[hit[first]]], np.arange(len(first)),
                          (start[whose] + offset)[hit[first]], np.diff(np.append(first, len(hit))),
                          [None] * len(first))
        # another share may have these strings in a smaller document
        rest = np.flatnonzero(~late & split[whose])
        rest = rest[np.lexsort((row[whose[rest]], classes[at[rest]]))]
        new = np.append(True, (np.diff(classes[at[rest]]) != 0) | (np.diff(row[whose[rest]]) != 0))[:len(rest)]
        first = np.flatnonzero(new)
        one = rest[first]
        return pa.concat_tables([repeats, _sorted(
            doc[whose[one]], row[whose[one]], first, (start[whose] + offset)[rest], np.ones(len(one), np.int64),
            [line[begin:begin + LENGTH] for begin in at[one].tolist()])])

    found = stored(dealt.groupBy("part").applyInArrow(
        sort, "doc long, row long, starts array<long>, count long, text binary"), "repeats")
    # no more rows per string than its gram has shares, but for rows with one id
    lowest = F.min("doc").over(Window.partitionBy("text"))
    late = found.filter("text is not null").withColumn("lowest", lowest).filter("lowest < doc")
    return (found.filter("text is null").union(late.drop("lowest"))
            .select("doc", "row", F.explode("starts").alias("start"), "count"))


def _sorted(doc: np.ndarray, row: np.ndarray, first: np.ndarray, starts: np.ndarray, count: np.ndarray,
            text: list) -> pa.Table:
    """Strings with all their ``starts`` in a row, of which each has those from ``first`` on."""
    return pa.table({"doc": doc, "row": row, "starts": pa.ListArray.from_arrays(
        pa.array(np.append(first, len(starts)), pa.int32()), pa.array(starts, pa.int64())),
        "count": count, "text": pa.array(text, pa.binary())})


def without_repeats(docs: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay).

    Repeats are judged on the texts as given, and matches never cross documents.
    Null texts count as empty. Rows with a null ``doc_id`` come back untouched;
    rows that share a ``doc_id`` are one document when it comes to who was first.
    A task reads about ``group_bytes`` of text at a time.
    """
    texts = id_and_text(docs).withColumn("text", F.col("text").cast("binary"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = _prime_from(size // group_bytes + 1)   # ids at regular distances spread as well
    # rows with one id can have different texts, each with repeats of its own
    texts = (texts.withColumn("part", F.pmod("doc_id", F.lit(parts)))
             .withColumn("row", F.xxhash64("doc_id", "text")))
    known = texts.filter("doc_id is not null")
    found = stored(repeated_pieces(known, repeated_grams(known.select("doc_id", "text"), parts)), "repeats")
    places = ["doc", "row", "start", "count"]
    repeats = (found.filter("text is null").select(places).union(repeated_strings(dealt_pieces(found, group_bytes)))
               .withColumn("part", F.pmod("doc", F.lit(parts))))

    def cut(own: pa.Table, places: pa.Table) -> pa.Table:
        places = places.sort_by("row")
        whose, first = places["row"].to_numpy(), places["start"].to_numpy()
        end = first + places["count"].to_numpy() + LENGTH - 1
        rows = []
        for doc, row, text in zip(*(own[name].to_pylist() for name in ("doc_id", "row", "text"))):
            edges = np.zeros(len(text) + 1, np.int64)
            if doc is not None:
                mine = slice(np.searchsorted(whose, row), np.searchsorted(whose, row, side="right"))
                np.add.at(edges, first[mine], 1)
                np.add.at(edges, end[mine], -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
            rows.append((doc, len(text), int(gone.sum()), spans, kept))
        return pa.Table.from_arrays([pa.array(list(column), kind.type) for column, kind in zip(
            zip(*rows) if rows else [()] * 5, _KEPT)], schema=_KEPT)

    return (texts.groupBy("part").cogroup(repeats.groupBy("part")).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                   ("n_spans", pa.int64()), ("kept", pa.binary())])


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what stays."""
    return without_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
