"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

A text is cut into pieces by the vocabulary's split pattern. The distinct
pieces of a stretch of documents form a small corpus whose merges are replayed
together: an inverted index maps each mergeable token pair (named by the rank
of its merged token) to the positions where it stands, the lowest rank is
applied everywhere, and only the two neighbours of each merged position are
looked up again. Documents are then assembled from the encoded pieces.

No row leaves its task, so no key can become hot, and memory is bounded by
``CACHE_WORDS`` remembered words plus one stretch of documents.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.common import id_and_text, read

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CACHE_WORDS = 600_000   # words remembered by a task; a full cache starts afresh
STRETCH_CHARS = 5_000_000   # characters whose new words are encoded together
_KEY = 1 << 21   # above any token id: a pair (a, b) is looked up as a * _KEY + b
_NONE = _KEY   # the rank of a pair that doesn't merge
_GONE = -2   # where a symbol was merged into its left neighbour; separators are -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _distinct(*parts: np.ndarray) -> np.ndarray:
    joined = np.sort(np.concatenate(parts))
    return joined[np.append(True, joined[1:] != joined[:-1])]


class Vocabulary:
    """Lookup tables of a byte-level BPE: byte ids, mergeable pairs, token bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.tokens = {rank: token for token, rank in ranks.items()}
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * _KEY + right] = rank
        self.keys = np.array(sorted(pairs))
        self.merged = np.array([pairs[key] for key in self.keys.tolist()])
        # tokens that can form a pair of a lower rank than their own
        self.urgent = {side for key, rank in pairs.items() for side in divmod(key, _KEY)
                       if side > rank}

    def ranks_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Rank of the token that each pair merges into; ``_NONE`` where there is none."""
        wanted = left * _KEY + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], _NONE)

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as little-endian unsigned 32-bit integers."""
        lengths = np.array([len(piece) for piece in pieces])
        starts = np.cumsum(lengths + 1) - lengths - 1   # one separator after each piece
        symbols = np.full(int(lengths.sum()) + len(pieces), -1)
        of_piece = np.repeat(np.arange(len(pieces)), lengths)
        symbols[np.arange(len(of_piece)) + of_piece] = self.byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)]
        following = np.arange(1, len(symbols) + 1)
        preceding = np.arange(-1, len(symbols) - 1)
        rank_at = np.append(self.ranks_of(symbols[:-1], symbols[1:]), _NONE)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(places: np.ndarray, ranks: np.ndarray) -> None:
            real = ranks < _NONE
            order = np.argsort(ranks[real], kind="stable")
            places, ranks = places[real][order], ranks[real][order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin < end:
                    rank = int(ranks[begin])
                    if rank not in index:
                        index[rank] = []
                        heappush(waiting, rank)
                    index[rank].append(places[begin:end])

        enter(np.arange(len(symbols)), rank_at)
        while waiting:
            rank = heappop(waiting)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else _distinct(*found)
            at = at[rank_at[at] == rank]   # other merges took some pairs apart
            if not len(at):
                continue
            right = following[at]
            chained = right[:-1] == at[1:]
            if chained.any():   # of overlapping pairs the leftmost goes first
                turn = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.append(True, ~chained), turn, 0))
                at = at[(turn - first) % 2 == 0]
                right = following[at]
            if rank in self.urgent and len(at) > 1:
                left = symbols[preceding[at]]
                left[1:][following[right[:-1]] == at[1:]] = rank
                lower = np.minimum(self.ranks_of(left, rank),
                                   self.ranks_of(rank, symbols[following[right]])) < rank
                # a lower pair goes before the later places of its piece
                before = np.cumsum(lower) - lower
                piece = np.searchsorted(starts, at, side="right")
                later = before > before[np.searchsorted(piece, piece)]
                if later.any():
                    enter(at[later], np.full(int(later.sum()), rank))
                    at, right = at[~later], right[~later]
            after = following[right]
            symbols[at], symbols[right], rank_at[right] = rank, _GONE, _NONE
            following[at], preceding[after] = after, at
            before = preceding[at]
            rank_at[before] = self.ranks_of(symbols[before], rank)
            rank_at[at] = self.ranks_of(rank, symbols[after])
            touched = _distinct(before, at)
            enter(touched, rank_at[touched])
        live = symbols >= 0
        ids = symbols[live].astype("<u4").tobytes()
        ends = (4 * np.cumsum(live)[starts + lengths - 1]).tolist()
        return [ids[begin:end] for begin, end in zip([0, *ends], ends)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


class Encoder:
    """Encodes texts, remembering words that came before.

    A space after a non-space always starts a new piece, so a text is encoded
    word by word, words being what single spaces separate. A text where a space
    touches other white space is cut by the pattern as a whole.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.split = vocabulary, regex.compile(pattern).findall
        # codes by word as it stands after a space; keys with a space of their
        # own are "word " at a text's start and " piece" of a text cut as a whole
        self.codes: dict[str, bytes | None] = {}

    def _learn(self, keys: set[str]) -> None:
        cut = {}
        for key in keys.difference(self.codes):
            if key[:1] == " " and len(key) > 1:
                cut[key] = [key[1:]]
            elif key[-1:] == " ":
                cut[key] = None if key[-2:-1].isspace() else self.split(key[:-1])
            elif not key or key[0].isspace() or key[-1].isspace():
                cut[key] = None
            else:
                cut[key] = self.split(" " + key)
        pieces = list({piece for own in cut.values() for piece in own or ()})
        codes = {}
        if pieces:
            codes = dict(zip(pieces, self.vocabulary.encode_pieces(list(map(str.encode, pieces)))))
        for key, own in cut.items():
            self.codes[key] = None if own is None else b"".join(map(codes.__getitem__, own))

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.codes) > CACHE_WORDS:
            self.codes.clear()
        cut = [text.split(" ") for text in texts]
        for words in cut:
            words[0] += " "
        self._learn(set().union(*cut))
        found = [list(map(self.codes.__getitem__, words)) for words in cut]
        whole = {at: [" " + piece for piece in self.split(texts[at])]
                 for at, codes in enumerate(found) if None in codes}
        self._learn(set().union(*whole.values()))
        for at, pieces in whole.items():
            found[at] = map(self.codes.__getitem__, pieces)
        return list(map(b"".join, found))


def _stretches(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts, about ``STRETCH_CHARS`` characters at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= STRETCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def vocabulary_of(path: str | None = None) -> Vocabulary:
    """The vocabulary in ``path``; by default the multilingual one in ``TOKENIZER_DIR``."""
    return Vocabulary(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, *columns: str) -> DataFrame:
    """``doc_id`` and ``tokens``: the ids of the whole text, as little-endian
    unsigned 32-bit integers.

    A null or empty text has no tokens; repeated rows are encoded each; rows
    with a null ``doc_id`` are kept. Of other columns the given ones are returned.
    Rows stay in their order.
    """
    texts = id_and_text(docs, *columns)
    fields = ["doc_id long", "tokens binary", *(f"`{name}` {kind}" for name, kind in texts.dtypes[2:])]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)   # as large as the vocabulary

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            tokens = [ids for texts in _stretches(batch.column(1)) for ids in encoder.encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(tokens, pa.binary()), *batch.columns[2:]],
                                             ["doc_id", "tokens", *columns])

    return texts.mapInArrow(run, ", ".join(fields))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``tokens`` and ``decoded``: the bytes that the tokens stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        for batch in batches:
            decoded = [shared.value.decode(ids.as_py() or b"") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(
        run, "doc_id long, tokens binary, decoded binary")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of both."""
    vocabulary = vocabulary_of()
    decoded = decode_documents(encode_documents(read(spark, data_dir, "documents"), vocabulary),
                               vocabulary)
    return decoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
