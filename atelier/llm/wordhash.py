"""Hash all words of many texts at once, with numpy arrays instead of Python strings."""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np

_U = np.uint64
_CHUNK = 1 << 21        # bytes hashed at a time, at 32 bytes of memory each
_LONG_WORD = 1024       # from this length on, sums of powers can cancel out
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))   # A-Z alone


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_hash(text: bytes, seed: int = 0) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8, salt=seed.to_bytes(8, "little")).digest(), "little")


@lru_cache(maxsize=4)
def _powers(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base drawn from ``seed``, and of its inverse."""
    base = text_hash(b"base", seed) & ~7 | 5    # such bases have the longest period
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(n, factor, np.uint64)
        steps[:1] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def word_bounds(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true values begin and end."""
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.append(0, edges)
    if len(inside) and inside[-1]:
        edges = np.append(edges, len(inside))
    return edges[::2], edges[1::2]


def word_hashes(line: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of the words of a byte array, given in order and without overlap."""
    out = np.empty(len(begin), np.uint64)
    at = 0
    while at < len(begin):
        start = begin[at]
        to = max(at + 1, int(np.searchsorted(end, start + _CHUNK, side="right")))
        part = line[start:end[to - 1]]
        powers, inverse = _powers(seed, max(_CHUNK, len(part)))
        total = np.empty(len(part) + 1, np.uint64)
        total[0] = 0
        np.cumsum(part * powers[:len(part)], out=total[1:])
        first, last = begin[at:to] - start, end[at:to] - start
        # the length tells words apart that differ in leading zero bytes
        out[at:to] = (total[last] - total[first]) * inverse[first] + (last - first).astype(np.uint64)
        at = to
    for i in np.flatnonzero(end - begin >= _LONG_WORD):
        out[i] = text_hash(line[begin[i]:end[i]].tobytes(), seed)
    return mixed(out)
