"""64-bit hashes of words, lines and any byte range of a text, computed for whole columns at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Q = 12  # bytes of a gram
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 18)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


class RangeHashes:
    """Hashes of byte ranges of one buffer: equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * up[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one buffer, and where each text starts (one more for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def pieces(texts: pa.Array, most: int = 1 << 20):
    """Consecutive slices (start, array) of a column of about ``most`` bytes each, to bound memory.
    A single longer text is a slice of its own."""
    _, at = column_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        yield start, texts.slice(start, end - start)
        start = end


_WORD = np.zeros(256, bool)
_WORD[128:] = True
_WORD[[*range(48, 58), *range(97, 123)]] = True


def shingle_sets(texts: pa.Array, n: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of every ``n`` words in a row.

    Words are runs of letters and digits in lower case (any non-ASCII character counts as a
    letter).  A text of fewer than ``n`` words has one shingle of all its words; one without
    words, or null, has none.
    """
    out: list[np.ndarray] = []
    for _, part in pieces(texts):
        data, at = column_bytes(pc.utf8_lower(part))
        edge = np.zeros(len(data) + 1, np.int8)
        edge[:-1] = _WORD[data]
        inside = edge[:-1].astype(bool)
        starts = inside & ~np.concatenate([[False], inside[:-1]])
        starts[at[:-1][at[:-1] < len(data)]] |= inside[at[:-1][at[:-1] < len(data)]]
        ends = inside & ~np.concatenate([inside[1:], [False]])
        last = at[1:][(at[1:] > 0)] - 1
        ends[last] |= inside[last]
        first, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        words = RangeHashes(data).of(first, end)
        doc = np.searchsorted(at, first, "right") - 1
        padded = np.concatenate([words, np.zeros(n, np.uint64)])
        owner = np.concatenate([doc, np.full(n, -1)])
        rows = np.zeros(len(words), np.uint64)
        for k in range(n):
            same = owner[k:k + len(words)] == doc
            rows = rows * np.uint64(_BASE) + np.where(same, padded[k:k + len(words)], 0)
        opening = np.concatenate([[True], doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, bool)
        keep = (owner[n - 1:n - 1 + len(words)] == doc) | opening
        rows, doc = mix(rows[keep]), doc[keep]
        bounds = np.searchsorted(doc, np.arange(len(part) + 1))
        out += [np.unique(rows[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def letters(texts: pa.Array, digits: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case UTF-8 bytes with every run of other ASCII characters than letters (and ``digits``) as one
    blank, and where each text starts (one more for the end)."""
    data, at = column_bytes(pc.utf8_lower(texts))
    plain = (data < 128) & ((data < 97) | (data > 122))
    if digits:
        plain &= (data < 48) | (data > 57)
    keep = np.ones(len(data), bool)
    keep[1:] = ~(plain[1:] & plain[:-1])
    keep[at[:-1][at[:-1] < len(data)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return np.where(plain, np.uint8(32), data)[keep], kept[at]


def grams(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the Q bytes at every position."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    n, whole = len(data) - Q + 1, np.ascontiguousarray(data)
    low = np.ndarray(n, "<u8", whole, 0, (1,))
    high = np.ndarray(n, "<u4", whole, 8, (1,))
    mixed = low * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += high
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed
