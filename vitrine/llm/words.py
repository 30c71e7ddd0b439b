"""Vectorised word kernels over Arrow text columns.

Texts stay in the UTF-8 buffer Arrow delivers them in: a class table marks the bytes that separate
words, and words, lines and shingles become numpy arrays of start positions and 64-bit hashes. No
Python string is built per word. All separators are ASCII, so byte and character boundaries agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: White space that separates words: space and the control characters tab to carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Separators of alphanumeric words: every ASCII character that is neither a letter nor a digit.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes of text handled at once inside a task; longer texts are taken alone.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3


def _inverse_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for positions below ``length``."""
    inverse = pow(_BASE, -1, 1 << 64)
    ones = np.ones(length, np.uint64)
    up, down = ones * np.uint64(_BASE), ones * np.uint64(inverse)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


_POWERS = _inverse_powers(1)


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS
    if len(_POWERS[0]) < length:
        _POWERS = _inverse_powers(max(length, CHUNK_BYTES + 1))
    return _POWERS


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order and every bit range look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows of about ``CHUNK_BYTES``; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z, leave every other byte."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


class Words:
    """The words of a run of rows: byte ranges, row numbers and hashes.

    ``separators`` are the ASCII bytes between words. ``start``/``end`` are byte positions in
    ``data``, ``row`` the row of each word, ``first`` the index of each row's first word (one more
    entry than rows).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES):
        self.data, self.offsets = data, offsets
        table = np.ones(256, np.bool_)
        table[list(separators)] = False
        inside = table[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same wherever the word stands."""
        return range_hashes(self.data, self.start, self.end)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of ``data[start:end]`` for each range, independent of its position."""
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    value = (total[end] - total[start]) * down[start]
    return mix(value + (end - start).astype(np.uint64) * _MULTIPLIER)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each run of ``n`` consecutive entries (``len(hashes) - n + 1`` of them)."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = mix(out * _MULTIPLIER + hashes[k:k + count] + np.uint64(k + 1))
    return out


def row_grams(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(position of the first word, hash) of each run of ``n`` words that stays inside one row."""
    all_grams = grams(hashes, n)
    inside = words.row[:len(all_grams)] == words.row[n - 1:n - 1 + len(all_grams)]
    at = np.flatnonzero(inside)
    return at, all_grams[at]


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct ``n``-word shingles of each row, sorted by row, then hash.

    A row with fewer words, but not none, has its whole word sequence as its only shingle.
    """
    hashes = words.hashes()
    at, values = row_grams(words, hashes, n)
    rows = words.row[at]
    counts = np.diff(words.first)
    for r in np.flatnonzero((counts > 0) & (counts < n)):
        own = hashes[words.first[r]:words.first[r + 1]]
        rows = np.append(rows, r)
        values = np.append(values, grams(own, len(own)) + np.uint64(len(own)))
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), np.bool_)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]
