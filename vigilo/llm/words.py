"""Hashes of words and word shingles for whole Arrow batches, without Python work per word.

Texts are read as UTF-8 bytes. A word is a run of bytes that are not separators, A-Z count
as a-z, and a word's hash depends on nothing but its bytes, so every executor agrees on it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters tab to carriage return.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

#: Shingle hashes keep 48 bits, so a row number and a hash fit in one sortable integer.
SHINGLE_BITS = np.uint64(48)
SHINGLE_MASK = np.uint64((1 << 48) - 1)

_SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
        return self.up, self.down


_POWERS = _Powers()


class Words(NamedTuple):
    """The words of some texts in order: which text each is in, and its hash."""

    row: np.ndarray
    hash: np.ndarray


def text_slices(batch: pa.RecordBatch, column: str,
                max_bytes: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, separators: np.ndarray = WHITESPACE) -> Words:
    """Hash every word of every text. Null and empty texts have no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    rows, hashes = [], []
    start = 0
    while start < len(raw):
        stop = _cut(raw, start, separators)
        row, value = _hash_piece(raw[start:stop], at, start, separators)
        rows.append(row)
        hashes.append(value)
        start = stop
    if not rows:
        return Words(np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(np.concatenate(rows), np.concatenate(hashes))


def _cut(raw: np.ndarray, start: int, separators: np.ndarray) -> int:
    """End of the next piece: behind a separator, so that no word is split."""
    size = _SLICE_BYTES
    while start + size < len(raw):
        found = np.flatnonzero(separators[raw[start + size // 2: start + size]])
        if len(found):
            return start + size // 2 + int(found[-1]) + 1
        size *= 2
    return len(raw)


def _hash_piece(piece: np.ndarray, at: np.ndarray, start: int,
                separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~separators[piece]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = at[(at > start) & (at < start + len(piece))] - start
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _POWERS.upto(len(piece) + 1)
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[piece] * up[: len(piece)], out=sums[1:])
    value = mix((sums[last + 1] - sums[first]) * down[first])
    return np.searchsorted(at, first + start, side="right") - 1, value


def shingles(words: Words, size: int) -> Words:
    """Hash every run of ``size`` words, in order. A text with fewer words has no shingle."""
    n = len(words.row) - size + 1
    if n <= 0:
        return Words(words.row[:0], words.hash[:0])
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words.hash[i: i + n] * _FACTORS[i]
    whole = words.row[:n] == words.row[size - 1:]
    return Words(words.row[:n][whole], mix(total[whole]))


def shingle_sets(words: Words, size: int) -> Words:
    """The distinct shingles of every text, by text and hash (48 bits).

    A text with fewer than ``size`` words has its whole word sequence as its one shingle.
    """
    full = shingles(words, size)
    row, value = full.row, full.hash
    texts, first, count = np.unique(words.row, return_index=True, return_counts=True)
    short = count < size
    if short.any():
        total = mix(count[short].astype(np.uint64))
        for i in range(size - 1):
            there = count[short] > i
            total[there] += words.hash[first[short][there] + i] * _FACTORS[i]
        row = np.concatenate([row, texts[short]])
        value = np.concatenate([value, mix(total)])
    keys = np.sort((row.astype(np.uint64) << SHINGLE_BITS) | (value & SHINGLE_MASK))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return Words((keys >> SHINGLE_BITS).astype(np.int64), keys & SHINGLE_MASK)
