"""Vectorised word splitting and hashing of Arrow text columns.

The functions work on the UTF-8 bytes of many texts at once, so a Python task
handles whole Arrow batches with a few numpy passes instead of a loop over
words.  Words are maximal runs of the bytes a ``WORD_BYTES`` table marks; all
bytes of a character outside ASCII get the same mark, so characters are never
cut.  A-Z count as a-z in word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled in one go; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BYTE = np.arange(256)
#: Everything but white space (0x20, 0x09-0x0D).
NON_SPACE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))
#: Digits, letters and every character outside ASCII.
ALPHANUMERIC = ((_BYTE >= 0x80) | ((_BYTE >= 0x30) & (_BYTE <= 0x39))
                | ((_BYTE >= 0x41) & (_BYTE <= 0x5A)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """The words of a block of texts, in order."""

    row: np.ndarray     # the text each word belongs to
    start: np.ndarray   # first byte in ``data``
    end: np.ndarray     # one past the last byte
    hash: np.ndarray    # 64-bit hash of the lower-cased word
    data: np.ndarray    # all bytes of the block
    rows: int           # texts in the block
    sums: np.ndarray    # running hash of ``data``

    def heads(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first ``size`` bytes of all longer words, and those words' numbers."""
        longer = np.flatnonzero(self.end - self.start > size)
        start = self.start[longer]
        known = self.sums[start + size] - self.sums[start]
        return mix(known * _power(_BASE_INVERSE, len(self.sums))[start] + np.uint64(size)), longer

    def text(self, i: int, j: int) -> bytes:
        """Words i to j (exclusive), lower-cased, with one space between."""
        return b" ".join(self.data[a:b].tobytes()
                         for a, b in zip(self.start[i:j], self.end[i:j])).lower()


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, kept for the blocks to come."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = known
    return known


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each text starts and ends."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about BLOCK_BYTES of text."""
    texts = batch.column(column)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
    for i, j in zip(cuts, cuts[1:]):
        if j > i:
            yield batch.slice(i, j - i)


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Find and hash every word of a column of texts; null counts as empty."""
    data, at = text_bytes(texts)
    n = len(data)
    inside = word_bytes[data]
    follows = np.zeros(n, bool)          # the byte before belongs to a word of the same text
    follows[1:] = inside[:-1]
    follows[at[:-1][at[:-1] < n]] = False
    start = np.flatnonzero(inside & ~follows)
    leads = np.zeros(n, bool)
    leads[:-1] = inside[1:]
    leads[at[1:][at[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~leads) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, n)[:n] if n else data, out=sums[1:], dtype=np.uint64)
    hashes = mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, n + 1)[start])
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, at)))
    return Words(row, start, end, hashes, data, len(texts), sums)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of one text, and each run's first word."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words.hash[i:i + n]
    first = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return mix(out[first] + np.uint64(size)), first


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    words = split_words(texts, NON_SPACE)
    counts = np.bincount(words.row, minlength=words.rows)
    hashes, first = window_hashes(words, size)
    row = words.row[first]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        starts = np.cumsum(counts) - counts
        more = np.array([window_hashes(_cut(words, starts[i], counts[i]), counts[i])[0][0] for i in short],
                        np.uint64)
        order = np.argsort(np.concatenate([row, short]), kind="stable")
        hashes, row = np.concatenate([hashes, more])[order], np.concatenate([row, short])[order]
    at = np.searchsorted(row, np.arange(words.rows + 1))
    for i, j in zip(at, at[1:]):
        hashes[i:j].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(words.rows + 1))


def _cut(words, start: int, count: int):
    part = slice(start, start + count)
    return words._replace(row=words.row[part], start=words.start[part], end=words.end[part],
                          hash=words.hash[part])
