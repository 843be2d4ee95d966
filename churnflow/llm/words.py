"""Words of many texts at once, as positions and 64-bit hashes in NumPy.

A word is a maximal run of characters other than space and the ASCII controls tab to
carriage return.  ``word_blocks`` walks an Arrow column in blocks of bounded size, so the
work memory of a task depends on the longest text, not on the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes between terms: all of ASCII but digits and letters.
NO_TERM = np.zeros(256, bool)
NO_TERM[:128] = [not chr(c).isalnum() for c in range(128)]
_BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse from 0 on; the tables grow with the longest block."""
    global _POWERS
    if len(_POWERS[0]) < size:
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(max(size, 2 * BLOCK_BYTES), base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, out=table))
        _POWERS = tuple(tables)
    return _POWERS[0][:size], _POWERS[1][:size]


_POWERS = (np.ones(1, np.uint64), np.ones(1, np.uint64))


class SpanHasher:
    """Hashes of any byte spans of one buffer, from one running polynomial sum."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = data.astype(np.uint64)
        terms += np.uint64(1)
        terms *= powers[:-1]
        np.cumsum(terms, out=self._sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


@dataclass
class WordBlock:
    """Consecutive texts: their bytes, and the words of text i at ``first[i]:first[i + 1]``."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hasher: SpanHasher

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_hashes(self) -> np.ndarray:
        return self.hasher.hash(self.starts, self.ends)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text offsets of an Arrow string or binary column; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def text_ranges(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``block_bytes`` each; a longer text is a range of its own."""
    _, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end
        row = end


def word_blocks(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES,
                gaps: np.ndarray = _SPACE, pieces: bool = False) -> Iterator[WordBlock]:
    """Split a text column into blocks of about ``block_bytes``.

    A longer text is its own block, or with ``pieces`` several blocks with the same ``row``, cut
    between words, so that memory doesn't grow with a text's length.  ``gaps`` tells for each
    byte whether it separates words.
    """
    data, offsets = text_buffers(texts)
    for row, end in text_ranges(texts, block_bytes):
        at, stop = int(offsets[row]), int(offsets[end])
        while pieces and stop - at > block_bytes and end == row + 1:
            cut = _next_gap(data, at + block_bytes, stop, gaps)
            yield _block(row, _LOWER[data[at:cut]] if lower else data[at:cut],
                         np.array([0, cut - at]), gaps)
            at = cut
        part = data[at:stop]
        yield _block(row, _LOWER[part] if lower else part,
                     np.maximum(offsets[row:end + 1] - at, 0), gaps)


def _next_gap(data: np.ndarray, at: int, stop: int, gaps: np.ndarray, step: int = 1 << 16) -> int:
    while at < stop:
        found = np.flatnonzero(gaps[data[at:min(at + step, stop)]])
        if len(found):
            return at + int(found[0])
        at += step
    return stop


def _block(row: int, data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> WordBlock:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return WordBlock(row, data, offsets, starts, ends, np.searchsorted(starts, offsets),
                     SpanHasher(data))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` words of one text; a shorter text is one run, none is none."""
    if not len(words):
        return words
    runs = max(len(words) - size + 1, 1)
    width = min(size, len(words))
    total = np.full(runs, width, np.uint64)
    for j in range(width):
        total = (total + words[j:j + runs]) * np.uint64(_BASE)
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
