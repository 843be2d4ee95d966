"""Encodings of repeated text units (words, pre-tokens), computed once per worker process.

Natural text repeats its words, so an encoder looks a unit up by hash and runs only on units
that the process has not met.  The cache holds no results that a fresh process would not
compute again, so losing a worker loses only time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

CAPACITY = 1 << 22
VALUES = 1 << 24                              # integers that a cache keeps: 64 MB

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# First bytes of the white space outside space and tab to carriage return, and what follows.
_RARE_SPACE = {0x1C: b"", 0x1D: b"", 0x1E: b"", 0x1F: b"", 0xC2: b"\x85\xa0", 0xE1: b"\x9a",
               0xE2: b"\x80\x81", 0xE3: b"\x80"}
_RARE_FIRST = np.zeros(256, bool)
_RARE_FIRST[list(_RARE_SPACE)] = True
_RARE_TEXT = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def space_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts where white space begins, and around its last character if a word follows.

    A last space stays with the word: ``"a b.\\n\\n  c\\n\\nd"`` gives ``a``, `` b.``, ``\\n\\n ``,
    `` c``, ``\\n``, ``\\n``, ``d``.  These cuts are borders for every split pattern that lets a word
    take one leading space along and ends longer white space one character before a word.  White
    space at a text's end stays whole, as does a text with rarer white space.  Returns the cuts
    and, per text, its first unit's number.
    """
    n = len(data)
    space = np.ones(n + 2, bool)
    space[1:-1] = _SPACE[data]
    word_next = ~space[2:]
    word_next[offsets[offsets > 0] - 1] = False    # the next text's word doesn't count
    here, before = space[1:-1], space[:-2]
    blank = data == 0x20
    cut = np.zeros(n + 1, bool)
    cut[:n] = here & (~before | word_next)
    cut[1:n] |= here[:-1] & ~blank[:-1] & ~here[1:]
    for text in _with_rare_space(data, offsets):
        cut[offsets[text]:offsets[text + 1]] = False
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    return cuts, np.searchsorted(cuts, offsets)


def _with_rare_space(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    at = np.flatnonzero(_RARE_FIRST[data])
    follow = data[np.minimum(at + 1, len(data) - 1)]
    maybe = np.zeros(len(at), bool)
    for first, seconds in _RARE_SPACE.items():
        hit = data[at] == first
        maybe |= hit & np.isin(follow, list(seconds)) if seconds else hit
    texts = np.unique(np.searchsorted(offsets, at[maybe], "right") - 1).tolist()
    return [i for i in texts
            if _RARE_TEXT.search(data[offsets[i]:offsets[i + 1]].tobytes().decode())]


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[start:start + count]``."""
    before = np.cumsum(counts) - counts
    return values[np.arange(counts.sum()) + np.repeat(starts - before, counts)]


class UnitCache:
    """Maps the hash of a unit's bytes to the integers that ``encode`` gives for it.

    It starts anew once it holds ``capacity`` units or ``values`` integers, so its memory has a
    limit whatever the units' lengths.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[Sequence[int]]],
                 capacity: int = CAPACITY, values: int = VALUES):
        self._encode = encode
        self._capacity, self._values = capacity, values
        self._clear()

    def _clear(self) -> None:
        self._keys, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._spans = np.zeros((1024, 2), np.int64)
        self._pool = np.zeros(8192, np.uint32)
        self._filled = 0

    def lookup(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pool of encodings, and where in it each unit's encoding starts and how long it is."""
        keys, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._keys) + len(keys) > self._capacity or self._filled > self._values:
            self._clear()
        place = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inner = place < len(self._keys)
        known[inner] = self._keys[place[inner]] == keys[inner]
        slots = np.zeros(len(keys), np.int64)
        slots[known] = self._slots[place[known]]
        if not known.all():
            new = at[~known]
            first = len(self._keys)
            slots[~known] = np.arange(first, first + len(new))
            self._store(first, self._encode([data[a:b].tobytes()
                                             for a, b in zip(starts[new], ends[new])]))
            self._keys = np.insert(self._keys, place[~known], keys[~known])
            self._slots = np.insert(self._slots, place[~known], slots[~known])
        spans = self._spans[slots[back]]
        return self._pool, spans[:, 0], spans[:, 1]

    def _store(self, first: int, encoded: list[Sequence[int]]) -> None:
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ends = self._filled + np.cumsum(sizes)
        self._spans = _room(self._spans, first + len(encoded))
        self._spans[first:first + len(encoded)] = np.stack((ends - sizes, sizes), axis=1)
        self._pool = _room(self._pool, int(ends[-1]))
        self._pool[self._filled:ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32,
                                                        int(sizes.sum()))
        self._filled = int(ends[-1])


def _room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for ``size`` rows; doubling keeps the copying linear."""
    if size <= len(values):
        return values
    grown = np.zeros((max(size, 2 * len(values)), *values.shape[1:]), values.dtype)
    grown[:len(values)] = values
    return grown
