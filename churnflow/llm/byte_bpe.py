"""Byte-level BPE: texts to token ids and back, for rank files in tiktoken's format.

A text is cut into pre-tokens by the split pattern.  A pre-token that is itself a token is
resolved through a minimal perfect hash over the vocabulary; any other is merged pair by pair,
lowest rank first and leftmost on ties, from a heap over its linked bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from churnflow.llm.units import UnitCache, gather, space_units
from churnflow.llm.words import SpanHasher, mix, text_buffers, text_ranges

# The public split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_KEYS_PER_BUCKET = 4
PIECES = 1 << 18                             # merged pre-tokens that a worker remembers
_LONG = 64                                   # bytes beyond which a pre-token isn't remembered
_TRIES = np.arange(1, 4097, dtype=np.uint64)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass
class PerfectHash:
    """Minimal perfect hash: n keys fill n slots, one displacement per bucket of keys.

    Buckets are placed largest first, each with the first displacement that puts all of its
    keys into free slots.  The slot keeps the key's full hash, so a foreign key is recognised.
    """

    shifts: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @staticmethod
    def build(hashes: np.ndarray, values: np.ndarray) -> PerfectHash:
        n = len(hashes)
        shifts = np.zeros(max(n // _KEYS_PER_BUCKET, 1), np.uint64)
        bucket = hashes % np.uint64(len(shifts))
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(len(shifts) + 1))
        slot_of, taken = np.zeros(n, np.int64), np.zeros(n, bool)
        for b in np.argsort(-np.diff(edges), kind="stable"):
            members = order[edges[b]:edges[b + 1]]
            if not len(members):
                break
            first = np.uint64(0)
            while True:
                tries = _TRIES[:64] + first if first == 0 else _TRIES + first
                slots = _slots(hashes[members][:, None], tries[None, :], n)
                ordered = np.sort(slots, axis=0)
                good = ~taken[slots].any(axis=0) & (np.diff(ordered, axis=0) > 0).all(axis=0)
                if good.any():
                    break
                first = tries[-1]
            pick = int(np.argmax(good))
            shifts[b] = tries[pick]
            slot_of[members] = slots[:, pick]
            taken[slots[:, pick]] = True
        keys, kept = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        keys[slot_of], kept[slot_of] = hashes, values
        return PerfectHash(shifts, keys, kept)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        slots = _slots(hashes, self.shifts[hashes % np.uint64(len(self.shifts))], len(self.keys))
        return np.where(self.keys[slots] == hashes, self.values[slots], -1)


def _slots(hashes: np.ndarray, shifts: np.ndarray, n: int) -> np.ndarray:
    return (mix(hashes + shifts * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token by repeated merging of the lowest-ranked neighbours."""
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := piece[i:i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        right = end[left]
        if right < 1 or right >= n or end[right] != stop:
            continue                          # one of the two parts has been merged since
        end[left], end[right] = stop, 0
        if stop < n:
            before[stop] = left
            if (rank := ranks.get(piece[left:end[stop]])) is not None:
                heapq.heappush(heap, (rank, left, end[stop]))
        if left and (rank := ranks.get(piece[before[left]:stop])) is not None:
            heapq.heappush(heap, (rank, before[left], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:end[at]]])
        at = end[at]
    return ids


def _is_pre_token(token: bytes, pattern: str) -> bool:
    """Whether the split pattern leaves the token's text in one piece."""
    try:
        text = token.decode()
    except UnicodeDecodeError:
        return False
    return regex.findall(pattern, text) == [text]


class ByteBpe:
    """Encoder and decoder for one vocabulary; it is built once and shipped to the workers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        data = np.frombuffer(b"".join(ranks), np.uint8)
        sizes = np.fromiter(map(len, ranks), np.int64, len(ranks))
        ends = np.cumsum(sizes)
        ids = np.fromiter(ranks.values(), np.int64, len(ranks))
        alone = np.fromiter((_is_pre_token(token, pattern) for token in ranks), bool, len(ranks))
        hashes = SpanHasher(data).hash(ends - sizes, ends)
        self.whole = PerfectHash.build(hashes[alone], ids[alone])
        self.bytes = data
        self.starts = np.zeros(int(ids.max(initial=-1)) + 1, np.int64)
        self.sizes = np.full(len(self.starts), -1)
        self.starts[ids], self.sizes[ids] = ends - sizes, sizes

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("_cache", "_merge")}

    @property
    def cache(self) -> UnitCache:
        """Encodings of the units that this process has met."""
        if "_cache" not in self.__dict__:
            self._cache = UnitCache(self._encode_units)
            self._merge = lru_cache(PIECES)(partial(merge_bytes, ranks=self.ranks))
        return self._cache

    def _encode_units(self, units: list[bytes]) -> list[list[int]]:
        """Split each unit, look its pre-tokens up whole, and merge the others."""
        split = regex.compile(self.pattern).findall
        merge = self._merge
        pieces = [[p.encode() for p in split(unit.decode())] for unit in units]
        flat = list(chain.from_iterable(pieces))
        data, ends = np.frombuffer(b"".join(flat), np.uint8), np.cumsum([0, *map(len, flat)])
        whole = iter(self.whole.lookup(SpanHasher(data).hash(ends[:-1], ends[1:])).tolist())
        return [[i for piece in unit for found in [next(whole)]
                 for i in ([found] if found >= 0 else merge(piece) if len(piece) <= _LONG
                           else merge_bytes(piece, self.ranks))]
                for unit in pieces]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive UTF-8 texts, and where each text's ids start."""
        cuts, first = space_units(data, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = SpanHasher(data).hash(starts, ends)
        ids = self.whole.lookup(hashes)
        other = np.flatnonzero(ids < 0)
        pool, at, sizes = self.cache.lookup(hashes[other], data, starts[other], ends[other])
        size = np.ones(len(ids), np.int64)
        size[other] = sizes
        total = np.concatenate(([0], np.cumsum(size)))
        codes = np.empty(total[-1], np.uint32)
        codes[total[:-1][ids >= 0]] = ids[ids >= 0]
        codes[np.repeat(ids < 0, size)] = gather(pool, at, sizes)
        return codes, total[first]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of a run of ids; an id outside the vocabulary is an error."""
        if len(ids) and (ids.max() >= len(self.sizes) or self.sizes[ids].min() < 0):
            raise ValueError("token id outside the vocabulary")
        return gather(self.bytes, self.starts[ids], self.sizes[ids])


@lru_cache(maxsize=2)
def load_bpe(path: str, pattern: str = PATTERN) -> ByteBpe:
    """The encoder of a rank file, built once per driver process."""
    return ByteBpe(read_ranks(path), pattern)


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow binary column over one buffer."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def _add_column(batch: pa.RecordBatch, start: int, stop: int, name: str,
                values: pa.Array, drop: str = "") -> pa.RecordBatch:
    part = batch.slice(start, stop - start)
    names = [c for c in part.schema.names if c != drop]
    return pa.RecordBatch.from_arrays([*(part.column(c) for c in names), values], [*names, name])


def encode_texts(docs: DataFrame, bpe: ByteBpe, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace column ``text`` by ``ids``: token ids as little-endian unsigned 32-bit integers.

    A null text encodes like an empty one, to no ids.  All other columns stay; one that is
    already called ``ids`` is replaced.  Special strings in a text are ordinary text.
    """
    rest = docs.drop(ids) if ids != text else docs
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text)
            for start, stop in text_ranges(column):
                data, offsets = text_buffers(column.slice(start, stop - start))
                codes, first = shared.value.encode(data[offsets[0]:offsets[-1]],
                                                   offsets - offsets[0])
                yield _add_column(batch, start, stop, ids, binary_column(
                    codes.astype("<u4").view(np.uint8), first * 4), drop=text)

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema if f.name != text]
    return rest.mapInArrow(run, ", ".join([*schema, f"`{ids}` binary"]))


def decode_ids(tokens: DataFrame, bpe: ByteBpe, ids: str = "ids",
               decoded: str = "decoded") -> DataFrame:
    """Add the bytes that column ``ids`` stands for; null ids decode to no bytes."""
    rest = tokens.drop(decoded)
    shared = tokens.sparkSession.sparkContext.broadcast(bpe)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            for start, stop in text_ranges(column):
                data, offsets = text_buffers(column.slice(start, stop - start))
                codes = np.frombuffer(data[offsets[0]:offsets[-1]].tobytes(), "<u4")
                sizes = np.concatenate(([0], np.cumsum(shared.value.sizes[codes])))
                yield _add_column(batch, start, stop, decoded, binary_column(
                    shared.value.decode(codes), sizes[(offsets - offsets[0]) // 4]))

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
    return rest.mapInArrow(run, ", ".join([*schema, f"`{decoded}` binary"]))
