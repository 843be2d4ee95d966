"""Exact token counts at every prefix of a text, for SentencePiece BPE models.

If a prefix is encoded, its encoding ends with one token, and what stands before that token is
the encoding of a shorter prefix.  So one pass over a text finds, for every prefix, its last
token and its token count from those of shorter prefixes.  The table answers how long a text
is in tokens and where to cut it for any token budget, without encoding again.

No piece reaches across the start of a run of spaces, so the pass runs once per distinct word,
and a text's table is the words' tables, each raised by the count before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from churnflow.llm.units import UnitCache, gather
from churnflow.llm.words import SpanHasher, text_buffers, text_ranges

PAIRS = 1 << 18                               # token pairs that a worker remembers
_EMPTY, _BLANK = (pa.scalar(x, pa.large_string()) for x in ("", " "))
_MARK = "▁"                                # how the model writes a space


class PrefixCounter:
    """Last tokens and token counts of every prefix under one BPE model."""

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self):
        return {"model": self.model}

    @property
    def cache(self) -> UnitCache:
        """Prefix tables of the words that this process has met."""
        if "_cache" not in self.__dict__:
            model = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            self._scores = {model.id_to_piece(i): model.get_score(i)
                            for i in range(model.get_piece_size())
                            if not (model.is_byte(i) or model.is_control(i)
                                    or model.is_unknown(i))}
            self._follows = lru_cache(PAIRS)(self._adjacent)
            self._cache = UnitCache(lambda units: [self.prefix_counts(
                u.decode().replace(" ", _MARK)) for u in units])
        return self._cache

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether merging the joined text gives exactly these two tokens."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts == ([left, right] if left else [right])

    def prefix_counts(self, text: str) -> list[int]:
        """Token count of each prefix of ``text`` of 1, 2, ... characters."""
        scores, follows = self._scores, self._follows
        last, counts = [""], [0]
        for end in range(1, len(text) + 1):
            for start in range(end - 1, -1, -1):       # exactly one start fits
                token = text[start:end]
                known = token in scores
                if (known or start == end - 1) and follows(last[start], token):
                    break
            last.append(token)                  # a character without a piece becomes bytes
            counts.append(counts[start] + (1 if known else len(token.encode())))
        return counts[1:]

    def table(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts at every prefix of consecutive texts, each of which starts with a space."""
        cache = self.cache
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        starts, ends = cuts[:-1], cuts[1:]
        pool, at, sizes = cache.lookup(SpanHasher(data).hash(starts, ends), data, starts, ends)
        totals = np.concatenate(([0], np.cumsum(pool[at + sizes - 1], dtype=np.int64)))
        first = np.searchsorted(cuts, offsets)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        counts = gather(pool, at, sizes) + np.repeat(totals[:-1] - totals[first[text_of]], sizes)
        return counts, np.concatenate(([0], np.cumsum(sizes)))[first]


def token_prefix_counts(docs: DataFrame, model: bytes, limit: int, text: str = "text",
                        keep_table: bool = False) -> DataFrame:
    """Replace column ``text`` by its exact token counts under a SentencePiece BPE ``model``.

    Adds ``n_tokens`` and ``n_chars_in_limit``, the length in code points of the longest prefix
    of at most ``limit`` tokens, and with ``keep_table`` also ``prefix_tokens``, whose entry i is
    the count of the first i code points.  A null text counts as empty: no tokens.  Columns that
    already have these names are replaced, all others stay.
    """
    new = {"n_tokens": "bigint", "n_chars_in_limit": "bigint"}
    if keep_table:
        new["prefix_tokens"] = "array<int>"
    rest = docs.drop(*(c for c in new if c != text))
    names = [c for c in rest.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(PrefixCounter(model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text).cast(pa.large_string()).fill_null("")
            for start, stop in text_ranges(column):
                texts = pc.replace_substring(column.slice(start, stop - start), _MARK, " ")
                texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(
                    _EMPTY, texts, _BLANK))     # the model reads each text after a space
                data, offsets = text_buffers(texts)
                counts, first = shared.value.table(data[offsets[0]:offsets[-1]],
                                                   offsets - offsets[0])
                tables = [counts[a + 1:b] for a, b in zip(first[:-1], first[1:])]
                values = [pa.array([int(t[-1]) if len(t) else 0 for t in tables], pa.int64()),
                          pa.array([int(np.flatnonzero(t <= limit)[-1]) + 1
                                    if len(t) and t.min() <= limit else 0 for t in tables],
                                   pa.int64())]
                if keep_table:
                    values.append(pa.array([t.astype(np.int32) for t in tables],
                                           pa.list_(pa.int32())))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*map(part.column, names), *values],
                                                 [*names, *new])

    schema = [f"`{c}` {rest.schema[c].dataType.simpleString()}" for c in names]
    return rest.mapInArrow(run, ", ".join([*schema, *(f"{c} {t}" for c, t in new.items())]))
