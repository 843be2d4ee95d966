"""Find passages that repeat across documents by chunks whose borders their own text sets.

A gear hash rolls over the last bytes of the text; the place with the smallest hash of every
stretch is a border, and the text between two borders is a chunk.  So chunks vary in length, and an
insertion moves only the borders around it.  A copied passage has the same chunks wherever it
stands, at least one if it has the shortest length that counts.  Chunks are matched by digest; the
text around a matched run is then compared with that of the earlier document, which gives the true
ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.words import WordBlock, distinct, mix, text_ranges, word_blocks
from churnflow.plans.stages import materialize

MIN_PASSAGE = 160                              # characters
_PLACE = np.uint64(0xFFFFFFFF)
_GEAR_BYTES = 32                               # bytes that a 32-bit gear hash depends on
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _stretch(min_passage: int) -> int:
    """Places of which one is a border: two such stretches and a hash fit into any passage."""
    return max((min_passage - _GEAR_BYTES) // 2, 1)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The rolling hash ``h = 2 * h + gear[byte]`` in 32 bits, at every full run of its bytes."""
    h, width = _GEAR[data], 1
    while width < _GEAR_BYTES:                 # runs of 1, 2, 4, ... bytes
        h = h[width:] + (h[:-width] << np.uint32(width))
        width *= 2
    return h


def chunk_borders(block: WordBlock, min_passage: int = MIN_PASSAGE) -> np.ndarray:
    """First bytes of the hashed runs that set borders; each depends on its own text alone."""
    if len(block.data) < min_passage:
        return np.zeros(0, np.int64)
    least = gear_hashes(block.data).astype(np.uint64) << np.uint64(32)
    least |= np.arange(len(least), dtype=np.uint64)
    width, window = 1, _stretch(min_passage)
    while width < window:                      # minima over 1, 2, 4, ... places
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text_end = np.repeat(block.offsets[1:], np.diff(block.offsets))[:len(least)]
    inside = np.arange(len(least)) + (window - 1 + _GEAR_BYTES) <= text_end
    return distinct((least[inside] & _PLACE).astype(np.int64))


def _chunks(block: WordBlock, min_passage: int) -> tuple[np.ndarray, ...]:
    """Text, digest, and first and last characters of chunks, each with the runs at its borders."""
    borders = chunk_borders(block, min_passage)
    text_of = np.searchsorted(block.offsets, borders, "right")
    starts = borders[:-1][text_of[:-1] == text_of[1:]]
    ends = borders[1:][text_of[:-1] == text_of[1:]] + _GEAR_BYTES
    first = np.append((block.data & 0xC0) != 0x80, True)       # first bytes of characters
    chars = np.concatenate(([0], np.cumsum(first)))
    owner = np.searchsorted(block.offsets, starts, "right") - 1
    base = chars[block.offsets[owner]]
    return (owner + block.row, block.hasher.hash(starts, ends), chars[starts] - base,
            chars[ends] - base - ~first[ends])                 # whole characters only


def text_chunks(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """``doc_id, digest, start, stop`` of every chunk (code points); null texts have none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                row, digest, start, stop = _chunks(block, min_passage)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(digest.view(np.int64)),
                     pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))],
                    names=["doc_id", "digest", "start", "stop"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, digest bigint, start int, stop int")


_SPANS = "doc_id bigint, start int, stop int, first_doc_id bigint, first_start int"
_NAMES = [c.split()[0] for c in _SPANS.split(", ")]


def _joined(spans: DataFrame, least: int = 0, new: int = 0) -> DataFrame:
    """Join touching spans that continue in the same earlier text; drop those under ``least``.

    Smaller ids go first: a span that adds fewer than ``new`` characters to theirs is dropped.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(1)
            flat = spans.flatten()
            owner = np.repeat(np.arange(len(batch)), np.asarray(spans.value_lengths()))
            source, shift, start, stop = (np.asarray(flat.field(i)) for i in range(4))
            opens = np.ones(len(start), bool)
            opens[1:] = ((owner[1:] != owner[:-1]) | (source[1:] != source[:-1])
                         | (shift[1:] != shift[:-1]) | (start[1:] > stop[:-1]))
            at = np.flatnonzero(opens)
            ends = np.maximum.reduceat(stop, at) if len(at) else stop
            long = ends - start[at] >= least
            at, ends = at[long], ends[long]
            if new:
                adds = _adding(owner[at], start[at], ends, new)
                at, ends = at[adds], ends[adds]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner[at])), pa.array(start[at]), pa.array(ends),
                 pa.array(source[at]), pa.array(start[at] + shift[at])], names=_NAMES)

    return (spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
        "first_doc_id", (F.col("first_start") - F.col("start")).alias("shift"), "start", "stop")))
        .alias("spans")).mapInArrow(run, _SPANS))


def _adding(owner: np.ndarray, start: np.ndarray, stop: np.ndarray, new: int) -> np.ndarray:
    """Which spans add at least ``new`` characters to the earlier ones of their document?"""
    adds, kept, last = np.zeros(len(owner), bool), [], -1
    for i, (doc, a, b) in enumerate(zip(owner.tolist(), start.tolist(), stop.tolist())):
        if doc != last:
            kept, last = [], doc
        if b - a - sum(max(0, min(b, d) - max(a, c)) for c, d in kept) >= new:
            adds[i] = True
            kept.append((a, b))
    return adds


def _beside(text: str, at: int, after: bool, min_passage: int) -> str:
    """The text on one side of a run's end, as far as a passage can go on there.

    That is a stretch, unless the text repeats itself.  Then all its chunks are one, which must
    reach the shortest length alone.
    """
    reach, key = _stretch(min_passage), _GEAR_BYTES // 4       # characters of any hashed run
    if after:
        again = text.find(text[max(at - key, 0):at], max(at - key, 0) + 1, at + reach) >= 0
    else:
        again = text.find(text[at:at + key], max(at - reach, 0), at + key - 1) >= 0
    if again:
        reach = max(min_passage - _GEAR_BYTES, 1)
    return text[at:at + reach] if after else text[max(at - reach, 0):at]


def _pieces(docs: DataFrame, places: DataFrame, min_passage: int) -> DataFrame:
    """``other, other_at, after, piece``: the text before or after each place.

    Texts are joined by the same columns as in :func:`_extended`, so Spark shuffles them only once.
    """
    wanted = places.groupBy(F.col("other").alias("doc_id")).agg(F.collect_set(F.struct("other_at", "after")).alias("places"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_ranges(batch.column(1)):
                ids, texts, places = (c.slice(first, last - first).to_pylist() for c in batch.columns)
                yield pa.RecordBatch.from_pylist(
                    [{"other": i, **p, "piece": _beside(t, p["other_at"], p["after"], min_passage)}
                     for i, t, own in zip(ids, texts, places) for p in own],
                    pa.schema([("other", pa.int64()), ("other_at", pa.int32()), ("after", pa.bool_()),
                               ("piece", pa.string())]))

    return (docs.where("text IS NOT NULL").join(wanted, "doc_id").select("doc_id", "text", "places")
            .mapInArrow(run, "other bigint, other_at int, after boolean, piece string")
            .groupBy("other", "other_at", "after").agg(F.max("piece").alias("piece")))


def _extended(runs: DataFrame, docs: DataFrame, min_passage: int) -> DataFrame:
    """Each run twice: extended to its true start, and to its true end.

    Only the earlier documents' pieces travel, once per place, to the texts that repeat them.
    """
    other = F.col("first_doc_id").alias("other")
    ends = runs.select("doc_id", "start", "stop", "first_start", other, F.inline(F.array(
        F.struct(F.lit(False).alias("after"), F.col("first_start").alias("other_at")),
        F.struct(F.lit(True).alias("after"),
                 (F.col("first_start") + F.col("stop") - F.col("start")).alias("other_at")))))
    known = (ends.join(_pieces(docs, ends, min_passage), ["other", "other_at", "after"])
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", "other", "first_start", "after",
                                                            "piece")).alias("ends")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_ranges(batch.column(1)):
                ids, texts, ends = (c.slice(first, last - first) for c in batch.columns)
                owner = np.repeat(np.arange(len(ids)), np.asarray(ends.value_lengths()))
                start, stop, other, other_start, after, piece = ends.flatten().flatten()
                own = texts.to_pylist()
                more = np.array([_shared(own[i], a, b, right, p) for i, a, b, right, p in zip(
                    owner.tolist(), start.to_pylist(), stop.to_pylist(), after.to_pylist(),
                    piece.to_pylist())], np.int32)
                right = np.asarray(after.to_pylist(), bool)
                left, right = np.where(right, 0, more), np.where(right, more, 0)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner)), pa.array(np.asarray(start) - left),
                     pa.array(np.asarray(stop) + right), other, pa.array(np.asarray(other_start) - left)],
                    names=_NAMES)

    return (docs.where("text IS NOT NULL").join(known, "doc_id").select("doc_id", "text", "ends")
            .mapInArrow(run, _SPANS))


def _shared(text: str, start: int, stop: int, after: bool, piece: str) -> int:
    """How many characters next to a run are the same in the text and in the other's piece."""
    if after:
        return len(commonprefix((text[stop:stop + len(piece)], piece)))
    return len(commonprefix((text[max(start - len(piece), 0):start][::-1], piece[::-1])))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_passage: int = MIN_PASSAGE) -> DataFrame:
    """``doc_id, start, stop, first_doc_id``: passages that a document with a smaller id holds.

    A passage has at least ``min_passage`` characters, all of them in the text of ``first_doc_id``,
    which keeps them; ``start`` and ``stop`` count code points from 0.  Passages from different
    documents may overlap, if each adds over a third of a shortest passage.  Repeats inside one document don't
    count.  Rows without an id are left out, since no order holds for them; rows
    that share an id are one document.
    """
    known = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    chunks = text_chunks(known, min_passage)
    first = (chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                           F.count("*").alias("places")).where("places > 1")
             .selectExpr("digest", "first.doc_id AS first_doc_id", "first.start AS first_start"))
    runs = materialize(_joined(chunks.join(first, "digest").where("doc_id > first_doc_id")))
    return _joined(_extended(runs, known, min_passage), min_passage, _stretch(min_passage)).select(
        "doc_id", "start", "stop", "first_doc_id")


def cut_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``docs`` with the given passages cut out of their texts; all other rows stay as they are."""
    spans = passages.groupBy(F.col("doc_id").alias("_cut_id")).agg(
        F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("_cuts"))
    keep = F.aggregate(
        "_cuts", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, cut: F.struct(F.greatest(done["at"], cut["stop"]).alias("at"), F.concat(done["text"], F.substring(
            F.col(text), done["at"] + 1, cut["start"] - done["at"])).alias("text")),
        lambda done: F.concat(done["text"], F.substring(F.col(text), done["at"] + 1,
                                                        F.length(text))))
    return (docs.join(spans, F.col(doc_id) == F.col("_cut_id"), "left")
            .withColumn(text, F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(keep))
            .drop("_cut_id", "_cuts"))
