"""Draw the documents that look most like a target text collection, by importance resampling.

Runs of one to three words fall into hash buckets.  A bucket's gain compares how often it occurs
in the target and in all documents; a document's weight is the sum of its gains.  With a fixed
random share added, the highest scores are a draw without replacement.  The last score drawn is
found by weighted medians of the partitions' medians, so only those drawn are ever sorted.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.words import text_buffers
from churnflow.operators.ordered import BUCKET_COLUMN, range_bucketed, with_global_position
from churnflow.plans.stages import materialize

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
KEYS_AT_ONCE = 1 << 16                        # keys among which the driver picks the last one
_PIECE = 1 << 20
_WORDS = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
_GAP = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]")


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces, cut between words."""
    at = 0
    while len(text) - at > _PIECE:
        gap = _GAP.search(text, at + _PIECE)
        stop = gap.start() if gap else len(text)
        yield text[at:stop]
        at = stop
    yield text[at:]


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the buckets of all features, piece by piece."""
    last: list[bytes] = []
    for piece in _pieces(text.lower()):
        new = _WORDS.findall(piece)
        words = last + new
        spaced = [b" " + word for word in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, spaced[1:], ones))     # a checksum goes on where another ended
        threes = list(map(crc32, spaced[2:], twos))
        old = len(last)
        hashes = np.fromiter(chain(ones[old:], twos[max(old - 1, 0):], threes[max(old - 2, 0):]),
                             np.uint32)
        last = words[-2:]
        yield len(new), hashes % np.uint32(buckets)


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    data, offsets = text_buffers(batch.column(column))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[a:b].tobytes()


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for one in _texts(batch, 0):
                for _, found in feature_buckets(one, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = docs.select(text).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the source."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))
                    ).astype(np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            rows = np.zeros((len(batch), 3), np.int64)
            for row, one in zip(rows, _texts(batch, 1)):
                for n_words, found in feature_buckets(one, len(gains)):
                    row += n_words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], names)

    return docs.select(F.col("doc_id").cast("bigint"), text).mapInArrow(
        run, ", ".join(f"{name} bigint" for name in names))


def _random_share(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))),
                                256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def _middle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The median of a partition's keys, and how many there are."""
    parts = [np.stack([np.asarray(c) for c in batch.columns]) for batch in batches if len(batch)]
    if parts:
        high, low = np.concatenate(parts, axis=1)
        at = np.lexsort((low, high))[(len(high) - 1) // 2]
        yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (high[at], low[at], len(high))],
                                         ["high", "low", "n"])


def key_at(keys: DataFrame, position: int, keys_at_once: int = KEYS_AT_ONCE) -> tuple[int, int]:
    """The key ``(high, low)`` at a position (from 1) of the rising order, without sorting.

    The median of the partitions' medians, weighted by their sizes, has at least a quarter of the
    keys on either side, so each step drops a quarter or more.  The driver gets one short row per
    partition, and at the end at most ``keys_at_once`` keys.
    """
    high, low = F.col("high"), F.col("low")
    while True:
        medians = sorted(map(tuple, keys.mapInArrow(_middle, "high bigint, low bigint, n bigint").collect()))
        sizes = np.cumsum([n for *_, n in medians])
        if sizes[-1] <= keys_at_once:
            return sorted(map(tuple, keys.collect()))[position - 1]
        a, b, _ = medians[int(np.searchsorted(sizes, sizes[-1] / 2))]
        below = (high < a) | ((high == a) & (low < b))
        same = (high == a) & (low == b)
        n_below, n_same = keys.agg(F.count_if(below), F.count_if(same)).first()
        if n_below < position <= n_below + n_same:
            return a, b
        first = position <= n_below
        left = n_below if first else int(sizes[-1]) - n_below - n_same
        position -= 0 if first else n_below + n_same
        parts = max(1, -(-len(medians) * left // int(sizes[-1])))
        keys = materialize(keys.where(below if first else ~below & ~same).coalesce(parts))


def importance_resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id",
                        text: str = "text", target_text: str = "text", percent: int = PERCENT,
                        min_words: int = MIN_WORDS, seed: int = SEED, buckets: int = BUCKETS,
                        keys_at_once: int = KEYS_AT_ONCE) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; those drawn have a rank.

    Of the documents with at least ``min_words`` words, ``percent`` in 100 are drawn, rounded
    down, by falling score; equal scores go to the smaller id.  Null and empty texts have no
    words and weight 0.  Documents without an id share one random number and come last among
    equals.  Repeated rows have equal scores and are drawn each for itself.
    """
    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(known, buckets=buckets),
                         bucket_counts(target, target_text, buckets))
    scored = materialize(importance_weights(known, gains).withColumn(
        "score", F.col("weight") + _random_share(F.col("doc_id"), seed)))
    high, low = -F.col("score"), F.coalesce("doc_id", F.lit((1 << 63) - 1))
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    names = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*names, F.lit(None).cast("bigint").alias("rank"))
    a, b = key_at(scored.where(enough).select(high.alias("high"), low.alias("low")), drawn, keys_at_once)
    wins = enough & ((high < a) | ((high == a) & (low <= b)))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = with_global_position(range_bucketed(scored.where(wins).select(names), order),
                                  F.col(BUCKET_COLUMN), order, "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("bigint").alias("rank")
    return ranked.select(*names, rank).unionByName(
        scored.where(~wins).select(*names, F.lit(None).cast("bigint").alias("rank")))
