"""128-bit SimHash fingerprints of texts, and search within a Hamming radius.

Every distinct word is a term; its hash votes for or against each bit with a weight that grows
with the logarithm of the term's count.  Search cuts a fingerprint into blocks and shares the
radius out among them: of two fingerprints within the radius, at least one block differs by no
more than its share.  Stored fingerprints are keyed by each block, queries also by all blocks
within the share, so equality finds every pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.words import mix, shingle_hashes, text_ranges, word_blocks
from churnflow.plans.stages import materialize

BITS = 128
TERM_WORDS = 1
RADIUS = 12                                    # texts of Jaccard 0.8 in five-word runs lie within
BLOCKS = 5
_TERMS_AT_ONCE = 1 << 14


def simhash(terms: np.ndarray) -> np.ndarray:
    """Two 64-bit words of fingerprint from the hashes of all term occurrences."""
    terms, counts = np.unique(terms, return_counts=True)
    weights = np.floor(np.log2(counts)) + 1        # whole numbers: sums don't depend on order
    votes = np.zeros(BITS)
    for at in range(0, len(terms), _TERMS_AT_ONCE):
        part = terms[at:at + _TERMS_AT_ONCE]
        words = np.stack((part, mix(part + np.uint64(1))), axis=1).astype(">u8")
        bits = np.unpackbits(words.view(np.uint8), axis=1).astype(np.float32)
        votes += weights[at:at + _TERMS_AT_ONCE].astype(np.float32) @ bits
    return np.packbits(2 * votes > weights.sum()).view(">u8").astype(np.uint64)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of two 64-bit words per text; a text without words has no bit set."""
    found = [np.zeros((0, 2), np.uint64)]
    for _, blocks in groupby(word_blocks(texts, lower=True, pieces=True), lambda block: block.row):
        parts = [(block.word_hashes(), block.first) for block in blocks]
        words, first = parts[0]
        if len(parts) > 1:                         # pieces of one long text
            words = np.concatenate([w for w, _ in parts])
            first = [0, len(words)]
        found.append(np.stack([simhash(shingle_hashes(words[a:b], TERM_WORDS))
                               for a, b in zip(first[:-1], first[1:])]))
    return np.concatenate(found)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def fingerprint_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the fingerprint of column ``text`` as ``high`` and ``low``; a null text is empty."""
    rest = docs.drop(*({"high", "low"} - {text}))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = fingerprints(batch.column(text)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words[:, 0]), pa.array(words[:, 1])],
                names=[*batch.schema.names, "high", "low"])

    return rest.mapInArrow(run, f"{schema}, high bigint, low bigint")


def fingerprint_hex(high: Column, low: Column) -> Column:
    """The fingerprint as 32 lower-case hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def _bits(high: Column, low: Column, start: int, stop: int) -> Column:
    """Bits ``start`` to ``stop`` of a fingerprint, counted from the highest, as a number."""
    if stop <= 64:
        part = F.shiftrightunsigned(high, 64 - stop)
    else:
        part = F.shiftrightunsigned(low, BITS - stop)
        if start < 64:
            part = part.bitwiseOR(F.shiftleft(high, stop - 64))
    return part.bitwiseAND(F.lit((1 << (stop - start)) - 1))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS,
                  blocks: int = BLOCKS) -> DataFrame:
    """All pairs of a query's and a stored fingerprint that differ in at most ``radius`` bits.

    Both tables have columns ``high`` and ``low``; equal fingerprints count as one.  The result
    has the query's, the other's as ``near_high`` and ``near_low``, their ``distance``, and how
    many rows of ``prints`` have the other as ``n_rows``.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    steps = [(radius + 1) * i // blocks for i in range(blocks + 1)]
    shares = [b - a - 1 for a, b in zip(steps, steps[1:])]      # a block with -1 is not needed
    used = [i for i in range(blocks) if shares[i] >= 0]

    def block(i: int, high: Column, low: Column) -> Column:
        return _bits(high, low, edges[i], edges[i + 1])

    def key(i: int, value: Column) -> Column:
        return value * blocks + i

    def flips(i: int) -> Column:
        width = range(edges[i + 1] - edges[i])
        return F.array(*(F.lit(sum(1 << bit for bit in bits)).cast("bigint")
                         for n in range(shares[i] + 1) for bits in combinations(width, n)))

    high, low = F.col("high"), F.col("low")
    found = prints.groupBy("high", "low").agg(F.count("*").alias("n_rows")).select(
        high.alias("near_high"), low.alias("near_low"), "n_rows",
        F.explode(F.array(*(key(i, block(i, high, low)) for i in used))).alias("near_key"))
    asked = queries.select("high", "low").distinct().select("high", "low", F.explode(F.flatten(
        F.array(*(F.transform(flips(i), lambda flip: key(i, block(i, high, low).bitwiseXOR(flip)))
                  for i in used)))).alias("key"))
    apart = high.bitwiseXOR(F.col("near_high")), low.bitwiseXOR(F.col("near_low"))
    distance = F.bit_count(apart[0]) + F.bit_count(apart[1])
    first = F.coalesce(*(F.when(F.bit_count(block(i, *apart)) <= shares[i], i) for i in used))
    # Each query has many keys, so the queries outgrow any broadcast that fits their table.
    return (asked.join(found.hint("merge"), (F.col("key") == F.col("near_key")) & (distance <= radius)
                       & (F.pmod("key", F.lit(blocks)) == first))       # each pair once
            .select("high", "low", "near_high", "near_low", distance.alias("distance"), "n_rows"))


_EDITS = ("doc_id bigint, n_chars bigint, edited_sha256 string, high bigint, low bigint, "
          "edited_high bigint, edited_low bigint, near_edited double, near_next double")


def _describe(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprints of texts, of their edits with the text that follows, and the likenesses."""
    edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following)]
    own = fingerprints(pa.array([*texts, following[-1]], pa.large_string()))
    new = fingerprints(pa.array(edited, pa.large_string()))
    own, after = own[:-1], own[1:]
    words = [pa.array(x) for x in np.concatenate((own, new), axis=1).view(np.int64).T]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()),
         pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]), *words,
         pa.array(likeness(own, new)), pa.array(likeness(own, after))],
        names=[c.split()[0] for c in _EDITS.split(", ")])


def _in_order(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe sorted rows; a partition's first and last texts go out for its neighbours."""
    part, held = TaskContext.get().partitionId(), None
    edge = lambda **row: pa.RecordBatch.from_pylist(
        [row], pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("head", pa.string()),
                          ("tail", pa.string())]))
    for batch in batches:
        column = batch.column(1)
        for start, stop in text_ranges(column):
            ids = batch.column(0).slice(start, stop - start).to_pylist()
            texts = [t or "" for t in column.slice(start, stop - start).to_pylist()]
            if held is None:
                yield _aligned(edge(part=part, head=texts[0]))
            else:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held = ids.pop(), texts[-1]
            if ids:
                yield _aligned(_describe(ids, texts[:-1], texts[1:]))
    if held:
        yield _aligned(edge(part=part, doc_id=held[0], tail=held[1]))


_ALL = f"{_EDITS}, part int, head string, tail string"


def _aligned(batch: pa.RecordBatch) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
             "double": pa.float64()}
    fields = [c.split() for c in _ALL.split(", ")]
    return pa.RecordBatch.from_arrays(
        [batch.column(name) if name in batch.schema.names else pa.nulls(len(batch), kinds[kind])
         for name, kind in fields], names=[name for name, _ in fields])


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _describe([row["doc_id"]], [row["tail"]], [row["head"]])


def edit_sensitivity(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints move when half of a text is replaced, one row per document.

    A document's edit keeps its first half and replaces the last ``floor(n / 2)`` code points by
    the first as many of the document with the next smaller id (after the smallest, of that with
    the largest).  Rows without an id come last, rows that share one follow their texts' hashes.
    ``near_edited`` and ``near_next`` compare the fingerprint with the edit's and with the next
    document's.  Null texts count as empty.  Texts are shuffled once, into ranges of ids; only
    the two texts at each range's ends meet in a second step.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    rows = materialize(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                                   F.col(text).alias("text"))
                       .repartitionByRange(parts, order[0]).sortWithinPartitions(*order)
                       .mapInArrow(_in_order, _ALL))
    heads = rows.where("head is not null").select("part", "head")
    order = Window.orderBy("part")                  # one short row per partition
    following = heads.select("part").select(F.col("part").alias("before"), F.coalesce(
        F.lead("part").over(order), F.min("part").over(Window.partitionBy())).alias("part"))
    ends = (rows.where("tail is not null").select(F.col("part").alias("before"), "doc_id", "tail")
            .join(following, "before").join(heads, "part").select("doc_id", "tail", "head"))
    return (rows.where("part is null").drop("part", "head", "tail")
            .unionByName(ends.mapInArrow(_pairs, _EDITS)))
