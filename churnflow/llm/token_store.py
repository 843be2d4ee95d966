"""Token ids on disk as directly addressable codes, with random access to any token.

An id is cut into 8-bit chunks.  Level 0 holds the lowest chunk of every id; level k + 1 holds
the next chunk of just those ids that go on, in order.  A bitmap per level marks them, and a
rank directory counts the marks before every 512th position, so the k-th chunk of token i is
found with one count per level and no block is ever decoded to reach it.

The codes are stored as Parquet rows, one per shard of consecutive documents, in ascending
document id order.  Spark commits the files, so a lost executor leaves no torn shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow.llm.units import UnitCache, gather
from churnflow.llm.words import SpanHasher, text_buffers, text_ranges, word_blocks

SHARD_TOKENS = 1 << 20
_RANK_BITS = 512
_SHARD = ("part int, shard int, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, "
          "chunks array<binary>, marks array<binary>, ranks array<binary>")


@dataclass
class AddressableCodes:
    """Chunks, continuation bitmaps and rank directories, one of each per level."""

    chunks: list[np.ndarray]
    marks: list[np.ndarray]
    ranks: list[np.ndarray]

    @staticmethod
    def pack(ids: np.ndarray) -> AddressableCodes:
        codes, rest = AddressableCodes([], [], []), np.asarray(ids, np.uint32)
        while len(rest) or not codes.chunks:
            more = rest > 0xFF
            bits = np.packbits(more)
            padded = np.zeros(-(-len(rest) // _RANK_BITS) * _RANK_BITS // 8, np.uint8)
            padded[:len(bits)] = bits
            counts = np.bitwise_count(padded).reshape(-1, _RANK_BITS // 8).sum(1, np.uint32)
            codes.chunks.append((rest & 0xFF).astype(np.uint8))
            codes.marks.append(bits)
            codes.ranks.append((np.cumsum(counts) - counts).astype("<u4"))
            rest = rest[more] >> 8
        return codes

    def __getitem__(self, i: int) -> int:
        """Token i, from one chunk and one rank per level."""
        value = 0
        for level, (chunks, marks, ranks) in enumerate(zip(self.chunks, self.marks, self.ranks)):
            value |= int(chunks[i]) << 8 * level
            if not marks[i >> 3] >> (7 - (i & 7)) & 1:
                break
            block = i // _RANK_BITS
            bits = marks[block * _RANK_BITS // 8:(i >> 3) + 1].copy()
            bits[-1] &= 0xFF00 >> (i & 7) & 0xFF      # marks before position i
            i = int(ranks[block]) + int(np.bitwise_count(bits).sum())
        return value

    def unpack(self) -> np.ndarray:
        """All ids in order."""
        rest = np.zeros(0, np.uint32)
        for chunks, marks in zip(reversed(self.chunks), reversed(self.marks)):
            ids = chunks.astype(np.uint32)
            ids[np.unpackbits(marks, count=len(chunks)).view(bool)] |= rest << np.uint32(8)
            rest = ids
        return rest

    @staticmethod
    def from_row(chunks, marks, ranks) -> AddressableCodes:
        return AddressableCodes([np.frombuffer(x, np.uint8) for x in chunks],
                                [np.frombuffer(x, np.uint8) for x in marks],
                                [np.frombuffer(x, "<u4") for x in ranks])


class WordTokenizer:
    """A ``tokenizers`` model that drops white space, run once per distinct word of a worker."""

    def __init__(self, model: str):
        self.model = model

    def __getstate__(self):
        return {"model": self.model}

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per block of texts: its first row, the ids, and where each text's ids start."""
        if "_cache" not in self.__dict__:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"       # Spark runs a task per core
            tokenizer = tokenizers.Tokenizer.from_str(self.model)
            self._cache = UnitCache(lambda words: [e.ids for e in tokenizer.encode_batch_fast(
                [w.decode() for w in words], add_special_tokens=False)])
        for block in word_blocks(column):
            pool, at, sizes = self._cache.lookup(block.word_hashes(), block.data, block.starts,
                                                 block.ends)
            total = np.concatenate(([0], np.cumsum(sizes)))
            yield block.row, gather(pool, at, sizes), total[block.first]


def write_token_store(docs: DataFrame, path: str, model: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` by ascending id.

    ``model`` is the JSON of a ``tokenizers`` model whose words never reach across white space.
    Null texts are empty and hold just the end id.  Null document ids come first; rows that
    share an id follow each other in the order of their texts' hashes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordTokenizer(model))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held, ids, sizes = TaskContext.get().partitionId(), 0, 0, [], []
        doc_ids: list = []
        for batch in batches:
            for row, codes, first in shared.value.encode(batch.column(1)):
                ends = np.arange(1, len(first)) + first[1:]
                ids.append(np.insert(codes, first[1:], np.uint32(end_id)))
                sizes.append(np.diff(ends, prepend=0))
                doc_ids += batch.column(0).slice(row, len(first) - 1).to_pylist()
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield _shard_row(part, shard, doc_ids, ids, sizes)
                    shard, held, doc_ids, ids, sizes = shard + 1, 0, [], [], []
        if doc_ids:
            yield _shard_row(part, shard, doc_ids, ids, sizes)

    (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
     .repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
     .mapInArrow(run, _SHARD).write.parquet(path))


def _shard_row(part: int, shard: int, doc_ids: list, ids: list[np.ndarray],
               sizes: list[np.ndarray]) -> pa.RecordBatch:
    values, ends = np.concatenate(ids), np.cumsum(np.concatenate(sizes))
    codes = AddressableCodes.pack(values)
    levels = [[[x.tobytes() for x in column]] for column in (codes.chunks, codes.marks, codes.ranks)]
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([shard], pa.int32()),
         pa.array([len(values)], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
         pa.array([ends], pa.list_(pa.int64())),
         *(pa.array(level, pa.list_(pa.binary())) for level in levels)],
        names=["part", "shard", "n_tokens", "doc_ids", "ends", "chunks", "marks", "ranks"])


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """Position of each shard's first token among all tokens of the store."""
    shards = spark.read.parquet(path).select("part", "shard", "n_tokens")
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(before(Window.orderBy("part"))),
                           F.lit(0)).alias("part_start"))
    within = F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("shard")))
    return shards.join(parts, "part").select(
        "part", "shard", (F.col("part_start") + F.coalesce(within, F.lit(0))).alias("shard_start"))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id, start, n_tokens, ids_crc32``, read from the codes.

    ``start`` counts the ids of all documents before it.  The checksum covers the document's ids
    as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = AddressableCodes.from_row(row["chunks"], row["marks"],
                                                row["ranks"]).unpack().astype("<u4")
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate(([0], ends[:-1]))
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["shard_start"]),
                     pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (spark.read.parquet(path).drop("n_tokens")
            .join(shard_starts(spark, path), ["part", "shard"])
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """Ids at single positions (column ``position``, counted over the whole store).

    Only the shards that hold a wanted position are read, and in them only the chunks on the
    token's path.  Positions outside the store and null ones give no row.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes = AddressableCodes.from_row(row["chunks"], row["marks"], row["ranks"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["wanted"], pa.int64()),
                     pa.array([codes[p - row["shard_start"]] for p in row["wanted"]], pa.int64())],
                    names=["position", "token_id"])

    block = lambda position: F.floor(position / SHARD_TOKENS)
    shards = spark.read.parquet(path)
    last = F.col("shard_start") + F.col("n_tokens") - 1
    spans = (shard_starts(spark, path).join(shards.select("part", "shard", "n_tokens"),
                                            ["part", "shard"])
             .withColumn("block", F.explode(F.sequence(block(F.col("shard_start")), block(last)))))
    wanted = (positions.select("position", block(F.col("position")).alias("block")).distinct()
              .join(spans, "block").where(F.col("position").between(F.col("shard_start"), last))
              .groupBy("part", "shard", "shard_start")
              .agg(F.collect_list("position").alias("wanted")))
    return (shards.drop("doc_ids", "ends", "n_tokens").join(wanted, ["part", "shard"])
            .mapInArrow(run, "position bigint, token_id bigint"))
