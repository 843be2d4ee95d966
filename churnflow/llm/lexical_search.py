"""Ranked lexical search: the best documents for each of many items, by summed term scores.

All documents are read once for the terms that any item has.  Blocks of documents then hold one
bitmap per term.  For an item, the bitmaps of its terms group the documents by which terms they
match; a group's score can't exceed the sum of those terms' highest scores in the block.  Groups
are scored from the highest bound down, until no bound reaches the item's last place.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow.llm.units import gather
from churnflow.llm.words import NO_TERM, WordBlock, distinct, text_ranges, word_blocks
from churnflow.plans.stages import materialize

TOP = 50
ITEM_TERMS = 1 << 16                          # terms of all items that one pass looks for
_BITMAP_BITS = 1 << 28
_DOCS_AT_ONCE = 1 << 13
_SCORED_AT_ONCE = 256
_SALTS = 64


@dataclass
class Items:
    """Items as slices of term numbers; a term's number is its place in ``vocabulary``."""

    ids: pa.Array
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @staticmethod
    def of(ids: pa.Array, hashes: list[list[int]]) -> Items:
        each = [distinct(np.array(h, np.int64).view(np.uint64)) for h in hashes]
        vocabulary = distinct(np.concatenate([np.zeros(0, np.uint64), *each]))
        return Items(ids, vocabulary, [np.searchsorted(vocabulary, h) for h in each])


@dataclass
class Corpus:
    """What scores depend on besides the document: its size, its words and the terms' weights."""

    documents: int
    words: int
    weights: np.ndarray

    def gains(self, term: np.ndarray, count: np.ndarray, n_terms: np.ndarray) -> np.ndarray:
        """Score that each occurrence count of a term adds to a document of ``n_terms`` terms."""
        length = 50 + 50 * n_terms * self.documents // self.words
        return self.weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length))


def _blocks(texts: pa.Array) -> Iterator[WordBlock]:
    return word_blocks(texts, lower=True, gaps=NO_TERM, pieces=True)


def _item_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item_id, term``: hashes of the distinct terms of all rows of an item."""
    ids = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column(1)):
                row = block.row + np.repeat(np.arange(len(block)), np.diff(block.first))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(block.word_hashes().view(np.int64))],
                    names=["item_id", "term"])

    kind = ids.schema["item_id"].dataType.simpleString()
    return ids.mapInArrow(run, f"item_id {kind}, term bigint").distinct()


def _matches(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: how often each document holds the wanted terms."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for start, stop in text_ranges(batch.column(1)):
                n_terms = np.zeros(stop - start, np.int64)
                keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for block in _blocks(batch.column(1).slice(start, stop - start)):
                    words, each = block.word_hashes(), np.diff(block.first)
                    n_terms[block.row:block.row + len(block)] += each
                    place = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
                    row = block.row + np.repeat(np.arange(len(block)), each)
                    found = np.unique((row * len(wanted) + place)[wanted[place] == words],
                                      return_counts=True)
                    keys.append(found[0])
                    counts.append(found[1])
                keys, back = np.unique(np.concatenate(keys), return_inverse=True)
                total = np.zeros(len(keys), np.int64)
                np.add.at(total, back, np.concatenate(counts))
                edges = pa.array(np.searchsorted(
                    keys, np.arange(stop - start + 1) * len(wanted)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(values.astype(np.int32)))
                         for values in (keys % len(wanted), total)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(n_terms), *lists],
                    names=["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(run, "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>")


@dataclass
class _Best:
    """The best documents of one item so far: falling scores, equal scores by id."""

    top: int
    score: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    doc: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @property
    def least(self) -> int:
        """What a document must reach to get a place."""
        return int(self.score[-1]) if len(self.score) == self.top else 1

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        good = score >= self.least
        score, doc = np.append(self.score, score[good]), np.append(self.doc, doc[good])
        order = np.lexsort((doc, -score))[:self.top]
        self.score, self.doc = score[order], doc[order]


class DocBlock:
    """Term scores of some documents, and per term a bitmap of the documents that hold it."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, term: np.ndarray, gain: np.ndarray,
                 n_terms: int):
        self.ids, self.first, self.term, self.gain = ids, first, term, gain
        doc = np.repeat(np.arange(len(ids)), np.diff(first))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, term, gain)
        self.bitmaps = np.zeros((n_terms, (len(ids) + 7) // 8), np.uint8)
        np.bitwise_or.at(self.bitmaps, (term, doc >> 3), (128 >> (doc & 7)).astype(np.uint8))

    def masks(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each document's group by matched terms, and the highest score each group could have."""
        bits = np.unpackbits(self.bitmaps[terms], axis=1, count=len(self.ids))
        group = np.zeros(len(self.ids), np.int64)
        for byte in np.packbits(bits, axis=0):
            group = np.unique(group << 8 | byte, return_inverse=True)[1]
        member = np.zeros(group.max(initial=-1) + 1, np.int64)
        member[group] = np.arange(len(group))                 # any document of each group
        return group, self.highest[terms] @ bits[:, member].astype(np.int64)

    def search(self, terms: np.ndarray, best: _Best) -> None:
        """Add this block's documents to the best of the item with these terms."""
        group, bounds = self.masks(terms)
        bound = bounds[group]
        order = np.flatnonzero(bound >= best.least)
        order = order[np.argsort(-bound[order], kind="stable")]
        wanted = np.zeros(len(self.highest), bool)
        wanted[terms] = True
        for at in range(0, len(order), _SCORED_AT_ONCE):
            docs = order[at:at + _SCORED_AT_ONCE]
            if bound[docs[0]] < best.least:
                break                                         # nor can any later group
            sizes = self.first[docs + 1] - self.first[docs]
            places = gather(np.arange(len(self.term)), self.first[docs], sizes)
            gains = np.where(wanted[self.term[places]], self.gain[places], 0)
            best.add(np.add.reduceat(gains, np.cumsum(sizes) - sizes), self.ids[docs])


def _scored(matches: DataFrame, items: Items, corpus: Corpus, top: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents of each task for each item."""
    shared = matches.sparkSession.sparkContext.broadcast((items, corpus))
    size = len(items.vocabulary)
    at_once = max(min(_DOCS_AT_ONCE, _BITMAP_BITS // size), 8)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, corpus = shared.value
        best = [_Best(top) for _ in items.terms]
        for batch in batches:
            for start in range(0, len(batch), at_once):
                ids, n_terms, terms, counts = batch.slice(start, at_once).columns
                first = np.concatenate(([0], np.cumsum(np.asarray(terms.value_lengths()))))
                term = np.asarray(terms.flatten())
                gain = corpus.gains(term, np.asarray(counts.flatten()).astype(np.int64),
                                    np.repeat(np.asarray(n_terms), np.diff(first)))
                block = DocBlock(np.asarray(ids), first, term, gain, size)
                for item, one in zip(items.terms, best):
                    block.search(item, one)
        owner = np.repeat(np.arange(len(best)), [len(b.doc) for b in best])
        yield pa.RecordBatch.from_arrays(
            [items.ids.take(pa.array(owner)), *(pa.array(np.concatenate([getattr(b, name) for b in best]))
                                                for name in ("doc", "score"))],
            names=["item_id", "doc_id", "score"])

    kind = {"int64": "bigint", "int32": "int"}.get(str(items.ids.type), "string")
    return matches.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        run, f"item_id {kind}, doc_id bigint, score bigint")


def _ranked(scores: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text", top: int = TOP,
           item_terms: int = ITEM_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents with the highest score per item.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased.  A
    term weighs more the fewer documents hold it, its score grows with its count and falls with
    the document's length; an item's repeated terms count once.  Scores are integers, so results
    don't depend on partitions.  Equal scores rank by id, and documents without a common term
    have no rank.  Null and empty texts have no terms.  Documents without an id can't be named:
    they only count for the weights.  Repeated document rows rank each for itself; items that
    share an id (or have none) are one item.

    The documents are read once for every ``item_terms`` terms of the items.
    """
    terms = materialize(_item_terms(items, item_id, item_text))
    passes = -(-terms.count() // item_terms)
    known = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    found = []
    for number in range(passes):
        rows = (terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
                .groupBy("item_id").agg(F.collect_list("term").alias("terms")).toArrow())
        if len(rows):
            part = Items.of(rows.column(0).combine_chunks(), rows.column(1).to_pylist())
            matches = materialize(_matches(known, part.vocabulary))
            found.append(_scored(matches, part, _corpus(matches, len(part.vocabulary)), top))
    if not found:
        kind = items.schema[item_id].dataType.simpleString()
        return docs.sparkSession.createDataFrame(
            [], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    scores = found[0]
    for more in found[1:]:
        scores = scores.unionByName(more)
    salted = scores.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)))
    return _ranked(_ranked(salted, ["item_id", "salt"], top), ["item_id"], top).select(
        "item_id", "rank", "doc_id", "score")


def _corpus(matches: DataFrame, n_terms: int) -> Corpus:
    documents, words = matches.agg(F.count_if(F.col("n_terms") > 0),
                                   F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = np.zeros(n_terms, np.int64)
    for term, n in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()]
    return Corpus(documents, max(words, 1), np.array(weights, np.int64))
