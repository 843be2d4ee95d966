"""Quality rules on whole texts, and an isolation forest over their statistics.

Fixed rules reject texts that are too short or repeat themselves.  What they pass is judged by
an isolation forest: trees of random splits, grown on samples of good documents.  A document
whose statistics are unlike theirs is cut off after few splits, so its path is short.  The
score at which a document goes is calibrated on all labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.llm.words import distinct, mix, shingle_hashes, word_blocks
from churnflow.plans.stages import materialize

TREES = 200
TREE_ROWS = 256                                # rows that each tree is grown on
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_STEPS = 1000                                  # resolution of calibrated scores
_SYMBOLS = list(b"#*$%&|<>")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
           "n_upper", "n_digits", "n_marks", "n_distinct_words"]
FEATURES = ["word_length", "symbols", "upper", "digits", "marks", "repeated", "dup_lines",
            "distinct_words"]


def _class(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(members)] = 1
    return table


_CLASSES = {"n_symbols": _class(_SYMBOLS), "n_upper": _class(range(65, 91)),
            "n_digits": _class(range(48, 58)), "n_marks": _class(b"!?.,;:-\"'()")}


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur twice or more, the first one included."""
    if len(words) < size:
        return 0
    windows = shingle_hashes(words, size)
    ordered = np.sort(windows)
    again = distinct(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return 0
    at = np.minimum(np.searchsorted(again, windows), len(again) - 1)
    inside = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(again[at] == windows)
    inside[starts] += 1
    np.subtract.at(inside, starts + size, 1)
    return int(np.count_nonzero(np.cumsum(inside[:-1])))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace column ``text`` by counts over the whole text; a null text has none of anything.

    ``word_chars`` are code points in words, ``n_symbols`` characters of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words`` words in
    three-word windows that the text holds twice or more.  Columns with these names are replaced.
    """
    rest = docs.drop(*(c for c in _COUNTS if c != text))
    names = [c for c in rest.columns if c != text]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {c: [] for c in _COUNTS}
            for block in word_blocks(batch.column(text)):
                for name, values in _block_statistics(block).items():
                    rows[name].append(values)
            values = [pa.array(np.concatenate(rows[c]) if rows[c] else [], pa.int64())
                      for c in _COUNTS]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *values],
                                             names=[*names, *_COUNTS])

    schema = [f"`{c}` {rest.schema[c].dataType.simpleString()}" for c in names]
    return rest.mapInArrow(run, ", ".join([*schema, *(f"{c} bigint" for c in _COUNTS)]))


def _block_statistics(block) -> dict[str, np.ndarray]:
    data, offsets, first = block.data, block.offsets, block.first
    sums = lambda values, at: np.diff(np.concatenate(([0], np.cumsum(values)))[at])
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    hashes = block.word_hashes()
    breaks = np.flatnonzero(data == 10)
    edges = np.unique(np.concatenate((offsets, breaks + 1)))
    edges = edges[edges <= len(data)]
    starts, ends = edges[:-1], edges[1:].copy()
    ends -= (data[ends - 1] == 10) if len(ends) else 0
    wordy = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    lines = block.hasher.hash(starts[wordy], ends[wordy])
    owner = np.searchsorted(offsets, starts[wordy], "right") - 1
    n_lines = np.bincount(owner, minlength=len(block))
    kept = distinct(mix(lines + np.uint64(0x9E3779B97F4A7C15) * owner.astype(np.uint64)))
    if len(kept) == len(lines):
        unique = n_lines
    else:
        unique = np.array([len(np.unique(lines[owner == i])) if n > 1 else n
                           for i, n in enumerate(n_lines.tolist())])
    spans = list(zip(first[:-1].tolist(), first[1:].tolist()))
    return {"n_words": np.diff(first),
            "word_chars": sums(chars[block.ends] - chars[block.starts], first),
            "n_lines": n_lines, "n_dup_lines": n_lines - unique,
            "n_repeat_words": np.array([repeated_words(hashes[a:b]) for a, b in spans]),
            "n_distinct_words": np.array([len(distinct(hashes[a:b])) for a, b in spans]),
            **{name: sums(table[data], offsets) for name, table in _CLASSES.items()}}


def base_failed() -> Column:
    """Fixed rules: too few words, or more than half of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def features(counts: pd.DataFrame) -> np.ndarray:
    """Shares and lengths that don't grow with the text, one row per document."""
    words = counts["n_words"].clip(lower=1)
    chars = counts["word_chars"].clip(lower=1)
    return np.stack([counts["word_chars"] / words, counts["n_symbols"] / words,
                     counts["n_upper"] / chars, counts["n_digits"] / chars,
                     counts["n_marks"] / words, counts["n_repeat_words"] / words,
                     counts["n_dup_lines"] / counts["n_lines"].clip(lower=1),
                     np.log(counts["n_distinct_words"].clip(lower=1)) / np.log(words + 1)],
                    axis=1).astype(np.float64)


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among n rows."""
    n = np.maximum(n, 1)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, 0.0)


class IsolationForest:
    """Random split trees as flat arrays: column, cut, left child and path length per node."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS,
                 seed: int = 42):
        random = np.random.default_rng(seed)
        self.low, self.high = rows.min(axis=0), rows.max(axis=0)
        size = min(tree_rows, len(rows))
        self.unit = float(_mean_path(np.array(size))) or 1.0
        self.depth = int(np.ceil(np.log2(max(size, 2))))
        self.trees = [self._grow(rows[random.choice(len(rows), size, replace=False)], random)
                      for _ in range(trees)]

    def _grow(self, rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        column, cut, child, path = [], [], [], []
        todo = [(rows, self.low, self.high, 0)]
        for part, low, high, depth in todo:          # the list grows as nodes are split
            wide = np.flatnonzero(high > low)
            leaf = depth == self.depth or not len(part) or not len(wide)
            column.append(0 if leaf else int(random.choice(wide)))
            cut.append(0.0 if leaf else random.uniform(low[column[-1]], high[column[-1]]))
            child.append(-1 if leaf else len(todo))
            path.append(depth + float(_mean_path(np.array(len(part)))))
            if not leaf:
                c, at = column[-1], cut[-1]
                left_high, right_low = high.copy(), low.copy()
                left_high[c] = right_low[c] = at
                todo += [(part[part[:, c] < at], low, left_high, depth + 1),
                         (part[part[:, c] >= at], right_low, high, depth + 1)]
        return np.array(column), np.array(cut), np.array(child), np.array(path)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1.  Values outside the sample's range count as cut off at once."""
        total = np.zeros(len(rows))
        outside = ((rows < self.low) | (rows > self.high)).sum(axis=1)
        for column, cut, child, path in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                inner = child[node] >= 0
                right = rows[np.arange(len(rows)), column[node]] >= cut[node]
                node = np.where(inner, child[node] + right, node)
            total += path[node]
        return 2.0 ** (-total / (1 + outside) / len(self.trees) / self.unit)


@dataclass
class Verdict:
    """A forest and the highest anomaly that still passes; without a forest everything does."""

    forest: IsolationForest | None
    limit: float

    def anomaly(self, counts: pd.DataFrame) -> np.ndarray:
        if self.forest is None or not len(counts):
            return np.zeros(len(counts))
        return self.forest.score(features(counts))


def learn_verdict(counts: DataFrame, labels: DataFrame, trees: int = TREES,
                  tree_rows: int = TREE_ROWS) -> Verdict:
    """Grow the forest and calibrate its limit on labelled documents that pass the base rules.

    ``counts`` has ``doc_id`` and the columns of :func:`text_statistics`.  The forest is grown on
    at most ``trees * tree_rows`` good documents, chosen by their ids' hashes.  All labelled
    documents then set the limit, where the shares of good and of bad ones kept differ most; if a
    range of limits does equally well, its middle.  Without good labelled documents only the base
    rules decide.  Null ids and null labels don't count, an id labelled both ways counts as good.
    """
    marked = counts.where(~base_failed()).join(
        labels.where("quality is not null").groupBy("doc_id").agg(
            F.max("quality").alias("quality")), "doc_id")
    sample = (marked.where("quality = 1").orderBy(F.xxhash64("doc_id"), "doc_id", *_COUNTS)
              .limit(trees * tree_rows).toPandas())
    if not len(sample):
        return Verdict(None, 1.0)
    forest = IsolationForest(features(sample), trees, tree_rows)
    steps = (marked.groupBy(F.ceil(_anomaly(counts, Verdict(forest, 1.0)) * _STEPS).cast("int")
                            .alias("step"))
             .agg(F.sum(F.col("quality")).alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
             .toPandas().set_index("step").reindex(range(_STEPS + 1), fill_value=0))
    gain = (steps.cumsum() / steps.sum().clip(lower=1)).eval("good - bad").to_numpy()
    return Verdict(forest, float(np.flatnonzero(gain >= gain.max() - 1e-12).mean()) / _STEPS)


def _anomaly(frame: DataFrame, verdict: Verdict) -> Column:
    shared = frame.sparkSession.sparkContext.broadcast(verdict)

    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        return pd.Series(shared.value.anomaly(pd.concat(columns, axis=1, keys=_COUNTS)))

    return anomaly(*_COUNTS)


def _counted(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return materialize(text_statistics(docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))))


def judge_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  **options) -> DataFrame:
    """Statistics and verdict per document: ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; see
    :func:`learn_verdict` for how they are used and for the options.
    """
    counts = _counted(docs, doc_id, text)
    verdict = learn_verdict(counts, labels, **options)
    return (counts.withColumn("base_failed", base_failed())
            .withColumn("anomaly", _anomaly(counts, verdict))
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= verdict.limit)))


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
              **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    verdict = learn_verdict(_counted(docs, doc_id, text), labels, **options)
    shared = docs.sparkSession.sparkContext.broadcast(verdict)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [pd.DataFrame(_block_statistics(b)) for b in word_blocks(batch.column(text))]
            if parts:
                counts = pd.concat(parts)
                failed = ((counts["n_words"] < MIN_WORDS) | (
                    100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))
                yield batch.filter(pa.array(~failed.to_numpy() & (
                    shared.value.anomaly(counts) <= shared.value.limit)))

    return docs.mapInArrow(run, docs.schema)
