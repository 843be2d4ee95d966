"""Find secrets in texts: known formats by pattern, others by how badly they compress.

Near a word like ``key`` or ``auth``, every long string with letters and digits is a candidate.
It is compressed together with the text around it, with the identifiers that stand near
candidates all over the corpus as dictionary.  Names, paths and words take few additional bytes,
since the dictionary or the text around holds their parts; random strings take about one byte a
character, and are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow.llm.words import text_ranges
from churnflow.plans.stages import materialize

# Kinds of findings, in the order in which spans with equal starts are listed.
KINDS = ["assign", "access", "hex", "novel"]
NOVELTY = 0.8                                 # bytes a character that a secret takes at least
IDENTIFIERS = 4000                            # size of the dictionary
_MIN_STRINGS = 3                              # an identifier stands near so many different strings
_AROUND, _NEAR = 240, 48                      # characters compressed with a candidate; searched for a word
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_SENSITIVE = re.compile(r"passw|passphrase|pwd|secret|token|key|auth|bearer|credential|private|signature",
                        re.IGNORECASE | re.ASCII)
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
_IDENTIFIER = r"[A-Za-z][a-z]{3,}|[A-Z]{4,}"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, stop`` of assigned passwords and tokens, access key ids and long hex strings."""
    found = []
    if _NAMES.search(text):
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    return found + [(2, *m.span()) for m in _HEX.finditer(text)]


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Long strings with letters and digits close behind a sensitive word, outside known secrets."""
    found, known = [], sorted((start, stop) for _, start, stop in known)
    if not _SENSITIVE.search(text):
        return found
    at = 0
    for m in _STRING.finditer(text):
        start, stop = m.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        taken = at < len(known) and known[at][0] < stop
        if not taken and _MIXED.match(m[0]) and _SENSITIVE.search(text, max(start - _NEAR, 0), start):
            found.append({"start": start, "stop": stop, "string": m[0],
                          "before": text[max(start - _AROUND, 0):start], "after": text[stop:stop + _AROUND]})
    return found


_SPANS = "array<struct<kind:int,start:int,stop:int>>"
_FOUND = "array<struct<start:int,stop:int,string:string,before:string,after:string>>"
_SPANS_TYPE = pa.list_(pa.struct([(name, pa.int32()) for name in ("kind", "start", "stop")]))
_FOUND_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("string", pa.string()),
                                  ("before", pa.string()), ("after", pa.string())]))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_ranges(batch.column(1)):
            texts = [t or "" for t in batch.column(1).slice(start, stop - start).to_pylist()]
            known = [known_secrets(t) for t in texts]
            spans = [[dict(zip(("kind", "start", "stop"), k)) for k in row] for row in known]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, stop - start), pa.array(spans, _SPANS_TYPE),
                 pa.array(list(map(candidates, texts, known)), _FOUND_TYPE)],
                names=["doc_id", "known", "found"])


@dataclass
class Novelty:
    """Bytes that a string adds to the compressed text around it, given common identifiers."""

    identifiers: list[str]

    def __getstate__(self):
        return {"identifiers": self.identifiers}

    @cached_property
    def _compress(self):
        words = " ".join(reversed(self.identifiers)).encode()      # the most common stand closest
        known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(
            level=19, write_content_size=False, dict_data=known if len(words) >= 8 else None).compress

    def of(self, string: str, before: str = "", after: str = "") -> float:
        """Added bytes per character: about 1 for a random string, near 0 for a repeated one."""
        around = f"{before}\n{after}\n"
        more = len(self._compress((around + string).encode())) - len(self._compress(around.encode()))
        return more / len(string)


def common_identifiers(scanned: DataFrame, limit: int = IDENTIFIERS) -> list[str]:
    """Words in and around candidates, those with the most different candidates first.

    Copies of one document count once, so a secret doesn't become common by being copied.
    """
    strings = scanned.select(F.explode("found").alias("f")).select(
        F.col("f.string"), F.explode(F.array_distinct(F.regexp_extract_all(
            F.concat_ws("\n", "f.before", "f.string", "f.after"), F.lit(f"({_IDENTIFIER})"))))
        .alias("word")).distinct()
    rows = (strings.where(F.length("word") <= 64).groupBy("word").count()
            .where(F.col("count") >= _MIN_STRINGS).orderBy(F.desc("count"), "word").limit(limit))
    return [row.word for row in rows.collect()]


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 novelty: float = NOVELTY) -> DataFrame:
    """``doc_id, secrets`` for every document, whether or not it has any.

    ``secrets`` lists ``kind, start, stop`` (code points from 0, end exclusive) by start and kind;
    ``kind`` is a place in ``KINDS``.  Known formats are always reported, other strings if they
    take at least ``novelty`` bytes a character.  Null and empty texts have no secrets; repeated
    rows and rows without an id are scanned each for itself.
    """
    scanned = materialize(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text))
                          .mapInArrow(_scan, f"doc_id bigint, known {_SPANS}, found {_FOUND}"))
    shared = docs.sparkSession.sparkContext.broadcast(Novelty(common_identifiers(scanned)))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secrets = batch.column(1).to_pylist()
            for row, found in zip(secrets, batch.column(2).to_pylist()):
                row += [{"kind": KINDS.index("novel"), "start": f["start"], "stop": f["stop"]}
                        for f in found if shared.value.of(f["string"], f["before"], f["after"]) >= novelty]
                row.sort(key=lambda s: (s["start"], s["kind"], s["stop"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(secrets, _SPANS_TYPE)],
                                             names=["doc_id", "secrets"])

    return scanned.mapInArrow(judge, f"doc_id bigint, secrets {_SPANS}")
