"""One job per corpus operator: each reads its tables from a folder and returns its result.

Vocabulary files come from the folder ``tokenizers``, by default that in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm import (
    byte_bpe,
    chat_views,
    chunk_dedup,
    fingerprints,
    importance,
    lexical_search,
    line_spread,
    near_sets,
    quality_forest,
    secret_scan,
    source_mix,
    token_counts,
    token_store,
)
from churnflow.session import scratch_path

QUERY_ONE_IN = 100                             # documents whose near fingerprints are searched
TOKEN_LIMIT = 4096
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, how they move under a large edit, and who is near.

    ``n_near`` counts the other documents within the search radius, exact copies included, for
    every document whose id is divisible by 100; it is null for the others.
    """
    rows = fingerprints.edit_sensitivity(_table(spark, folder, "documents"))
    searched = rows.where(F.col("doc_id") % QUERY_ONE_IN == 0)
    near = (fingerprints.within_radius(searched, rows).groupBy("high", "low")
            .agg((F.sum("n_rows") - 1).alias("found")))
    return (rows.join(near, ["high", "low"], "left").select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.fingerprint_hex(F.col("high"), F.col("low")).alias("fingerprint"),
        fingerprints.fingerprint_hex(F.col("edited_high"), F.col("edited_low"))
        .alias("edited_fingerprint"), "near_edited", "near_next",
        F.when(F.col("doc_id") % QUERY_ONE_IN == 0, F.col("found")).alias("n_near")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules?  The limit comes from the labelled ones."""
    return quality_forest.judge_quality(
        _table(spark, folder, "documents"), _table(spark, folder, "labels")).select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "anomaly")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document already holds."""
    return chunk_dedup.repeated_passages(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str,
                          tokenizers: str | None = None) -> DataFrame:
    """How long is every document in tokens, and how much of it fits the limit?"""
    with open(_vocabulary("piece_bpe_32k.model", tokenizers), "rb") as model:
        counts = token_counts.token_prefix_counts(
            _table(spark, folder, "documents").select(
                "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
                .alias("n_bytes"), "text"), model.read(), TOKEN_LIMIT)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def stored_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Write all documents' token ids to ``out`` and report them as read back."""
    out = out or scratch_path(spark, "token-ids")
    with open(_vocabulary("word_bpe_49k.json", tokenizers), encoding="utf-8") as model:
        token_store.write_token_store(_table(spark, folder, "documents"), out, model.read(), END_ID)
    return token_store.read_token_store(spark, out)


def source_mix_plan(spark: SparkSession, folder: str) -> DataFrame:
    """How often does a mix of all sources by weight take each document?"""
    return source_mix.mix_plan(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return line_spread.remove_widespread_lines(_table(spark, folder, "documents")).select(
        "doc_id", "source", "n_lines_removed", "text")


def document_token_ids(spark: SparkSession, folder: str,
                       tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE of all documents and back, as checksums of the ids and of the decoded bytes."""
    bpe = byte_bpe.load_bpe(_vocabulary("byte_bpe_50k.tiktoken", tokenizers))
    ids = byte_bpe.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), bpe)
    return byte_bpe.decode_ids(ids, bpe).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every dialogue as a training example from each participant's view."""
    return chat_views.perspectives(_table(spark, folder, "conversations"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other?  Five-word shingles, Jaccard 0.8."""
    return near_sets.near_duplicate_groups(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of all longer documents that is most like the benchmark texts."""
    return importance.importance_resample(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where do documents hold secrets?  Spans are listed as ``kind:start:end``."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(F.lit(secret_scan.KINDS), s["kind"] + 1), s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("bigint")

    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.KINDS.index("novel"))
    return secret_scan.scan_secrets(_table(spark, folder, "documents")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        count("novel").alias("n_novel"))
