"""Every corpus job and the whole pipeline over odd and over empty tables.  All texts are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnflow.llm import jobs
from tests.llm.texts import documents, odd_documents, prose

NOTICE = prose(60, 7)                          # one clean text that twelve sources carry
PER_DOCUMENT = ["document_fingerprints", "document_quality", "document_token_counts", "stored_token_ids",
                "source_mix_plan", "documents_without_boilerplate", "document_token_ids",
                "near_duplicate_groups", "benchmark_like_documents", "document_secrets"]
OTHERS = ["repeated_passages", "dialogue_perspectives", "benchmark_search"]


def _folder(spark, path, docs, labels, items, turns) -> str:
    tables = {"documents": docs,
              "labels": spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"),
              "benchmark": spark.createDataFrame(items, "item_id bigint, text string"),
              "conversations": spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")}
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Odd rows, unrelated texts, and copies; further columns bear names of helper columns."""
    rows = [(100 + i, prose(80 + i, i), f"s{i % 4}") for i in range(30)]
    rows += [(200 + i, NOTICE, f"site{i}") for i in range(12)]
    docs = (odd_documents(spark).where("doc_id IS NOT NULL").unionByName(documents(spark, rows))
            .select("*", *(F.lit(1).alias(c) for c in ("row_key", "stays", "_gone", "_mix_key", "digest"))))
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello"), (1, 2, "bob", None), (1, 2, "bob", None),
             (None, None, None, None)]
    return _folder(spark, tmp_path_factory.mktemp("corpus"), docs,
                   [(100 + i, i % 2, 0) for i in range(10)] + [(5, None, None)],
                   [(1, prose(20, 3)), (2, None), (3, "")], turns)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return _folder(spark, tmp_path_factory.mktemp("empty"), odd_documents(spark).limit(0), [], [], [])


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, corpus, empty, name):
    job = getattr(jobs, name)
    ids = sorted(r.doc_id for r in spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id").collect())
    assert sorted(r.doc_id for r in job(spark, corpus).collect()) == ids
    assert job(spark, empty).count() == 0


@pytest.mark.parametrize("name", OTHERS)
def test_other_jobs(spark, corpus, empty, name):
    assert getattr(jobs, name)(spark, corpus).count() > 0
    assert getattr(jobs, name)(spark, empty).count() == 0


def test_near_fingerprints_are_counted(spark, corpus):
    found = {r.doc_id: r.n_near for r in jobs.document_fingerprints(spark, corpus).collect()}
    assert found[100] == 0 and found[200] == 11 and found[101] is None


def test_one_copy_passes_the_pipeline(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns = docs.columns
    kept = corpus_pipeline.quality_rules(spark, docs, corpus)
    cleaned = corpus_pipeline.line_dedup(spark, docs, corpus)
    assert cleaned.where(F.col("text") == NOTICE).count() == 12
    single = corpus_pipeline.near_duplicates(spark, cleaned, corpus)
    assert [r.doc_id for r in single.where(F.col("text") == NOTICE).collect()] == [200]
    assert kept.columns == cleaned.columns == single.columns == columns


def test_pipeline_output_decodes_to_its_texts(spark, corpus, empty):
    from churnflow.llm import byte_bpe

    rows = corpus_pipeline.run(spark, corpus)
    bpe = byte_bpe.load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = dict(spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text").collect())
    decoded = byte_bpe.decode_ids(rows, bpe).collect()
    assert decoded and all(bytes(r.decoded).decode() == texts[r.doc_id] for r in decoded)
    assert corpus_pipeline.run(spark, empty).count() == 0
