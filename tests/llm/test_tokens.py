"""Token encoders against the public libraries, and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

from churnflow.llm import byte_bpe, token_counts, token_store
from tests.llm.texts import odd_documents, prose


@pytest.fixture(scope="module")
def docs(spark):
    more = spark.createDataFrame([(100 + i, prose(300, i)) for i in range(20)],
                                 "doc_id bigint, text string")
    return odd_documents(spark).unionByName(more, allowMissingColumns=True)


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.load_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_byte_bpe_equals_the_library_and_decodes(docs, bpe):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks,
                                special_tokens={})
    encoded = byte_bpe.encode_texts(docs.selectExpr("*", "text AS kept"), bpe)
    assert encoded.columns == [c for c in docs.columns if c != "text"] + ["kept", "ids"]
    rows = byte_bpe.decode_ids(encoded, bpe).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.kept or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded.decode() == text


def test_white_space_before_words_and_at_text_ends_equals_the_library(bpe):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks,
                                special_tokens={})
    texts = ["a\n\nb", "a \n\nb", "ends\n\n", "b", "ends  ", "b", "\n\nc", "a\r\n\r\nb\t\t\tc",
             "a\n\n\n  b", "", "\n\n", "d"]
    parts = [t.encode() for t in texts]
    codes, first = bpe.encode(np.frombuffer(b"".join(parts), np.uint8),
                              np.cumsum([0, *map(len, parts)]))
    assert [codes[a:b].tolist() for a, b in zip(first, first[1:])] == [
        library.encode_ordinary(t) for t in texts]


def test_perfect_hash_is_minimal_and_rejects_foreign_keys(bpe):
    assert sorted(bpe.whole.values.tolist()) == sorted(set(bpe.whole.values.tolist()))
    assert (bpe.whole.lookup(bpe.whole.keys) == bpe.whole.values).all()
    assert (bpe.whole.lookup(bpe.whole.keys ^ np.uint64(1)) == -1).all()


def test_unknown_ids_are_an_error(bpe):
    with pytest.raises(ValueError):
        bpe.decode(np.array([50_300], np.uint32))


def test_counts_at_every_prefix_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as model:
        counted = token_counts.token_prefix_counts(docs.selectExpr("*", "text AS kept"),
                                                   model.read(), 50, keep_table=True)
    for row in counted.collect():
        text = row.kept or ""
        assert row.n_tokens == len(library.encode(text))
        ends = range(1, len(text) + 1) if len(text) < 400 else range(1, len(text) + 1, 97)
        assert [row.prefix_tokens[i - 1] for i in ends] == [
            len(library.encode(text[:i])) for i in ends]
        fits = [i + 1 for i, n in enumerate(row.prefix_tokens) if n <= 50]
        assert row.n_chars_in_limit == max(fits, default=0)


def test_token_store_round_trip_and_random_access(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as model:
        token_store.write_token_store(docs, f"{scratch}/ids", model.read(), 1, shard_tokens=500)
    rows = token_store.read_token_store(spark, f"{scratch}/ids").orderBy("start").collect()
    want = {}
    for doc in docs.collect():
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 1]
        want.setdefault(doc.doc_id, []).append(ids)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()),
                                              key=lambda i: (i is not None, i))
    stream, start = [], 0
    for row in rows:
        ids = next(x for x in want[row.doc_id]
                   if zlib.crc32(np.array(x, "<u4").tobytes()) == row.ids_crc32)
        want[row.doc_id].remove(ids)
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)
        stream += ids
    wanted = [0, 1, 499, 500, 501, len(stream) - 1, len(stream), -1, None]
    found = token_store.read_tokens(spark, f"{scratch}/ids", spark.createDataFrame(
        [(p,) for p in wanted], "position bigint")).collect()
    assert {r.position: r.token_id for r in found} == {p: stream[p] for p in wanted[:6]}


def test_codes_of_every_length():
    ids = np.random.default_rng(1).choice([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], 2000)
    codes = token_store.AddressableCodes.pack(ids)
    assert (codes.unpack() == ids).all()
    assert [codes[i] for i in range(0, 2000, 7)] == ids[::7].tolist()
    assert len(token_store.AddressableCodes.pack(ids[:0]).unpack()) == 0


def test_empty_tables(spark, docs, bpe, scratch):
    none = docs.limit(0)
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(none, bpe), bpe).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        assert token_counts.token_prefix_counts(none, model.read(), 5).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as model:
        token_store.write_token_store(none, f"{scratch}/none", model.read(), 1)
    assert token_store.read_token_store(spark, f"{scratch}/none").count() == 0
