"""Lexical search, importance resampling and secret scans against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from churnflow.llm import importance, lexical_search, secret_scan
from churnflow.llm.words import NO_TERM, word_blocks
from tests.llm.texts import documents, odd_documents, prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts of very different lengths, exact copies, and odd rows."""
    rows = [(1000 + i, prose(5 + i * i % 400, i // 3), f"s{i % 4}") for i in range(240)]
    return odd_documents(spark).unionByName(documents(spark, rows)).repartition(7)


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranking(docs, items, top):
    counted = [(r.doc_id, collections.Counter(_terms(r.text))) for r in docs]
    n_docs = sum(1 for _, c in counted if c)
    words = sum(sum(c.values()) for _, c in counted)
    holders = collections.Counter(w for _, c in counted for w in c)
    for item, terms in items.items():
        scores = []
        for doc_id, counts in counted:
            length = 50 + 50 * sum(counts.values()) * n_docs // words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 20 * length)) for t in terms if counts[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1))


@pytest.mark.parametrize("item_terms", [lexical_search.ITEM_TERMS, 40])
def test_search_equals_brute_force(spark, corpus, item_terms):
    texts = [(1, prose(40, 5)), (2, "one"), (3, None), (4, "nowhere-to-be-found"), (5, prose(300, 9) + " same"),
             (5, "same x"), (None, "漢字かな tab"), (7, "")]
    items = spark.createDataFrame(texts, "item_id bigint, text string")
    wanted = collections.defaultdict(set)
    for item, text in texts:
        wanted[item].update(_terms(text))
    got = lexical_search.search(corpus, items, top=10, item_terms=item_terms).collect()
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted(map(tuple, got), key=key) == sorted(_ranking(corpus.collect(), wanted, 10), key=key)
    assert lexical_search.search(corpus, items.limit(0)).count() == 0
    assert lexical_search.search(corpus.limit(0), items).count() == 0


def test_long_texts_are_cut_between_words():
    text = " ".join(prose(50, i) for i in range(40)) + "x" * 3000 + " end"
    whole, = word_blocks(pa.array([text]), gaps=NO_TERM)
    pieces = list(word_blocks(pa.array(["a b", text, "c"]), block_bytes=500, gaps=NO_TERM, pieces=True))
    assert len(pieces) > 10
    assert np.array_equal(np.concatenate([b.word_hashes() for b in pieces if b.row == 1]), whole.word_hashes())


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000
                        for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("keys_at_once", [importance.KEYS_AT_ONCE, 5])
def test_resampling_equals_brute_force(spark, corpus, keys_at_once):
    target = spark.createDataFrame([(prose(90, i),) for i in range(0, 60, 7)] + [(None,)], "text string")
    rows = [(r.doc_id, *_features(r.text)) for r in corpus.collect()]
    ours, theirs = collections.Counter(), collections.Counter()
    for *_, found in rows:
        ours.update(found)
    for row in target.collect():
        theirs.update(_features(row.text)[1])
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (ours.total() + 10000)
                                       / ((ours[b] + 1) * (theirs.total() + 10000)))) for b in range(10000)]
    want = []
    for doc_id, n_words, found in rows:
        name = "" if doc_id is None else doc_id
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        want.append((doc_id, len(found), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= 20))
    want.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = [r[:4] for r in want if r[4]][:30 * sum(r[4] for r in want) // 100]
    got = importance.importance_resample(corpus, target, percent=30, keys_at_once=keys_at_once).collect()
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted((tuple(r)[:4] for r in got), key=key) == sorted((r[:4] for r in want), key=key)
    ranked = sorted((r for r in got if r.rank), key=lambda r: r.rank)
    assert [tuple(r)[:4] for r in ranked] == drawn and [r.rank for r in ranked] == list(range(1, len(drawn) + 1))
    assert importance.importance_resample(corpus.limit(0), target).count() == 0


def test_key_at_any_position(spark):
    draw = random.Random(1)
    keys = [(draw.randrange(5), draw.randrange(4)) for _ in range(60)] + [(2, 2)] * 60
    table = spark.createDataFrame(keys, "high bigint, low bigint").repartition(6)
    for position in (1, 40, 60, 119, 120):
        assert importance.key_at(table, position, keys_at_once=1) == sorted(keys)[position - 1]


def test_features_run_on_across_pieces(monkeypatch):
    text = prose(500, 3).encode()
    whole, = importance.feature_buckets(text)
    monkeypatch.setattr(importance, "_PIECE", 97)
    parts = list(importance.feature_buckets(text))
    assert len(parts) > 10 and sum(n for n, _ in parts) == whole[0]
    assert sorted(np.concatenate([b for _, b in parts])) == sorted(whole[1])


def _secret(seed: int, letters: str, size: int) -> str:
    """An invented credential."""
    return "".join(random.Random(seed).choices(letters, k=size))


def test_known_secrets_equal_brute_force(spark):
    # All credentials are made up; some are too short or broken off.
    texts = [None, "", "token=abc", "Token: 'abcdefg'", "é🙂 API_KEY = \"x_y.z/1+2=\" and secret=token=123456",
             "AKIA" + "Q" * 16, "AKIA" + "7" * 15, "xAKIAAKIA" + "B2" * 9, "a" * 23 + " " + "0f" * 12 + "g",
             "token=token:abcdefg", "toKenK password \t= abcdefgh", "passwd:" + "0123456789abcdef" * 2]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)] + [(3, texts[3], "s"), (None, texts[3], "s")])
    insensitive = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
                           for word in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(rf"""({insensitive})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = []
    for row in docs.collect():
        text = row.text or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        for kind, pattern, least in ((1, "AKIA[A-Z0-9]+", 20), (2, "[0-9a-f]+", 24)):
            found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
        want.append((row.doc_id, sorted(found)))
    got = [(r.doc_id, [(s.start, s.kind, s.stop) for s in r.secrets if s.kind < 3])
           for r in secret_scan.scan_secrets(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and any(found for _, found in want)
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_incompressible_strings_are_secrets_and_names_are_not(spark):
    # Invented configuration texts: the odd ones hold a random credential, the others a name.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    areas = ["billing", "customer", "inventory", "shipping", "payment", "account"]
    name = lambda i: f"{areas[i % 6]}-{areas[i // 6 % 6]}-service-client-v{i % 4}"
    rows = [(i, f"{prose(30, i)} the auth header for {areas[i % 6]} service client uses "
                f"{_secret(i, letters, 32) if i % 2 else name(i)} {prose(30, 900 + i)}", "s") for i in range(200)]
    rows += [(1000 + i, rows[1][1], "s") for i in range(50)]           # copies keep their secret
    rows.append((2000, f"order {_secret(1, letters, 32)} was sent", "s"))      # nothing sensitive near
    texts = {i: t for i, t, _ in rows}
    found = {r.doc_id: [texts[r.doc_id][s.start:s.stop] for s in r.secrets]
             for r in secret_scan.scan_secrets(documents(spark, rows)).collect()}
    held = [i for i in range(200) if i % 2 and found[i] == [_secret(i, letters, 32)]]
    assert len(held) >= 95 and sum(bool(found[i]) for i in range(0, 200, 2)) <= 2
    assert all(found[1000 + i] == found[1] for i in range(50)) and not found[2000]
