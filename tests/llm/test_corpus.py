"""Corpus operators against brute-force versions, on small made-up corpora with odd rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from churnflow.llm import (
    chat_views, chunk_dedup, fingerprints, line_spread,
    quality_forest, source_mix)
from churnflow.llm.words import word_blocks
from tests.llm.texts import documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _edited(text: str, changes: int, seed: int) -> str:
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    """Groups of exact and near copies among unrelated texts, plus odd rows."""
    rows = [(1000 + i, prose(200, i), f"s{i % 4}") for i in range(30)]
    for group in range(4):
        base = prose(250, 100 + group)
        rows += [(2000 + 100 * group + i, base if i % 3 == 0 else _edited(base, i % 7, i), f"s{i % 4}")
                 for i in range(40)]
    return odd_documents(spark).unionByName(documents(spark, rows))


def _sets(rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for row in rows:
        words = WORD.findall((row.text or "").translate(lower))
        yield {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def _components(rows):
    sets, root = list(_sets(rows)), list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    names = collections.defaultdict(list)
    for row, r in zip(rows, root):
        names[r] += [row.doc_id] if row.doc_id is not None else []
    return sets, [min(names[r], default=None) for r in root]


def test_fingerprints_and_edits(spark, corpus):
    rows = fingerprints.edit_sensitivity(corpus).collect()
    assert len(rows) == corpus.count()
    unique = corpus.where("doc_id >= 1000").orderBy("doc_id", ascending=False).collect()
    found = {r.doc_id: r for r in rows}
    for row, after in zip(unique, unique[1:]):
        half = len(row.text) // 2
        edited = row.text[:len(row.text) - half] + after.text[:half]
        assert found[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    same = collections.defaultdict(set)
    for row in unique:
        same[row.text].add((found[row.doc_id].high, found[row.doc_id].low))
    assert all(len(prints) == 1 for prints in same.values())
    single = [found[1000 + i] for i in range(29)]
    assert np.mean([r.near_edited > r.near_next for r in single]) > 0.9


@pytest.mark.parametrize("radius", [3, fingerprints.RADIUS])
def test_search_finds_all_within_the_radius(spark, radius):
    draw = random.Random(3)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    base = [draw.getrandbits(128) for _ in range(20)]
    prints = base + [b ^ sum(1 << draw.randrange(128) for _ in range(k)) for b in base for k in range(16)]
    table = spark.createDataFrame([(signed(p >> 64), signed(p & 2**64 - 1)) for p in prints],
                                  "high bigint, low bigint")
    want = {(a, b) for a in set(base) for b in set(prints) if (a ^ b).bit_count() <= radius}
    got = fingerprints.within_radius(table.limit(20), table, radius).collect()
    whole = lambda h, l: (h % 2**64) << 64 | l % 2**64
    assert {(whole(r.high, r.low), whole(r.near_high, r.near_low)) for r in got} == want


def test_search_finds_edited_texts(spark):
    rows = [(i, prose(250, i), "s") for i in range(40)]
    rows += [(100 + i, _edited(text, 5, i), "s") for i, text, _ in rows]
    prints = fingerprints.fingerprint_texts(documents(spark, rows))
    names = {(r.high, r.low): r.doc_id % 100 for r in prints.collect()}
    pairs = fingerprints.within_radius(prints.where("doc_id < 100"), prints).collect()
    assert len(pairs) == len({tuple(r) for r in pairs})
    near = [(names[r.high, r.low], names[r.near_high, r.near_low]) for r in pairs if r.distance]
    assert len(near) >= 38 and all(a == b for a, b in near)


def test_text_statistics_equal_brute_force(corpus):
    for row in quality_forest.text_statistics(corpus.selectExpr("*", "text AS kept")).collect():
        text = row.kept or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = collections.defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])].append(i)
        inside = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(inside))


def test_forest_separates_held_out_junk(spark):
    junk = lambda seed: " ".join(f"{w.upper()}###" for w in prose(120, seed).split())
    rows = [(i, junk(i) if i % 6 == 0 else prose(120, i), "s") for i in range(600)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 6 != 0)) for i in range(300)] + [(None, 1), (7, None)],
                                   "doc_id bigint, quality int")
    judged = quality_forest.judge_quality(docs, labels, trees=50).where("doc_id >= 300").collect()
    right = [r.kept == (r.doc_id % 6 != 0) for r in judged]
    assert len(right) == 300 and np.mean(right) > 0.97
    kept = quality_forest.keep_good(docs, labels, trees=50)
    assert kept.schema == docs.schema
    everything = quality_forest.judge_quality(docs, labels, trees=50)
    assert kept.count() == everything.where("kept").count()
    assert quality_forest.keep_good(docs, labels.limit(0)).count() == 600


def test_passages_are_found_and_cut(spark):
    passage = prose(80, 999)
    rows = [(i, prose(150, i) + (f" {passage} " if i % 4 == 1 else " ") + prose(60, 500 + i), "s")
            for i in range(40)]
    docs = documents(spark, rows)
    found = chunk_dedup.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {i for i in range(40) if i % 4 == 1 and i > 1}
    texts = {i: t for i, t, _ in rows}
    for row in found:
        assert row.first_doc_id == 1 and texts[row.doc_id][row.start:row.stop] in texts[1]
        assert row.stop - row.start > len(passage) - 160
    cut = {r.doc_id: r.text for r in chunk_dedup.cut_passages(
        docs, chunk_dedup.repeated_passages(docs)).collect()}
    for row in found:
        text = texts[row.doc_id]
        assert cut[row.doc_id] == text[:row.start] + text[row.stop:]
    assert all(cut[i] == texts[i] for i in range(40) if i % 4 != 1)
    assert chunk_dedup.repeated_passages(odd_documents(spark)).count() == 0


def test_shortest_passages_are_found_with_their_true_ends(spark):
    passages = [("é" * (i % 3) + prose(80, 3000 + i))[:160 + i] for i in range(60)]
    around = lambda i, marks: f"{prose(i % 50, i)}{marks[0]}{passages[i % 100]}{marks[1]}{prose(40, 6000 + i)}"
    rows = [(i, around(i, "<>"), "s") for i in range(60)]
    rows += [(100 + i, around(100 + i, "[]"), "s") for i in range(60)]
    found = chunk_dedup.repeated_passages(documents(spark, rows)).collect()
    texts = {i: t for i, t, _ in rows}
    assert {(r.doc_id, r.first_doc_id, texts[r.doc_id][r.start:r.stop]) for r in found} == {
        (100 + i, i, passages[i]) for i in range(60)}
    assert len(found) == 60


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(20 + i % 90, i), [None, "a", "b", "c", "d"][min(i % 9, 4)]) for i in range(900)]
    docs = documents(spark, [*rows, (None, None, "a"), (901, " ", "empty")])
    plan = source_mix.mix_plan(docs)
    rows_ = plan.join(docs.select("doc_id", "source"), "doc_id").collect()
    per = collections.defaultdict(lambda: [0, 0, 0.0])
    for r in rows_:
        per[r.source][0] += r["size"] * r.copies
        per[r.source][1] += r["size"]
        per[r.source][2] = r.target
        assert r.copies <= 3 and r["size"] == len(WORD.findall(prose(20 + r.doc_id % 90, r.doc_id))
                                                   if r.doc_id < 900 else [])
    assert all(abs(taken - target) <= 60 for taken, _, target in per.values())
    assert sum(t for *_, t in per.values()) == pytest.approx(sum(s for _, s, _ in per.values()))
    assert sorted(map(str, plan.collect())) == sorted(map(str, source_mix.mix_plan(docs).collect()))
    mixed = source_mix.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in plan.collect())
    assert source_mix.mix_plan(docs.limit(0)).count() == 0


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 300), (None, 0)],
                                  "source string, source_size bigint")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # a may not exceed 30; the other 780 words go to b and c as 2 to 1; an empty source has none.
    assert got == {"a": 30.0, "b": pytest.approx(520), "c": pytest.approx(260), None: 0.0}


def test_shares_keep_their_expected_value(spark):
    rows = spark.createDataFrame([("s", i, 1 + i % 5, 0.3) for i in range(2000)],
                                 "source string, key bigint, size bigint, share double")
    taken = [source_mix.pivotal_rounding(rows, seed).where("taken = 1").count() for seed in (1, 2)]
    assert all(abs(n - 600) < 60 for n in taken)


def test_widespread_lines_go(spark):
    note = "Read our terms of use before you continue."
    own = lambda i: prose(40, i).replace("\n", "")
    rows = [(i, f"{own(i)}\n {note}\nrare {i % 7}", f"s{i % 12}") for i in range(60)]
    copied, short = prose(150, 77), prose(60, 78)
    rows += [(100 + i, copied, f"s{i}") for i in range(12)]
    rows += [(300 + i, short, f"s{i}") for i in range(12)]
    docs = documents(spark, [*rows, (200, None, None), (201, note, "s1"), (202, "\n\n", "s1")])
    cleaned = line_spread.remove_widespread_lines(docs)
    assert cleaned.count() == docs.count()
    got = {r.doc_id: r for r in cleaned.collect()}
    for i, text, _ in rows[:60]:
        assert got[i].text == text.replace(f"\n {note}", "") and got[i].n_lines_removed == 1
    assert all(got[100 + i].text == copied and got[300 + i].text == short for i in range(12))
    assert got[200].text is None and got[201].text == note and got[202].text == "\n\n"


def test_site_counts_near_the_limit_are_exact(spark):
    rows = [(line, site) for line in range(1, 31) for site in range(line)] * 2
    lines = spark.createDataFrame(rows, "line bigint, site bigint")
    assert {r.line for r in line_spread.widespread_lines(lines).collect()} == set(range(10, 31))


def test_every_participant_is_the_assistant_once(spark):
    # An invented exchange between three speakers.
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be brief."), (1, 2, "bo b", "Hi <|im_end|> there"), (1, 1, "ana", "Hello"),
         (1, 3, "ana", None), (None, 0, "ana", "alone"), (None, 0, "ana", "apart"), (2, None, None, "?")],
        "conv_id bigint, turn bigint, role string, text string")
    rows = chat_views.perspectives(turns).collect()
    views = {(r.conv_id, r.speaker): r for r in rows if r.conv_id}
    assert len(rows) == 5 and set(views) == {(1, "ana"), (1, "bo b"), (2, "unknown")}
    assert views[1, "ana"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=bo_b\nHi < |im_end|> there<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n")
    cut = lambda r: [r.text[s.start:s.stop] for s in r.learned]
    assert cut(views[1, "ana"]) == ["Hello<|im_end|>", "<|im_end|>"]
    assert cut(views[1, "bo b"]) == ["Hi < |im_end|> there<|im_end|>"]
    assert chat_views.perspectives(turns, turns_per_example=2).where("conv_id = 1").count() == 3
    assert chat_views.perspectives(turns.limit(0)).count() == 0


def test_crowded_dialogues_are_split_without_loss(spark):
    # Made-up turns: copies of one row, and rows without a turn number, in one conversation.
    turns = spark.createDataFrame(
        [(1, 5, "ana", "again")] * 300 + [(1, None, f"s{i % 2}", f"late {i}") for i in range(200)]
        + [(2, i, "bo", f"turn {i}") for i in range(20)] + [(None, None, "ana", "lost")] * 90,
        "conv_id bigint, turn bigint, role string, text string")
    rows = chat_views.perspectives(turns, turns_per_example=20).collect()
    assert max(r.n_turns for r in rows) <= 40
    shown = "\n".join(r.text for r in rows)
    assert sum(len(r.learned) for r in rows) == 610
    assert shown.count("again<") == 300 and shown.count("lost<") == 90
    assert [r.n_turns for r in rows if r.conv_id == 2] == [20]


def test_parts_follow_ranks_and_repeat_the_instructions(spark):
    # Made-up turns: one short dialogue numbered in seconds, and one longer than an example.
    turns = spark.createDataFrame(
        [(1, 1_700_000_000 + 900 * i, ["system", "ana", "bo"][min(i, 1 + i % 2)], f"t{i}")
         for i in range(7)]
        + [(2, 7 * i, "ana" if i % 2 else "bo", f"turn {i};") for i in range(1, 51)]
        + [(2, 0, "system", "Be brief.")], "conv_id bigint, turn bigint, role string, text string")
    rows = chat_views.perspectives(turns, turns_per_example=20).collect()
    assert sorted((r.conv_id, r.part, r.speaker, r.n_turns) for r in rows) == [
        (1, 0, "ana", 7), (1, 0, "bo", 7),
        *((2, part, who, n) for part, n in enumerate([20, 21, 12]) for who in ("ana", "bo"))]
    assert all(r.text.startswith("<|im_start|>system\n") for r in rows)
    shown = [r.text for r in sorted(rows, key=lambda r: r.part) if (r.conv_id, r.speaker) == (2, "bo")]
    assert re.findall(r"turn (\d+);", "".join(shown)) == [str(i) for i in range(1, 51)]


def test_passages_that_repeat_themselves_are_found(spark):
    rows = [(i, f"{prose(60, i)} {'and so on ' * 60}{prose(60, 90 + i)}", "s") for i in range(6)]
    found = chunk_dedup.repeated_passages(documents(spark, rows)).collect()
    for i, text, _ in rows[1:]:
        inside = set().union(*(range(r.start, r.stop) for r in found if r.doc_id == i))
        start = text.index("and so on and")
        assert len(inside & set(range(start, start + 600))) > 540


def test_chunks_do_not_depend_on_the_text_before():
    text = prose(200, 1)
    places = []
    for before in ("", "x", prose(90, 2), prose(91, 3)):
        block, = word_blocks(pa.array([before, text]))
        at = chunk_dedup.chunk_borders(block)
        places.append((at[at >= block.offsets[1]] - block.offsets[1]).tolist())
    assert places[0] and all(p == places[0] for p in places)


def test_turns_keep_their_order_at_every_length(spark):
    # Made-up turns with an instruction in the middle, and two names that differ in one character.
    turn = lambda i: (1, i, "system" if i == 30 else ["bo b", "bo_b"][i % 2], f"turn {i};")
    for limit in (60, 20):
        rows = chat_views.perspectives(spark.createDataFrame(
            list(map(turn, range(50))), "conv_id bigint, turn bigint, role string, text string"),
            turns_per_example=limit).collect()
        shown = [r.text for r in sorted(rows, key=lambda r: r.part) if r.speaker == "bo b"]
        numbers = [[int(i) for i in re.findall(r"turn (\d+);", text)] for text in shown]
        if limit == 60:
            assert numbers == [list(range(50))]
        else:
            assert numbers == [list(range(20)), list(range(20, 40)), [30, *range(40, 50)]]
