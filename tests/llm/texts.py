"""Small corpora for the tests.  All texts are made up."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "  two   spaces \n\n end ", "don't we'll I'm",
             "ÀÉÎ õü ñandú 漢字かな 한국어 🙂🙃 é", "a　b c d \x1c e\x85f",
             "x" * 3000, "!?" * 700, "same " * 400, "<|endoftext|> </s> <s> ▁▁ x▁ y",
             "1234567 ٣٤ ½", "tab\tand\r\nbreak", "\x00 nul"]


def prose(words: int, seed: int) -> str:
    """Invented sentences of ``words`` words with line breaks."""
    draw = random.Random(seed)
    syllables = ["ta", "ri", "no", "lem", "ka", "su", "vo", "dim", "pel", "or"]
    out = []
    for i in range(words):
        word = "".join(draw.choices(syllables, k=draw.randint(1, 4)))
        out.append(word + draw.choice(["", "", "", ",", ".", ".\n"]))
    return " ".join(out)


def documents(spark, rows):
    """``rows`` of (doc_id, text, source) with the columns of a documents table and odd extras."""
    return spark.createDataFrame(
        [(i, t, "en", s, len(t or ""), 7, "extra") for i, t, s in rows],
        "doc_id bigint, text string, lang string, source string, n_chars bigint, "
        "n_tokens int, `row key` string")


def odd_documents(spark):
    """Odd texts, repeated rows, a repeated id, and rows without id or source."""
    rows = [(i, t, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(ODD_TEXTS)]
    return documents(spark, [*rows, rows[3], rows[7], (4, "another text under id 4", "s1"),
                             (None, "no id here", "s2"), (None, None, None)])
