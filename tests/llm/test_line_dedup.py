"""Line removal against a plain count of lines."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.rows import ODD_TEXTS, documents, lower_ascii
from vatline.llm import line_dedup

SPACES = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return lower_ascii(line.strip(SPACES))


def plain(rows, least, chars=1):
    counts = Counter()
    for _, text in rows:
        counts.update({key(line) for line in (text or "").split("\n")})
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < chars or counts[key(line)] < least]
        out.append((i or 0, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def result(df):
    return sorted((r.doc_id or 0, r.n_lines, r.n_dropped, r.kept_text) for r in df.collect())


def test_lines_of_many_documents_go_and_others_keep_their_order(spark):
    pick = random.Random(1)
    lines = ["Subscribe now", "  subscribe NOW\t", "", " ", "rare", "É", "é", "All rights reserved\r"]
    rows = [(i, "\n".join(pick.choice(lines) if pick.random() < 0.7 else f"own {i} {k}" for k in range(pick.randrange(1, 9))))
            for i in range(60)] + ODD_TEXTS
    docs = documents(spark, rows)
    for least in (2, 10, 30):
        assert result(line_dedup.drop_common_lines(docs, min_documents=least)) == plain(rows, least)


def test_short_keys_are_kept_and_repeats_within_a_document_count_once(spark):
    rows = [(1, "ab\nab\nab\nlonger"), (2, "ab\nlonger"), (3, "x\nx")]
    got = result(line_dedup.drop_common_lines(documents(spark, rows), min_documents=2, min_key_chars=3))
    assert got == plain(rows, 2, 3) == [(1, 4, 1, "ab\nab\nab"), (2, 2, 1, "ab"), (3, 2, 0, "x\nx")]


def test_documents_of_very_many_lines_take_no_longer_per_line(spark):
    """With a comparison of all lines of a document, this would run for many minutes."""
    rows = [(i, "\n".join(f"line {k} of {i if k % 2 else 'all'}" for k in range(200_000))) for i in range(2)]
    got = result(line_dedup.drop_common_lines(documents(spark, rows), min_documents=2))
    assert [(i, n, dropped) for i, n, dropped, _ in got] == [(i, 200_000, 100_000) for i in range(2)]
