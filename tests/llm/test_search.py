"""Ranked search against a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.rows import ODD_TEXTS, documents, lower_ascii, prose, with_taken_names
from vatline.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(lower_ascii(text or ""))


def plain(docs, items, most):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for t, d in df.items()}
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in wanted.items():
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in words if t in c)
            scored.append((-score, -1 if i is None else i))
        best = sorted(s for s in scored if s[0] < 0)[:most]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


def result(df):
    return sorted((r.item_id, r["rank"], -1 if r.doc_id is None else r.doc_id, r.score) for r in df.collect())


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(search, "BUCKET_DOCUMENTS", 40)


@pytest.mark.parametrize("most", [1, 7, 500])
def test_finds_the_best_documents_with_their_exact_scores(spark, small_buckets, most):
    pick = random.Random(4)
    # A few words are in most documents, others in one or two.
    texts = [(i, prose(i, pick.randrange(1, 60), 50) + " " + prose(i, 20, 5000)) for i in range(300)]
    texts += [(400 + i, texts[5][1]) for i in range(30)] + ODD_TEXTS
    items = [(k, texts[k * 7][1][:200].upper()) for k in range(20)] + [(30, None), (31, ""), (32, "w1 w2 W2"), (32, "w3!"), (33, "unseenword")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = search.ranked_search(with_taken_names(documents(spark, texts)), benchmark, most=most)
    assert result(found) == plain(texts, items, most)


def test_equal_scores_rank_by_id_and_empty_tables_find_nothing(spark):
    items = spark.createDataFrame([(1, "same words")], "item_id long, text string")
    copies = documents(spark, {i: "same words" for i in (5, 3, 9)} | {20: "others here", 21: "and there", 22: "and more"})
    assert [(r["rank"], r.doc_id) for r in sorted(search.ranked_search(copies, items).collect())] == [(1, 3), (2, 5), (3, 9)]
    assert search.ranked_search(documents(spark, []), items).count() == 0
    assert search.ranked_search(copies, items.limit(0)).count() == 0
