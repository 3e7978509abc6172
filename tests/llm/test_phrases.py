"""Phrase mining against counts of every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, lower_ascii, with_taken_names
from vatline.llm import phrases


def plain(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in found.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "most", "at_once"), [(4, 2000, 1 << 20), (9, 15, 50)])
def test_phrases_have_their_exact_counts_and_scores(spark, monkeypatch, least, most, at_once):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    pick = random.Random(2)
    fixed = ["New York city", "on the other hand", "a a a a a", "É été\tlà"]
    rows = []
    for _ in range(250):
        words = [pick.choice(fixed) if pick.random() < 0.3 else pick.choice("abcdefgh") for _ in range(pick.randrange(12))]
        rows.append(("".join(w + pick.choice([" ", " ", "  ", ", ", "\n", ". "]) for w in words), pick.choice(["en", "fr", None])))
    rows += [(text, "en") for _, text in ODD_TEXTS] + rows[:5]
    df = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = phrases.collocations(df.withColumn("n", F.lit("extra")).withColumn("word", F.lit(1)), least=least, most=most)
    assert sorted(map(tuple, found.collect())) == plain(rows, least, most)


def test_few_or_no_words_give_no_phrases(spark):
    for rows in ([], [(1, None), (2, ""), (3, " ,.\n"), (4, "one two")]):
        assert phrases.collocations(with_taken_names(documents(spark, rows)).withColumn("lang", F.lit("en"))).count() == 0


def test_only_words_of_the_strongest_phrases_are_spelled(spark, monkeypatch):
    frames = {}

    def keep(df, name):
        return frames.setdefault(name, df.cache())

    monkeypatch.setattr(phrases, "stored", keep)
    rows = [(f"a{k} b{k}. " * 5 + f"a{k}. " * k, "en") for k in range(40)]
    found = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), least=4, most=3).collect()
    assert sorted(map(tuple, found)) == plain(rows, 4, 3)
    assert sorted(r.spelling for r in frames["spellings"].collect()) == ["a0", "a1", "a2", "b0", "b1", "b2"]
