"""Toxicity grammar and its separation of held-out documents."""

from __future__ import annotations

import pytest

from tests.llm import rows as made_up
from tests.llm.rows import ODD_TEXTS, documents, with_taken_names
from vatline.llm import toxicity
from vatline.llm.tables import read

# The insult is made up for the test.
STEMS = {"grobn": toxicity.STRONG, "snurk": toxicity.WEAK}


def prose(seed: int, words: int) -> str:
    """Invented words without digits."""
    return made_up.prose(seed, words).translate(str.maketrans("0123456789", "abcdefghij"))


@pytest.mark.parametrize(("text", "found"), [
    ("You grobnik!", toxicity.STRONG_ATTACK),
    ("What a grobnik.", toxicity.STRONG),
    ("such snurkish people, you see", toxicity.WEAK_ATTACK),
    ("He said they are grobniks", toxicity.QUOTED),
    ("She is not a grobnik", toxicity.DENIED),
    ("It is not so. A grobnik", toxicity.STRONG),
    ("I will kill you", toxicity.THREAT),
    ("to kill time\nyou know", ""),
    ("plain words", ""),
])
def test_clauses_are_rewritten_by_context(text, found):
    tape = toxicity.parse(text, toxicity.Symbols(STEMS))
    assert "".join(symbol for symbol in tape if symbol in toxicity.KINDS) == found


def test_held_out_documents_are_told_apart(spark, sf_medium):
    labels = read(spark, sf_medium, "labels")
    rows = toxicity.toxicity_report(read(spark, sf_medium, "documents"), labels).join(labels, "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert len(toxic) > 5 and sum(toxic) >= 0.7 * len(toxic)
    assert len(clean) > 50 and sum(clean) <= 0.01 * len(clean)


def test_learns_stems_once_per_text_and_scores_every_row(spark):
    toxic = {i: f"{prose(i, 60)} grobnik{i % 7} {prose(i + 500, 40)} grobnak" for i in range(40)}
    clean = {i + 100: prose(i + 100, 100) for i in range(60)}
    copies = {i + 200: prose(999, 50) + " onlyhere" for i in range(30)}
    labels = spark.createDataFrame([(i, 1) for i in [*toxic, *copies]] + [(i, 0) for i in clean] + [(None, 1), (7, None), (9999, 0)],
                                   "doc_id long, toxic int")
    model = toxicity.train(documents(spark, toxic | clean | copies), labels)
    assert "grob" in model.stems and "only" not in model.stems
    rows = with_taken_names(documents(spark, [*ODD_TEXTS, (300, prose(77, 80)), (301, "you are a grobnak grobnik9")]))
    scored = toxicity.add_scores(rows, model).collect()
    assert len(scored) == len(ODD_TEXTS) + 2 and all(0 <= r.score <= 1 for r in scored)
    scores = {r.doc_id: r.score for r in scored}
    assert scores[301] > 0.7 > 0.3 > scores[300] and scores[1] == scores[2]


def test_without_labels_only_known_insults_count(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(spark, {1: "text", 2: None, 3: "you idiot"})
    scores = {r.doc_id: r.score for r in toxicity.add_scores(docs, toxicity.train(docs, none)).collect()}
    assert scores[1] < 0.5 and scores[2] < 0.5 < scores[3]
