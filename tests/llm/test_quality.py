"""Quality classifier: separation of held-out documents, and defined scores for odd rows."""

from __future__ import annotations

import numpy as np

from tests.llm.rows import ODD_TEXTS, documents, prose
from vatline.llm import quality
from vatline.llm.tables import read


def test_held_out_documents_are_told_apart(spark, sf_medium):
    labels = read(spark, sf_medium, "labels")
    rows = quality.quality_report(read(spark, sf_medium, "documents"), labels).join(labels, "doc_id").where("held_out").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert len(good) > 20 and len(bad) > 5
    assert (good[:, None] > bad).mean() > 0.95
    assert (good >= quality.THRESHOLD).mean() > 0.95


def test_features_are_the_words_and_pairs_of_each_text():
    texts = [b"one two two", b"", b"two!", b"one two two"]
    slots, at = quality.features(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    parts = [slots[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
    assert [len(p) for p in parts] == [5, 0, 3, 5]
    assert parts[0] == parts[3] and parts[0][1] == parts[0][2] == parts[2][0]


def test_learns_from_few_labels_and_scores_every_row(spark):
    good = {i: prose(i, 80) for i in range(30)}
    bad = {i + 100: "buy now " * 40 for i in range(30)}
    labels = spark.createDataFrame(
        [(i, 1) for i in good] + [(i, 0) for i in bad] + [(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    model = quality.train(documents(spark, good | bad | {200: None}), labels)
    scored = quality.add_scores(documents(spark, [*ODD_TEXTS, (300, prose(77, 80)), (301, "buy now " * 9)]), model).collect()
    assert len(scored) == len(ODD_TEXTS) + 2 and all(0 <= r.score <= 1 for r in scored)
    scores = {r.doc_id: r.score for r in scored}
    assert scores[300] > 0.5 > scores[301] and scores[1] == scores[2]


def test_without_labels_every_score_is_a_half(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, {1: "text", 2: None})
    assert [r.score for r in quality.add_scores(docs, quality.train(docs, none)).collect()] == [0.5, 0.5]
