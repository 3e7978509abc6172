"""Language identification: the phrase count against a plain parse, and accuracy on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from vatline.llm import language
from vatline.llm.tables import read


def phrases(text: str, sample: str) -> int:
    """Pieces of a text when each is the longest that the sample contains; unknown symbols stand alone."""
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start:end + 1] in sample:
            end += 1
        count += 1
        start = end
    return count


def test_phrases_are_longest_matches():
    pick = random.Random(4)
    samples = tuple((name, "".join(pick.choice(letters) for _ in range(400))) for name, letters in (("x", "abc"), ("y", "abd")))
    identifier = language.Identifier(samples)
    texts = ["".join(pick.choice("abcd") for _ in range(n)) for n in (1, 2, 30, 200)]
    data = [t.encode() for t in texts]
    counts, _ = identifier.phrases(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    expected = [[phrases(t, sample) for t in texts] for _, sample in samples]
    assert counts.tolist() == expected


def test_held_out_documents_get_their_language(spark, sf_medium):
    docs = read(spark, sf_medium, "documents")
    got = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")).alias("share"), F.count("*").alias("n")).first()
    assert right.n > 200 and right.share > 0.97


@pytest.mark.parametrize("known", [True, False])
def test_odd_texts(spark, known):
    samples = (("en", "one of some english words"), ("zz", "zzz zz zzzz")) if known else ()
    got = language.identify_language(documents(spark, ODD_TEXTS), samples).collect()
    assert len(got) == len(ODD_TEXTS)
    by_id = {r.doc_id: r for r in got}
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (1, 2, 3, 7))
    assert all(0 <= r.score <= 1 for r in got)
    assert by_id[4].lang_pred == ("en" if known else "und")
