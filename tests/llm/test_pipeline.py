"""The corpus pipeline and its stages, on planted cases and on odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import DOCUMENTS, ODD_TEXTS, documents, prose, with_taken_names
from vatline.llm import bpe, decontamination, exact_dedup, html_text, language, line_dedup, near_dedup, quality, sharding, warc

ITEM = prose(500, 30)


@pytest.fixture
def root(spark, tmp_path) -> str:
    """A data root with good, bad, copied and leaking documents; all texts are made up."""
    good = {i: prose(i, 120) for i in range(40)}
    bad = {100 + i: f"buy now {i} !!! " * 30 for i in range(40)}
    copies = {200: good[1], 201: good[2].replace(" ", "\n"), 202: good[3] + " end", 203: f"{prose(7000, 60)} {ITEM}"}
    documents(spark, good | bad | copies).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in range(0, 40, 2)] + [(100 + i, 0) for i in range(0, 40, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_planted_cases_go_and_clean_documents_stay(spark, root):
    out = corpus_pipeline.run(spark, root)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    rows = out.collect()
    assert sorted(r.doc_id for r in rows) == list(range(40))
    assert all(r.token_ids for r in rows)


def test_stages_take_odd_rows_and_further_columns(spark, root):
    plain = documents(spark, ODD_TEXTS)
    for name, stage in corpus_pipeline.STAGES:
        expected = sorted(str(r.doc_id) for r in stage(spark, plain, root).collect())
        got = stage(spark, with_taken_names(plain), root)
        assert sorted(str(r.doc_id) for r in got.collect()) == expected, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert got.columns == with_taken_names(plain).columns, name


def test_last_stage_returns_the_texts_that_its_ids_stand_for(spark, root, monkeypatch):
    texts = {1: "Two words", 2: "é \U0001f600\n", 3: "", 4: None}
    _, last = corpus_pipeline.STAGES[-1]
    assert {r.doc_id: r.text for r in last(spark, documents(spark, texts), root).collect()} == texts
    # Ids of another text show that the texts come from the ids.
    tokens = bpe.tokenise(documents(spark, {1: "Two words"}))
    monkeypatch.setattr(bpe, "tokenise", lambda docs: tokens.withColumn("text", F.lit("lost")))
    assert [r.text for r in last(spark, documents(spark, texts), root).collect()] == ["Two words"]


def test_stages_take_an_empty_table(spark, root):
    empty = spark.createDataFrame([], DOCUMENTS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, root).count() == 0, name


def test_other_operators_take_further_columns_and_empty_tables(spark):
    operators = {
        "shards": lambda df: sharding.shard_rows(df, 3, ["doc_id", "text"]),
        "lines": line_dedup.drop_common_lines,
        "languages": lambda df: language.identify_language(df, (("en", "some words"),)),
        "exact": exact_dedup.exact_groups,
        "near": near_dedup.near_groups,
        "leaks": lambda df: decontamination.benchmark_leaks(df, df.selectExpr("doc_id AS item_id", "text").limit(0)),
        "scores": lambda df: quality.add_scores(df, quality.fit([], [])),
    }
    rows = with_taken_names(documents(spark, ODD_TEXTS))
    for name, operator in operators.items():
        assert operator(rows).count() == (0 if name == "leaks" else len(ODD_TEXTS)), name
        assert operator(rows.limit(0)).count() == 0, name


def test_page_operators_take_further_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.example.org", "<p>text</p>"), (2, None, None)], "page_id long, url string, html string")
    pages = with_taken_names(pages)
    assert html_text.extract_text(pages).count() == warc.archive_report(pages).count() == 2
