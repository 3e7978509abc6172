"""Corpus jobs over a data root: each takes (spark, root) and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatline.llm import (
    bpe,
    decontamination,
    exact_dedup,
    html_text,
    language,
    line_dedup,
    near_dedup,
    phrases,
    quality,
    search,
    sharding,
    toxicity,
    warc,
)
from vatline.llm.tables import read


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 16 shuffled shards of equal row counts."""
    return sharding.document_shards(read(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and other template parts."""
    return html_text.extract_text(read(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from those with a known one."""
    return language.language_report(read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_dedup.near_duplicate_report(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of the benchmark, which would spoil an evaluation."""
    return decontamination.benchmark_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and decoded text."""
    return bpe.token_report(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.quality_report(read(spark, root, "documents"), read(spark, root, "labels"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives that store equal payloads once, and list the records read back."""
    return warc.archive_report(read(spark, root, "pages"))


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that each document loses because ten or more documents have them."""
    return line_dedup.line_dedup_report(read(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space."""
    return exact_dedup.exact_groups(read(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that answer each benchmark item best, to look for sources and leaks."""
    return search.ranked_search(read(spark, root, "documents"), read(spark, root, "benchmark"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Fixed phrases of each language, strongest first."""
    return phrases.collocations(read(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity_report(read(spark, root, "documents"), read(spark, root, "labels"))
