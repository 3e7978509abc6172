"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode and decode.

Each stage takes (spark, docs, root) and returns the documents that it keeps;
the last one adds their token ids.  `run` writes every stage's result before
the next one reads it, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatline.llm import bpe, decontamination, exact_dedup, near_dedup, quality
from vatline.llm.tables import read, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the labelled ones accepts."""
    model = quality.train(docs, read(spark, root, "labels"))
    return quality.add_scores(docs, model).where(f"score >= {quality.THRESHOLD}").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares 80% or more of its five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_leaking_documents(docs, read(spark, root, "benchmark"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the ids of their byte-pair tokens and the texts decoded from these."""
    # Written in between, so that a worker holds one codec for both ways.
    return bpe.detokenise(stored(bpe.tokenise(docs), "tokens"))


STAGES = [
    ("quality filter", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode_and_decode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data root."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
