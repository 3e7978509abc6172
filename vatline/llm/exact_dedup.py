"""Exact deduplication of texts through recipes of content-defined chunks.

A text becomes the ordered list of identifiers of its chunks.  Chunk contents
are moved once, already reduced to distinct ones, to verify that no identifier
stands for two contents; after that only the short lists are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatline.llm.chunks import add_chunks
from vatline.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"


def short_identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk).cast("string")


def long_identifier(chunk: Column) -> Column:
    return F.sha2(chunk, 256)


def normalised(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def recipes(df: DataFrame, id_col: str, text_col: str,
            identifiers: tuple[Callable[[Column], Column], ...] = (short_identifier, long_identifier)) -> DataFrame:
    """(id, text_sha256, recipe) per row, the recipes made of verified chunk identifiers.

    The first kind of identifier under which all distinct chunks differ is
    used; two contents under one identifier lead to the next kind.
    """
    texts = df.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("chunks")).withColumn(
        "text_sha256", F.sha2("chunks", 256))
    schema = f"id {df.schema[id_col].dataType.simpleString()}, chunks array<string>, text_sha256 string"
    chunked = texts.mapInArrow(partial(add_chunks, column="chunks"), schema)
    for identifier in identifiers:
        contents = chunked.select(F.explode("chunks").alias("chunk")).distinct()
        shared = contents.groupBy(identifier(F.col("chunk"))).count().where("count > 1")
        if shared.isEmpty():
            return stored(chunked.select("id", "text_sha256", F.transform("chunks", identifier).alias("recipe")),
                          "recipes")
    raise ValueError("different chunks share an identifier of every kind")


def exact_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Group rows whose texts are equal up to runs of white space.

    Returns one row per input row: the id, `keep_id` (smallest id of the
    group), `group_size`, `kept` (true for one row of each group) and
    `text_sha256`.  Null and empty texts are equal.  Null ids come last, so
    they stay only where the whole group has none; of rows that repeat the
    smallest id one stays.
    """
    rows = recipes(df, id_col, text_col, **options).withColumn("row", F.monotonically_increasing_id())
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    # Written, so that Spark can split the join's partition of a recipe that very many rows share.
    groups = stored(rows.groupBy("recipe").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size")),
                    "recipe-groups")
    return rows.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )


def drop_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns; a row repeated in full stays once."""
    kept = exact_groups(df, id_col, text_col).where("kept").select(
        F.col(id_col).alias("keep_id"), F.col("text_sha256").alias("keep_text"))
    rows = df.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                     F.sha2(normalised(F.col(text_col)), 256).alias("text"))
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("text") == F.col("keep_text"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "text"]).select("row.*")
