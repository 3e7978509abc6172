"""Removal of lines that recur across many documents.

Lines are compared by key: the line stripped of ASCII white space at both ends
and with A-Z lower-cased.  Each document is first reduced to one short hash per
line; only those hashes are exploded and counted.  Texts move once, to meet the
positions of the lines that they lose.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatline.llm.tables import stored, with_computed

ASCII_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """Key under which lines count as the same."""
    return F.translate(F.btrim(line, F.lit(ASCII_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_common_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_documents: int = 10, min_key_chars: int = 1) -> DataFrame:
    """Drop every line whose key occurs in at least `min_documents` rows.

    A key counts once per row, however often the row repeats it.  Keys shorter
    than `min_key_chars` are always kept, so blank lines stay.  The kept lines
    are joined again in their order.  Adds `kept_text`, `n_lines` (before
    dropping; 1 for a null or empty text) and `n_dropped`.  Every row is
    returned, repeated ids and null ids included.
    """
    # 96 bits: two independent hashes of the key, as one plain value, which arrays tell apart in linear time.
    def hashed(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.char_length(key) >= min_key_chars, F.concat(F.hex(F.xxhash64(key)), F.lit("-"), F.hex(F.hash(key))))

    keyed = df.drop("n_lines", "n_dropped", "kept_text").select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    text = F.col("row")[text_col]
    hashes = stored(keyed.select("id", "text_hash", F.transform(_lines(text), hashed).alias("hashes")),
                    "line-hashes")
    # Written, so that Spark can split the join's partition of a line that very many documents have.
    common = stored(
        hashes.select(F.explode(F.array_distinct("hashes")).alias("h")).where("h is not null")
        .groupBy("h").count().where(F.col("count") >= min_documents).select("h"),
        "common-lines")
    # A text's dropped positions depend on the text alone, so repeated rows share them.
    dropped = (
        hashes.select("id", "text_hash", F.posexplode("hashes").alias("pos", "h"))
        .join(common, "h")
        .groupBy(F.col("id").alias("drop_id"), F.col("text_hash").alias("drop_hash"))
        .agg(F.collect_set("pos").alias("dropped"))
    )
    matched = keyed.join(
        dropped, F.col("id").eqNullSafe(F.col("drop_id")) & (F.col("text_hash") == F.col("drop_hash")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    return with_computed(matched, "lines", _lines(text)).select(
        "row.*",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce(text, F.lit(""))).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("kept_text"),
    )


def line_dedup_report(documents: DataFrame) -> DataFrame:
    """Per document: lines before and dropped, and the SHA-256 of what is kept."""
    kept = drop_common_lines(documents.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
