"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for columns of their own.
TAKEN_NAMES = (
    "id", "node", "group", "a", "b", "key", "row", "words", "hits", "text_key", "text_hash", "score", "label", "slots",
    "chunks", "recipe", "kept", "keep_id", "group_size", "text_sha256", "n_lines", "n_dropped", "kept_text", "shard",
    "slot", "row_no", "size", "count", "component_id", "n_shingles", "token_ids", "item_id", "lang_pred", "held_out",
    "_id", "_text", "_lines", "_dropped", "_keep_id", "_keep_text", "_leak", "_scored", "_position", "_part", "_place",
)


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple[int | None, str | None]]) -> DataFrame:
    """Rows of the documents table from ids and texts."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)


def with_taken_names(df: DataFrame) -> DataFrame:
    """The same rows with further columns whose names clash with the operators' own."""
    return df.select("*", *[F.lit("extra").alias(name) for name in TAKEN_NAMES if name not in df.columns])


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Invented words in random order."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


ODD_TEXTS: list[tuple[int | None, str | None]] = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (6, "One  two\tthree"), (6, "One  two\tthree"),
    (7, "\n\n"), (8, "a\x00b c \U0001f600 é"), (None, None), (None, "text without an id"), (None, "text without an id"),
    (9, "x" * 300_000), (10, prose(1, 40_000)), (11, "ß ＡＢＣ İ   　 end"),
]
