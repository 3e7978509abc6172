"""Likely catalog codes for items sold under a code that the catalog lacks.

Names are compared as sets of words.  Comparing every missing name with every
catalog name would not scale, so pairs are found through an inverted index:
two sets that are similar enough must share one of the rarest words of each,
and only those words are looked up.  The pairs found are then compared exactly.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from vatline.session import stored

MIN_SIMILARITY = 0.5


@F.pandas_udf(ArrayType(StringType()))
def name_words(names: pd.Series) -> pd.Series:
    """Distinct words of each name, in lower case and canonically composed, in order."""
    return names.map(lambda name: sorted(set(unicodedata.normalize("NFC", name.lower()).split())), na_action="ignore")


def _probes(size: Column, least: float) -> Column:
    """How many of a set's rarest words must be looked up to find every set that shares `least` of their union."""
    # The small subtraction keeps a product such as 0.7 * 10 from being rounded up to 8.
    return size - F.ceil(size * least - 1e-9) + 1


def missing_product_candidates(
    missing: DataFrame, products: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """For each missing item the catalog items whose names are most similar.

    `missing` has rows (item_code, item_name) as `missing_products` gives them.
    The similarity of two names is the number of words that they share over
    the number of distinct words in both; the best matches are returned, all of
    them when tied, if they reach `min_similarity` (above 0).  Null names and names without
    words match nothing, and catalog rows without a code are no candidates.
    """
    catalog = products.where(F.col("item_code").isNotNull()).select(
        F.col("item_code").alias("catalog_code"), F.col("item_name").alias("catalog_name")).distinct()
    sold = stored(missing.distinct().withColumn("words", name_words("item_name")), "missing-names")
    catalog = stored(catalog.withColumn("words", name_words("catalog_name")), "catalog-names")
    # Many items share a name, so distinct word sets are compared.
    sets = sold.select("words", F.lit(True).alias("is_sold")).union(catalog.select("words", F.lit(False))).where(
        F.size("words") > 0).distinct()
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    size = F.size("words")
    ranked = (
        sets.select("words", "is_sold", F.explode("words").alias("word")).join(counts, "word")
        .groupBy("words", "is_sold").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("rarest"))
        .select("words", "is_sold", F.explode(F.slice("rarest", F.lit(1), _probes(size, min_similarity).cast("int"))).alias("probe"))
        .select("words", "is_sold", "probe.word")
    )
    ranked = stored(ranked, "rare-words")
    left = ranked.where("is_sold").select("word", F.col("words").alias("words"))
    right = ranked.where("NOT is_sold").select("word", F.col("words").alias("catalog_words"))
    sizes_fit = F.least(size, F.size("catalog_words")) >= min_similarity * F.greatest(size, F.size("catalog_words")) - 1e-9
    shared = F.size(F.array_intersect("words", "catalog_words"))
    best = (
        left.join(right, "word").where(sizes_fit).select("words", "catalog_words").distinct()
        .withColumn("similarity", shared / (size + F.size("catalog_words") - shared))
        .where(F.col("similarity") >= min_similarity)
    )
    most = best.groupBy("words").agg(F.max("similarity").alias("similarity"))
    best = best.join(most, ["words", "similarity"])
    return (
        sold.join(best, "words").join(catalog.withColumnRenamed("words", "catalog_words"), "catalog_words")
        .select("item_code", "item_name", "catalog_code", "catalog_name", "similarity")
    )
