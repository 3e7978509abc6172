"""Finding benchmark passages in training documents by spaced seeds.

A seed is a hash of some words of a short window; a fixed mask says which.
Because every mask ignores other places, a passage with a few substituted words
still shares seeds with its source.  Seeds that no benchmark item has are
discarded while the documents are read, by a bit table of fixed size; the few
left are joined with the benchmark's seeds, and every hit is verified by
comparing the item with the document word by word around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatline.llm.tables import stored, with_computed

# 1: the word counts; 0: any word may stand there.
MASKS = ("1101011", "1011101", "11100101")
SHORTEST_ITEM = max(map(len, MASKS))
# The bit table of benchmark seeds has 2**TABLE_BITS bits, PROBES of them set for each seed.  With very many seeds
# more false hits reach the join; none is lost.
TABLE_BITS = 20
PROBES = 3
_WORD_BITS = 6
# Scripts without spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
# So many words in place among so many words in a row of an item are a passage of it, however long the item is.
STRETCH = 30
STRETCH_EQUAL = 24


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces each character is a word."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), UNSPACED, " $0 ")
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{N}]+"), "")


def _seeds(df: DataFrame, words_col: str, at: str) -> DataFrame:
    """One row per window and mask: the other columns, the window's place and its seed."""
    others = [c for c in df.columns if c != words_col]
    hashed = with_computed(df, "hashes", F.transform(words_col, lambda w: F.xxhash64(w))).drop(words_col)
    places = F.sequence(F.lit(0), F.size("hashes") - min(map(len, MASKS)))
    windows = hashed.where(F.size("hashes") >= min(map(len, MASKS))).select("*", F.explode(places).alias(at))

    def seed(mask: str) -> Column:
        word = [F.get("hashes", F.col(at) + k) for k in range(len(mask))]
        # The last word of a mask counts, so it is missing where the mask does not fit.
        return F.when(word[-1].isNotNull(), F.xxhash64(*[w for w, bit in zip(word, mask) if bit == "1"], F.lit(mask)))

    return windows.select(*others, at, F.explode(F.array(*map(seed, MASKS))).alias("seed")).where("seed IS NOT NULL")


def _slots(seed: Column) -> list[Column]:
    """The places of a seed's bits in the table."""
    return [F.shiftrightunsigned(seed, 64 - TABLE_BITS * (k + 1)).bitwiseAND(F.lit(2**TABLE_BITS - 1)) for k in range(PROBES)]


def _seed_table(seeds: DataFrame) -> Column:
    """A literal array of longs with the bits of all seeds set; its size does not depend on the data."""
    slot = F.explode(F.array(*_slots(F.col("seed"))))
    filled = seeds.select(slot.alias("slot")).distinct().groupBy(F.shiftright("slot", _WORD_BITS).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(slot & {2**_WORD_BITS - 1} AS INT))")).alias("bits"))
    table = ["0"] * (1 << (TABLE_BITS - _WORD_BITS))
    for row in filled.collect():
        table[row["word"]] = str(row["bits"])
    return F.split(F.lit(",".join(table)), ",").cast("array<bigint>")


def _known(seed: Column, table: Column) -> Column:
    """Whether the benchmark may have a seed."""
    known = F.lit(True)
    for slot in _slots(seed):
        bits = F.get(table, F.shiftright(slot, _WORD_BITS).cast("int"))
        known &= F.getbit(bits, slot.bitwiseAND(F.lit(2**_WORD_BITS - 1)).cast("int")) == 1
    return known


def _has_stretch(places: Column) -> Column:
    """Whether sorted places of an item's words hold a long stretch with few gaps."""
    last = STRETCH_EQUAL - 1
    return F.exists(F.slice(F.transform(places, lambda at, k: F.get(places, k + last) - at), 1, F.greatest(
        F.size(places) - last, F.lit(0))), lambda reach: reach < STRETCH)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least_share: float = 0.6) -> DataFrame:
    """Documents that hold `least_share` or more of a benchmark item's words in place, or a long stretch of them.

    A stretch is 30 words in a row of the item, 24 or more of them in place; it
    counts whatever its share of the item.
    Returns (id, item_id, n_words, n_equal, share) per document and item found.
    Words are compared in lower case and without punctuation.  Inserted or
    missing words split a passage into parts; an item's words are counted once
    over all parts that such words move apart by less than the item's length,
    or by less than twice that at most.  Of several such places in a document
    the best one counts.  Items under eight words are only found as the
    whole of a document, since so few common words also meet by chance.  Null texts have no words; documents
    that repeat an id are reported once under it.
    """
    all_items = with_computed(benchmark.select("item_id", "text"), "item_words", words(F.col("text"))).drop("text")
    items = all_items.where(F.size("item_words") >= SHORTEST_ITEM)
    seeds = stored(_seeds(items, "item_words", "item_at"), "benchmark-seeds")
    table = _seed_table(seeds)

    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    tokens = with_computed(texts, "words", words(F.col("text"))).drop("text")
    short = all_items.where(F.size("item_words").between(1, SHORTEST_ITEM - 1))
    n_words = F.size("item_words")
    whole = tokens.where(F.size("words") < SHORTEST_ITEM).join(short, F.col("words") == F.col("item_words")).select(
        "id", "item_id", n_words.alias("n_words"), n_words.cast("long").alias("n_equal")).distinct()
    hits = _seeds(tokens, "words", "at").where(_known(F.col("seed"), table))
    alignments = stored(hits.join(seeds, "seed").select(
        "id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "alignments")

    # Only documents that share a seed are split into words again.
    suspects = alignments.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key")).distinct()
    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key"))
    texts = texts.join(suspects, same, "left_semi").dropDuplicates(["id", "text_key"])
    texts = texts.select(F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), words(F.col("text")).alias("words"))
    compared = with_computed(alignments.join(items, "item_id").join(texts, same), "text_words", F.col("words"))
    place = F.col("shift")
    equal = F.filter(
        F.sequence(F.lit(0), F.size("item_words") - 1),
        lambda i: (place + i >= 0) & (F.get("text_words", F.greatest(place + i, F.lit(0))) == F.get("item_words", i)))
    # Regions of two item lengths that overlap by half: shifts closer than one item length always share a region.
    region = F.floor(place / F.size("item_words"))
    return (
        compared.select("id", "text_key", "item_id", F.size("item_words").alias("n_words"), region.alias("region"),
                        F.explode(equal).alias("i"))
        .withColumn("region", F.explode(F.array(F.col("region") - 1, F.col("region"))))
        .groupBy("id", "text_key", "item_id", "n_words", "region").agg(F.sort_array(F.collect_set("i")).alias("places"))
        .withColumn("n_equal", F.size("places").cast("long"))
        .where((F.col("n_equal") / F.col("n_words") >= least_share) | _has_stretch(F.col("places")))
        .groupBy("id", "item_id").agg(F.max("n_words").alias("n_words"), F.max("n_equal").alias("n_equal"))
        .union(whole)
        .withColumn("share", F.col("n_equal") / F.col("n_words"))
        .withColumnRenamed("id", id_col)
    )


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """The documents without a benchmark passage; documents with a null id are judged together."""
    leaks = benchmark_leaks(documents, benchmark, id_col, text_col).select(F.col(id_col).alias("leak")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(leaks, F.col("id").eqNullSafe(F.col("leak")), "left_anti").select("row.*")
