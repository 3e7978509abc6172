"""Phrase collocations from a weighted de Bruijn graph of word runs.

A first pass counts word pairs.  No frequent phrase holds a rare pair, so texts
are cut there, as they are at punctuation.  The second pass gives every word
one edge: the run of up to four words that starts with it, which leads from its
first three words to its last three.  Edges are counted once; the count of each
shorter phrase is the flow through its node: all edges that start with it, the
short ones at the end of a piece included.  Unary paths are compacted last: a
phrase nearly always found inside one longer phrase gives way to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatline.llm.arrays import slices
from vatline.llm.bits import bit_table, may_hold
from vatline.llm.tables import stored
from vatline.llm.words import mix, word_hashes

WORDS = 4
PAIR_TABLE_BITS = 26
WORD_TABLE_BITS = 22
# So many words are counted together before their counts leave a task.
WORDS_AT_ONCE = 1 << 20

_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_KINDS = (~_MARKS).astype(np.uint8)
_KINDS[list(b" \t")] = 0
_PAIR_KEY = np.uint64(0x9E3779B97F4A7C15)
GRAM = [f"w{k}" for k in range(WORDS)]
EDGE = [*GRAM, "lang", "n"]


def _pieces(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word in its language, whether a word of the same piece follows, and the text it is in."""
    cuts = np.sort(np.concatenate([offsets, np.flatnonzero(_MARKS[data])]))
    words, at = word_hashes(data, cuts, _KINDS)
    text = np.minimum(np.searchsorted(offsets, cuts[:-1], side="right") - 1, len(offsets) - 2)
    text = np.repeat(text, np.diff(at))
    follows = np.ones(len(words), bool)
    follows[at[1:][np.diff(at) > 0] - 1] = False
    return mix(words ^ langs[text]), follows, text


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words, follow marks and languages of many texts (rows lang, text) at a time."""
    parts, size = [], 0
    for batch in batches:
        langs = batch.column(0).to_numpy().view(np.uint64)
        for data, offsets, rows in slices(batch.column(1)):
            words, follows, text = _pieces(data, offsets, langs[rows])
            parts.append((words, follows, langs[rows][text]))
            size += len(words)
            if size >= WORDS_AT_ONCE:
                yield tuple(map(np.concatenate, zip(*parts)))
                parts, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*parts)))


def _pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the next one; the last word's has no meaning."""
    return mix(words * _PAIR_KEY + np.roll(words, -1))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, follows, _ in _word_runs(batches):
        pairs, counts = np.unique(_pair_hashes(words)[follows], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "n"])


def _count_edges(batches: Iterator[pa.RecordBatch], frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """Rows (lang, text) to counted runs of one to four words; a language's own number counts all its words."""
    for words, follows, langs in _word_runs(batches):
        goes_on = follows & may_hold(frequent.value, _pair_hashes(words))
        gram, key, whole = [words], words, np.ones(len(words), bool)
        for k in range(1, WORDS):
            whole = whole & np.roll(goes_on, 1 - k)
            gram.append(np.where(whole, np.roll(words, -k), np.uint64(0)))
            key = mix(key * _PAIR_KEY + gram[-1])
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        # In the order of their words, equal hashes lie close together and compress well.
        order = np.lexsort((gram[1][first], words[first]))
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(g[first[order]].view(np.int64)) for g in (*gram, langs)), pa.array(counts[order])], names=EDGE)
        langs, counts = np.unique(langs, return_counts=True)
        none = pa.array(np.zeros(len(langs), np.int64))
        langs = pa.array(langs.view(np.int64))
        yield pa.RecordBatch.from_arrays([langs, *[none] * (WORDS - 1), langs, pa.array(counts)], names=EDGE)


def _add_flow(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Sorted edges to the counts of all phrases that begin them: the flow through their nodes.

    A partition holds all edges with the same first two words, so only counts of
    single words are parts of a whole; longer phrases under `least` are left out.
    """
    unfinished = [np.empty((0, len(EDGE)), np.int64) for _ in GRAM]
    for batch in chain(batches, [None]):
        for k in range(WORDS):
            done = unfinished[k]
            if batch is not None:
                edges = np.column_stack([column.to_numpy() for column in batch.columns])
                edges[:, k + 1:WORDS] = 0
                edges = np.concatenate([done, edges])
                first = np.flatnonzero(np.concatenate([[True], (edges[1:, :WORDS] != edges[:-1, :WORDS]).any(axis=1)]))
                done = edges[first]
                done[:, -1] = np.add.reduceat(edges[:, -1], first)
                done, unfinished[k] = done[:-1], done[-1:]
            done = done[(done[:, k] != 0) & ((done[:, -1] >= least) | (k == 0))]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in done.T], names=EDGE)


def _spell(batches: Iterator[pa.RecordBatch], wanted: Broadcast) -> Iterator[pa.RecordBatch]:
    """Rows (lang, text, lang name) to (word hash, lang name, word) of the words in a bit table, hardly ever twice."""
    known = np.empty(0, np.uint64)
    for batch in batches:
        langs = batch.column(0).to_numpy().view(np.uint64)
        names = batch.column(2).to_pylist()
        for data, offsets, rows in slices(batch.column(1)):
            words, _, text = _pieces(data, offsets, langs[rows])
            inside = np.concatenate([[0], _KINDS[data], [0]]).astype(bool)
            starts = inside[1:-1] & ~inside[:-2]
            starts[offsets[:-1][np.diff(offsets) > 0]] = _KINDS[data[offsets[:-1][np.diff(offsets) > 0]]] > 0
            starts = np.flatnonzero(starts)
            found, first = np.unique(words, return_index=True)
            new = may_hold(wanted.value, found) & ~np.isin(found, known, assume_unique=True)
            first = first[new]
            known = np.union1d(known if len(known) < WORDS_AT_ONCE else known[:0], found[new])
            stops = np.append(np.flatnonzero(_KINDS[data] == 0), len(data))
            ends = np.minimum(stops[np.searchsorted(stops, starts[first])], offsets[text[first] + 1])
            spelled = [data[a:b].tobytes().lower().decode() for a, b in zip(starts[first], ends)]
            yield pa.RecordBatch.from_arrays([
                pa.array(words[first].view(np.int64)), pa.array([names[rows.start + t] for t in text[first]], pa.string()),
                pa.array(spelled, pa.string())], names=["word", "lang", "spelling"])


def _key(gram: list[Column]) -> Column:
    """Number of a phrase; missing words count as 0."""
    return F.xxhash64(*gram, *[F.lit(0).cast("long")] * (WORDS - len(gram)))


def _inner(size: int) -> Column:
    """Keys of the shorter phrases of two or more words inside one of `size` words."""
    words = [F.col(w) for w in GRAM]
    return F.array(*[_key(words[start:start + n]) for n in range(2, size) for start in range(size - n + 1)])


def collocations(documents: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30,
                 most: int = 2000, inside_percent: int = 80) -> DataFrame:
    """The `most` strongest phrases of two to four words of each language.

    Texts are split into pieces at . , ; : ! ? and line ends, and pieces into
    words at spaces and tabs; A-Z are lower-cased.  A phrase needs `least`
    occurrences.  Cut in two, it scores 2,000,000 * a / (l + r), with the counts
    of the phrase and of both parts; the weakest cut counts.  Phrases that are
    found inside one longer phrase at least `inside_percent` of the time are
    dropped.  Returns lang, rank, phrase, a, l, r, n (all words of the language)
    and score.  A null language is `und`; null and empty texts have no words;
    repeated rows count each time.
    """
    spark = documents.sparkSession
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    rows = documents.select(F.xxhash64(lang).alias("lang"), F.col(text_col).alias("text"), lang.alias("name"))
    texts = rows.select("lang", "text")
    pairs = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    frequent = spark.sparkContext.broadcast(bit_table(pairs.where(F.col("n") >= least).select("pair"), PAIR_TABLE_BITS))
    schema = ", ".join(f"{name} long" for name in EDGE)
    edges = texts.mapInArrow(partial(_count_edges, frequent=frequent), schema)
    flow = edges.repartition("w0", "w1").sortWithinPartitions(*GRAM).mapInArrow(partial(_add_flow, least=least), schema)
    words = [F.col(w) for w in GRAM]
    counts = stored(
        flow.groupBy(*GRAM).agg(F.first("lang").alias("lang_key"), F.sum("n").alias("a")).where(F.col("a") >= least)
        .select("*", sum(((F.col(w) != 0).cast("int") for w in GRAM), F.lit(0)).alias("size"), _key(words).alias("key")), "phrase-counts")

    phrases = counts.where("size > 1")
    longer = phrases.where("size > 2").select(
        F.explode(F.when(F.col("size") == 3, _inner(3)).otherwise(_inner(4))).alias("key"), F.col("a").alias("outer_a"))
    longer = longer.groupBy("key").agg(F.max("outer_a").alias("outer_a"))
    kept = phrases.join(longer, "key", "left").where(
        F.coalesce(100 * F.col("outer_a") < inside_percent * F.col("a"), F.lit(True))).drop("outer_a")
    # The words beyond a phrase's size are 0, so a cut's second part needs no length.
    cuts = F.array(*[F.when(F.col("size") > k, F.struct(F.lit(k).alias("k"), _key(words[:k]).alias("left"), _key(words[k:]).alias("right")))
                     for k in range(1, WORDS)])
    parts = counts.select("key", "a")
    score = F.expr("(CAST(2000000 AS DECIMAL(10,0)) * CAST(a AS DECIMAL(20,0))) div CAST(l + r AS DECIMAL(20,0))")
    scored = (
        kept.select("key", "lang_key", "a", *GRAM, F.explode(F.array_compact(cuts)).alias("cut")).select("key", "lang_key", "a", *GRAM, "cut.*")
        .join(parts.select(F.col("key").alias("left"), F.col("a").alias("l")), "left")
        .join(parts.select(F.col("key").alias("right"), F.col("a").alias("r")), "right")
        .groupBy("key", "lang_key", "a", *GRAM).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    # Only phrases that may be among the first are spelled: equal ones at the end all stay until their texts decide.
    strongest = Window.partitionBy("lang_key").orderBy(F.desc("cut.score"), F.desc("a"))
    scored = scored.withColumn("place", F.rank().over(strongest)).where(F.col("place") <= most)
    scored = stored(scored.select("a", *GRAM, "cut.*"), "scored-phrases")

    used = scored.select(F.explode(F.array(*GRAM)).alias("word")).where("word <> 0").distinct()
    wanted = spark.sparkContext.broadcast(bit_table(used, WORD_TABLE_BITS))
    spelled = rows.mapInArrow(partial(_spell, wanted=wanted), "word long, lang string, spelling string").distinct()
    spelled = stored(spelled.join(used, "word"), "spellings")
    named = scored
    for w in GRAM:
        side = spelled.select(F.col("word").alias(w), F.col("spelling").alias(f"{w}_text"), *([F.col("lang")] if w == GRAM[0] else []))
        named = named.join(side, w, "left")
    totals = counts.where("size = 1").select(F.col("w0").alias("lang_key"), F.col("a").alias("n"))
    named = named.select("lang", F.concat_ws(" ", *[f"{w}_text" for w in GRAM]).alias("phrase"), "a", "l", "r", "score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    return best.join(totals, F.xxhash64("lang") == F.col("lang_key")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
