"""Near-duplicate groups by b-bit MinHash.

Each distinct word sequence gets 128 minima of its five-word shingles.  Four
minima at a time form the keys of 32 bands; texts that share a key are
candidates.  Of every minimum only the low 4 bits are kept, packed into eight
longs: the number of equal 4-bit fields, corrected for chance collisions,
estimates the similarity and discards hopeless candidates.  The remaining ones
are confirmed on the full shingle sets.

Within a band key, texts are first compared with one leader, the text whose
keys are the most crowded ones: it lies in the middle of a group of copies.
Keys that still hold several components are searched by differences.  Two texts
that are alike, but not both like their leader, must differ from it in the same
shingles, so only texts that share such a shingle are compared.  Shingles that
the leader lacks are looked at first, since few texts have the same ones.  In
a crowd that each differ in their own way from the leader, few pairs are left;
where the leader has changes of its own, all others differ from it there, and
many pairs remain.  A finer signature, one bit of each of 1,024 minima,
discards pairs that are almost but not quite similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatline.llm.arrays import slices, text_bytes
from vatline.llm.components import connected_components
from vatline.llm.tables import stored
from vatline.llm.words import mix, ngram_hashes, word_hashes

WORDS = 5
MINIMA = 128
BAND_ROWS = 4
BANDS = MINIMA // BAND_ROWS
BITS = 4
FIELDS = 64 // BITS
# An estimate has a standard error of 0.04 at most near the thresholds used; five of them are allowed for.
ESTIMATE_SLACK = 0.2
FINE_MINIMA = 1024
# With one bit of each, the standard error is 0.017 near the thresholds used; again five are allowed for.
FINE_SLACK = 0.085
# Rows without an id get numbers after all ids, so that they never name a group that has one.
NO_ID = 1 << 62
_FACTORS = np.random.default_rng(3).integers(1, 2**63, MINIMA, dtype=np.uint64) | np.uint64(1)
_MASKS = np.random.default_rng(4).integers(1, 2**63, MINIMA, dtype=np.uint64)
_FINE_FACTORS = np.random.default_rng(5).integers(1, 2**63, FINE_MINIMA, dtype=np.uint64) | np.uint64(1)
_FINE_MASKS = np.random.default_rng(6).integers(1, 2**63, FINE_MINIMA, dtype=np.uint64)

SKETCH = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("text_key", pa.string()), ("n_shingles", pa.int64()),
                    ("bands", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])
SKETCH_DDL = "id long, text_hash long, text_key string, n_shingles long, bands array<long>, bits array<long>"


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words, places = word_hashes(data, offsets)
    return words, places, *ngram_hashes(words, places, WORDS, short=True)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, text, text_hash) to SKETCH rows; a text without words has no bands."""
    for batch in batches:
        for data, offsets, rows in slices(batch.column(1)):
            words, word_at, shingles, at = _shingles(data, offsets)
            sizes = np.diff(at)
            order = np.lexsort((shingles, np.repeat(np.arange(len(sizes)), sizes)))
            ordered = shingles[order]
            new = np.ones(len(ordered), bool)
            new[1:] = ordered[1:] != ordered[:-1]
            new[at[:-1][sizes > 0]] = True
            distinct = np.concatenate([[0], np.cumsum(new)])
            n_shingles = distinct[at[1:]] - distinct[at[:-1]]
            full = np.flatnonzero(sizes)
            minima = np.empty((MINIMA, len(full)), np.uint64)
            kept = ordered[new]
            starts = distinct[at[full]]
            for k in range(MINIMA if len(full) else 0):
                minima[k] = np.minimum.reduceat((kept ^ _MASKS[k]) * _FACTORS[k], starts)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                bands += (minima[k::BAND_ROWS].T * _FACTORS[k])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
            low = mix(minima) & np.uint64(2**BITS - 1)
            packed = np.zeros((MINIMA // FIELDS, len(full)), np.uint64)
            for k in range(FIELDS):
                packed |= low[k::FIELDS] << np.uint64(k * BITS)
            # Two sums over words weighted by their place tell word sequences apart.
            place = np.arange(len(words)) - np.repeat(word_at[:-1], np.diff(word_at))
            spread = mix(words + place.astype(np.uint64) * _FACTORS[0])
            first, second = _sums(spread, word_at), _sums(mix(spread ^ _FACTORS[1]), word_at)
            keys = [f"{n}-{a:016x}{b:016x}" for n, a, b in zip(np.diff(word_at), first, second)]
            has = (sizes > 0).astype(np.int64)
            list_at = np.concatenate([[0], np.cumsum(has)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(rows.start, len(sizes)), batch.column(2).slice(rows.start, len(sizes)),
                pa.array(keys, pa.string()), pa.array(n_shingles, pa.int64()),
                pa.ListArray.from_arrays(pa.array(list_at * BANDS), pa.array(bands.view(np.int64).ravel())),
                pa.ListArray.from_arrays(pa.array(list_at * (MINIMA // FIELDS)),
                                         pa.array(np.ascontiguousarray(packed.T).view(np.int64).ravel())),
            ], schema=SKETCH)


def fine_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, text with words) to (node, one bit of each of FINE_MINIMA minima, packed)."""
    for batch in batches:
        for data, offsets, rows in slices(batch.column(1)):
            _, _, shingles, at = _shingles(data, offsets)
            packed = np.zeros((FINE_MINIMA // 64, len(at) - 1), np.uint64)
            for k in range(FINE_MINIMA):
                minima = np.minimum.reduceat((shingles ^ _FINE_MASKS[k]) * _FINE_FACTORS[k], at[:-1])
                packed[k // 64] |= (mix(minima) & np.uint64(1)) << np.uint64(k % 64)
            lists_at = np.arange(len(at), dtype=np.int32) * (FINE_MINIMA // 64)
            bits = pa.array(np.ascontiguousarray(packed.T).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(rows.start, len(at) - 1),
                                              pa.ListArray.from_arrays(pa.array(lists_at), bits)], names=["node", "fine"])


def fine_estimate(a: Column, b: Column) -> Column:
    """Similarity estimated from two fine signatures; half of all chance pairs of bits agree."""
    differing = sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(FINE_MINIMA // 64)), F.lit(0))
    return 1 - differing / F.lit(FINE_MINIMA / 2)


def estimate(a: Column, b: Column) -> Column:
    """Similarity estimated from two packed signatures, corrected for chance collisions."""
    ones = F.lit(0x1111111111111111)

    def unequal(x: Column, y: Column) -> Column:
        diff = x.bitwiseXOR(y)
        diff = diff.bitwiseOR(F.shiftrightunsigned(diff, 1))
        diff = diff.bitwiseOR(F.shiftrightunsigned(diff, 2))
        return F.bit_count(diff.bitwiseAND(ones))

    differing = sum((unequal(a[k], b[k]) for k in range(MINIMA // FIELDS)), F.lit(0))
    chance = 2.0**-BITS
    return (1 - differing / F.lit(float(MINIMA)) - chance) / (1 - chance)


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows (a, b, text_a, text_b, id_a, id_b) to the rows (a, b, id_a, id_b) with 100 * |A & B| >= percent * |A | B|."""
    known: tuple[int | None, np.ndarray] = (None, np.empty(0, np.uint64))

    def shingle_set(text: pa.Array) -> np.ndarray:
        return np.unique(_shingles(*text_bytes(text))[2])

    for batch in batches:
        linked = []
        a = batch.column(0).to_pylist()
        for k in range(len(batch)):
            if known[0] != a[k]:
                known = a[k], shingle_set(batch.column(2).slice(k, 1))
            other = shingle_set(batch.column(3).slice(k, 1))
            both = len(np.intersect1d(known[1], other, assume_unique=True))
            if 100 * both >= percent * (len(known[1]) + len(other) - both):
                linked.append(k)
        yield batch.select([0, 1, 4, 5]).take(pa.array(linked, pa.int64()))


def _differences(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows (leader, node, text_a, text_b) to the shingles that only one of both texts has, as far as they are needed.

    Texts a and b are linked if they differ in at most `share` * (|a| + |b|) shingles.  So their differences from the
    leader have at least (|Da| + |Db| - share * (|a| + |b|)) / 2 shingles in common, and the first common one stands
    so far from the end of both lists.  The lists end where no text that fits could have its first common one.
    """
    share = (100 - percent) / (100 + percent)
    known: tuple[int | None, np.ndarray] = (None, np.empty(0, np.uint64))
    for batch in batches:
        leaders = batch.column(0).to_pylist()
        sizes, lists = [], []
        for k in range(len(batch)):
            if known[0] != leaders[k]:
                known = leaders[k], np.unique(_shingles(*text_bytes(batch.column(2).slice(k, 1)))[2])
            own, its = np.unique(_shingles(*text_bytes(batch.column(3).slice(k, 1)))[2]), known[1]
            differing = np.concatenate([np.setdiff1d(own, its, assume_unique=True), np.setdiff1d(its, own, assume_unique=True)])
            common = max(1.0, len(differing) - share * len(own) * (1 + 100 / percent))
            if len(differing) <= share * (len(own) + len(its)):
                # Linked with the leader, so the other text is not.
                common = max(common, (len(differing) + share * (len(its) - len(own))) / 2)
            sizes.append(len(differing))
            lists.append(differing[:int(len(differing) - common + 1 + 1e-6)].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
            names=["leader", "node", "n_differing", "differing"])


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) linked on their full shingle sets, with an id of each."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"), F.col("id").alias("id_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"), F.col("id").alias("id_b"))
    joined = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b", "id_a", "id_b")
    return stored(joined.mapInArrow(partial(_confirm, percent=percent), "a long, b long, id_a long, id_b long"), "near-links")


def _grouped(df: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """(id, text_hash, n_shingles, group) per row; numbers from NO_ID on stand for null ids."""
    row_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID) + F.shiftrightunsigned(F.xxhash64(text_col), 3))
    texts = df.select(row_id.alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    rows = stored(texts.select("id", "text", "text_hash").mapInArrow(sketch, SKETCH_DDL), "sketches")
    filled = rows.where("n_shingles > 0")
    # Equal word sequences are one node, whatever their ids: an id may have several texts.
    nodes = stored(
        filled.groupBy("text_key").agg(F.min(F.struct("id", "text_hash", "n_shingles", "bits", "bands")).alias("x")).select(
            F.xxhash64("text_key").alias("node"), "x.id", "x.text_hash", "x.n_shingles", "x.bits", "x.bands"), "nodes")
    keyed = nodes.select("node", F.explode("bands").alias("key"))
    crowded = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowds = stored(keyed.join(crowded, "key"), "crowded-keys")
    central = crowds.join(crowds.groupBy("node").agg(F.sum("n").alias("crowd")), "node")
    leaders = central.groupBy("key").agg(F.max(F.struct("crowd", "node")).alias("x")).select("key", F.col("x.node").alias("leader"))
    members = stored(crowds.drop("n").join(leaders, "key"), "band-members")

    sketches = nodes.select("node", "n_shingles", "bits")

    def side(name: str) -> DataFrame:
        return sketches.withColumnsRenamed({"node": name, "n_shingles": f"n_{name}", "bits": f"bits_{name}"})

    sizes_fit = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    hopeful = sizes_fit & (estimate(F.col("bits_a"), F.col("bits_b")) >= percent / 100 - ESTIMATE_SLACK)
    starts = members.where("leader <> node").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    starts = starts.join(side("a"), "a").join(side("b"), "b").where(hopeful).select("a", "b")

    # One row, the first, gives a node its text and its id.
    first = nodes.join(members.select("node").distinct(), "node", "left_semi").select("node", "id", "text_hash")
    texts = stored(texts.join(first, ["id", "text_hash"]).groupBy("id", "text_hash", "node").agg(
        F.min("text").alias("text")).drop("text_hash"), "candidate-texts")
    links = _confirmed(starts, texts, percent)

    # Keys that still hold several components: texts that differ from the leader in the same shingles meet.
    found = connected_components(links)
    placed = members.join(found, "node", "left").select("key", "leader", "node", F.coalesce("component", "node").alias("component"))
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    split = stored(placed.where("leader <> node").join(several, "key", "left_semi").select("leader", "node", "component").distinct(),
                   "split-members")
    both = split.join(texts.select("node", F.col("text").alias("text_b")), "node").join(
        texts.select(F.col("node").alias("leader"), F.col("text").alias("text_a")), "leader")
    differing = both.select("leader", "node", "text_a", "text_b").mapInArrow(
        partial(_differences, percent=percent), "leader long, node long, n_differing long, differing array<long>")
    fine = texts.join(split.select("node").distinct(), "node", "left_semi").select("node", "text").mapInArrow(
        fine_sketch, "node long, fine array<long>").join(nodes.select("node", "n_shingles"), "node")
    differing = stored(differing.join(split, ["leader", "node"]).join(fine, "node"), "differences")

    def differing_side(name: str) -> DataFrame:
        return differing.select(
            "leader", F.col("node").alias(name), F.col("component").alias(f"in_{name}"), F.col("n_shingles").alias(f"n_{name}"),
            F.col("fine").alias(f"fine_{name}"), F.col("n_differing").alias(f"d_{name}"),
            F.posexplode("differing").alias(f"place_{name}", "shingle"))

    common = (F.col("d_a") + F.col("d_b") - (F.col("n_a") + F.col("n_b")) * F.lit((100 - percent) / (100 + percent))) / 2
    early = (F.col("place_a") <= F.col("d_a") - common + 1e-6) & (F.col("place_b") <= F.col("d_b") - common + 1e-6)
    alike = sizes_fit & (fine_estimate(F.col("fine_a"), F.col("fine_b")) >= percent / 100 - FINE_SLACK)
    rest = differing_side("a").join(differing_side("b"), ["leader", "shingle"]).where(
        (F.col("a") < F.col("b")) & (F.col("in_a") != F.col("in_b")) & early & alike).select("a", "b").distinct()
    tried = starts.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _confirmed(rest.join(tried, ["a", "b"], "left_anti"), texts, percent)

    # Nodes give way to ids, which link the versions of a document; rows of equal words are linked by their first id.
    same = filled.groupBy("text_key").agg(F.min("id").alias("first_id"))
    copies = filled.join(same, "text_key").where("id <> first_id").select(F.col("first_id").alias("a"), F.col("id").alias("b"))
    near = links.union(more).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    components = connected_components(near.union(copies.distinct()))
    return rows.join(components, rows["id"] == components["node"], "left").select(
        "id", "text_hash", "n_shingles", F.coalesce("component", "id").alias("group"))


def near_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Link rows whose sets of five-word shingles overlap by `percent` or more, and name the groups.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    A text of one to four words has one shingle, all its words; texts without
    words (null, empty, blank) are linked with nothing.  Returns one row per
    input row: the id, `n_shingles` and `component_id`, the smallest id
    reachable over links.  Rows that share an id are versions of one document
    and linked; rows with a null id have component_id null unless a linked row
    has an id.
    """
    return _grouped(df, id_col, text_col, percent).select(
        F.when(F.col("id") < NO_ID, F.col("id")).alias(id_col), "n_shingles",
        F.when(F.col("group") < NO_ID, F.col("group")).alias("component_id"))


def drop_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, with all its columns."""
    first = _grouped(df, id_col, text_col, percent).groupBy("group").agg(F.min(F.struct("id", "text_hash")).alias("x"))
    kept = first.select(F.when(F.col("x.id") < NO_ID, F.col("x.id")).alias("keep_id"),
                        F.col("x.text_hash").alias("keep_text"))
    rows = df.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    same = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("text") == F.col("keep_text"))
    return rows.join(kept, same, "left_semi").select("row.*")


def near_duplicate_report(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Shingle count and near-duplicate group of every document; `kept` marks the one that names its group."""
    return near_groups(documents, percent=percent).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
