"""Ranked lexical search of a set of queries over all documents, by pipelined term partitioning.

Every term has an owner: rare terms the first, common ones the last.  Documents
are dealt into buckets, and each query has a bundle per bucket: its weighted
terms and an accumulator of scores by document.  The bundles pass from owner to
owner.  Each time they meet the owner's postings of their bucket, which add to
the scores; documents that can no longer be among the best leave the bundle.
After the last owner the best of all buckets are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatline.llm.arrays import slices
from vatline.llm.bits import bit_table, may_hold
from vatline.llm.tables import stored
from vatline.llm.words import word_hashes

BUCKET_DOCUMENTS = 8192
# Terms found in at most these shares of the documents belong to the first owner, the second, and so on.
OWNER_SHARES = (0.001, 0.03, 1.0)
# Upper bound of what a term adds to a score for each unit of its weight.
MOST_PER_WEIGHT = 1_000_000
TABLE_BITS = 22

# Terms are runs of ASCII letters, ASCII digits and characters beyond ASCII.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def _count_terms(batches: Iterator[pa.RecordBatch], table: Broadcast | None = None) -> Iterator[pa.RecordBatch]:
    """Rows (key, text) to (key, number of terms, distinct terms, their counts), only terms of `table` if given."""
    for batch in batches:
        for data, offsets, rows in slices(batch.column(1)):
            terms, at = word_hashes(data, offsets, _KINDS)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
            if table is not None:
                known = may_hold(table.value, terms)
                terms, text = terms[known], text[known]
            order = np.lexsort((terms, text))
            terms, text = terms[order], text[order]
            new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])])[:len(terms)])
            lists_at = pa.array(np.searchsorted(text[new], np.arange(len(offsets))).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(rows.start, len(offsets) - 1), pa.array(np.diff(at)),
                pa.ListArray.from_arrays(lists_at, pa.array(terms[new].view(np.int64))),
                pa.ListArray.from_arrays(lists_at, pa.array(np.diff(np.append(new, len(terms))))),
            ], names=["key", "n", "terms", "counts"])


def _terms_of(df: DataFrame, key: Column, text_col: str, table: Broadcast | None = None) -> DataFrame:
    rows = df.select(key.alias("key"), F.col(text_col).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(partial(_count_terms, table=table), f"key {kind}, n long, terms array<long>, counts array<long>")


def _add_scores(bundles: pa.Table, postings: pa.Table, owner: int, most: int) -> pa.Table:
    """Bundles of one bucket with the scores that an owner's postings add."""
    term, row, tf, size = (postings[name].to_numpy() for name in ("term", "row", "tf", "size"))
    order = np.argsort(term, kind="stable")
    term, row, tf, size = term[order], row[order], tf[order], size[order]
    value = (1_000_000_000 * tf) // (1000 * tf + 20 * size)
    old_rows, old_scores = bundles["rows"].combine_chunks(), bundles["scores"].combine_chunks()
    documents = np.union1d(row, old_rows.flatten().to_numpy())
    place = np.searchsorted(documents, row)
    rows, scores = [], []
    for k, terms in enumerate(bundles["terms"].to_pylist()):
        total = np.zeros(len(documents), np.int64)
        total[np.searchsorted(documents, old_rows[k].values.to_numpy())] = old_scores[k].values.to_numpy()
        for t in terms:
            if t["owner"] == owner:
                found = slice(*np.searchsorted(term, [t["term"], t["term"] + 1]))
                total[place[found]] += t["weight"] * value[found]
        left = sum(t["weight"] for t in terms if t["owner"] > owner) * MOST_PER_WEIGHT
        least = np.partition(total, -most)[-most] - left if len(total) > most else 0
        kept = np.flatnonzero((total > 0) & (total >= least))
        rows.append(documents[kept])
        scores.append(total[kept])
    at = pa.array(np.cumsum([0, *map(len, rows)]).astype(np.int32))
    for name, lists in (("rows", rows), ("scores", scores)):
        values = pa.array(np.concatenate(lists) if lists else np.empty(0, np.int64))
        bundles = bundles.set_column(bundles.column_names.index(name), name, pa.ListArray.from_arrays(at, values))
    return bundles


def ranked_search(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", most: int = 50) -> DataFrame:
    """The `most` best documents of every item: (item, rank, document id, score).

    Terms are compared with A-Z lower-cased.  A document's score sums, over the
    item's distinct terms, the term's rarity times a share that grows with its
    count in the document and shrinks with the document's length.  Only scores
    above 0 count; equal scores rank by id.  Texts without terms (null, empty,
    only signs) find nothing and are not found.  Items that share an id are one
    item with the terms of all its texts.  Documents that share an id are
    scored apart, so an id may be listed more than once.
    """
    item_terms = stored(_terms_of(items, F.col(item_col), item_text_col).select("key", F.explode("terms").alias("term"))
                        .distinct(), "item-terms")
    table = documents.sparkSession.sparkContext.broadcast(bit_table(item_terms.select("term"), TABLE_BITS))
    # A number per row keeps documents of one id apart; it is written with the row, so it stays the same.
    numbered = F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"))
    counted = stored(_terms_of(documents, numbered, text_col, table).select("key.row", "key.id", "n", "terms", "counts"),
                     "document-terms")
    n_documents, n_terms, n_rows = counted.agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    postings = counted.select("row", "n", F.inline(F.arrays_zip("terms", "counts"))).withColumnsRenamed(
        {"terms": "term", "counts": "tf"})
    df = postings.join(item_terms.select("term").distinct(), "term").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2.0 * n_documents + 2)) / (2 * F.col("df") + 1)))
    owner = sum(((F.col("df") > share * n_documents).cast("int") for share in OWNER_SHARES[:-1]), F.lit(0))
    weighted = stored(df.select("term", owner.alias("owner"), weight.cast("long").alias("weight")), "term-weights")

    buckets = math.ceil(n_rows / BUCKET_DOCUMENTS)
    none = F.array().cast("array<long>")
    bundles = (
        item_terms.join(weighted, "term").groupBy(F.col("key").alias("item"))
        .agg(F.collect_list(F.struct("term", "owner", "weight")).alias("terms"))
        .select(F.explode(F.sequence(F.lit(0), F.lit(max(buckets - 1, 0)))).alias("bucket"), "item", "terms",
                none.alias("rows"), none.alias("scores"))
    )
    # A document's length in percent of the mean, half of it fixed.
    size = F.expr(f"100 - 50 + ((50 * n * {n_documents}L) div {max(n_terms, 1)}L)")
    dealt = postings.select(F.pmod(F.xxhash64("row"), F.lit(max(buckets, 1))).cast("int").alias("bucket"), "row",
                            "term", "tf", size.alias("size"))
    for k in range(len(OWNER_SHARES)):
        owned = dealt.join(weighted.where(F.col("owner") == k).select("term"), "term")
        bundles = bundles.groupBy("bucket").cogroup(owned.groupBy("bucket")).applyInArrow(
            partial(_add_scores, owner=k, most=most), bundles.schema)

    found = bundles.select("item", F.inline(F.arrays_zip("rows", "scores"))).withColumnsRenamed({"rows": "row", "scores": "score"})
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id", "row")
    return found.join(counted.select("row", "id"), "row").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= most).select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
