"""Shuffled sharding: a true permutation, even shards, and the same result however rows arrive."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from vatline.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 1009])
def test_positions_are_a_permutation_and_can_be_inverted(spark, n):
    permutation = sharding.Permutation(n, seed=5)
    rows = spark.range(n).withColumn("position", permutation.position(F.col("id"))).withColumn(
        "back", permutation.row_at(F.col("position"))).collect()
    assert sorted(r.position for r in rows) == list(range(n))
    assert all(r.back == r.id for r in rows)


def test_seeds_give_different_orders(spark):
    rows = spark.range(1000).select(*[sharding.Permutation(1000, s).position(F.col("id")).alias(f"s{s}") for s in (1, 2)])
    assert sum(r.s1 == r.s2 for r in rows.collect()) < 20


def test_shards_are_even_and_gapless(spark):
    rows = sharding.document_shards(documents(spark, ODD_TEXTS), n_shards=4).collect()
    assert len(rows) == len(ODD_TEXTS)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(4))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = sorted((i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in ODD_TEXTS)
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in rows) == expected


def test_shards_do_not_depend_on_partitioning(spark):
    docs = documents(spark, {i: f"text {i}" for i in range(500)})
    first, second = (
        {r.doc_id: (r.shard, r.slot) for r in sharding.document_shards(docs.repartition(n, key)).collect()}
        for n, key in ((2, "doc_id"), (7, "text")))
    assert first == second


def test_written_shards_hold_their_rows_in_slot_order(spark, tmp_path):
    docs = documents(spark, {i: f"text {i}" for i in range(100)})
    sharded = sharding.shard_rows(docs, 3, ["doc_id"])
    sharding.write_shards(sharded, str(tmp_path / "shards"), n_tasks=1)
    for shard in range(3):
        slots = [r.slot for r in spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}")).collect()]
        assert slots == list(range(len(slots))) and len(slots) in (33, 34)
