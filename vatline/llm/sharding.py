"""Reproducible shuffled sharding by a permutation of global row numbers.

Rows are numbered 0..n-1 in a total order.  A keyed Feistel network permutes
those numbers: it works on pairs (left, right) of a grid slightly larger than
n, and a number that lands outside 0..n-1 is permuted again until it falls
inside ("cycle walking"), so the result is a permutation of 0..n-1.  Shard and
slot follow from the permuted number alone, and `row_at` inverts it: any shard
can be read or rebuilt without a stored mapping.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatline.llm.tables import stored

# monotonically_increasing_id() keeps a row's place within its partition in the low 33 bits.
PLACE_BITS = 33


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of 0..n_rows-1 as Spark expressions."""

    n_rows: int
    seed: int = 0
    rounds: int = 6

    @property
    def grid(self) -> tuple[int, int]:
        """Height and width of the smallest near-square grid of at least n_rows cells."""
        side = max(1, math.isqrt(max(1, self.n_rows)))
        heights = range(max(1, side - min(side // 2, 1000)), side + 1)
        return min(((h, -(-self.n_rows // h) or 1) for h in heights), key=lambda g: g[0] * g[1])

    def _rounds(self) -> list[tuple[int, int]]:
        """Each round's key and the size of the half that it changes."""
        height, width = self.grid
        return [(self.seed * 1009 + k, height if k % 2 == 0 else width) for k in range(self.rounds)]

    def _network(self, number: Column, inverse: bool) -> Column:
        width = self.grid[1]
        steps = self._rounds()[::-1] if inverse else self._rounds()
        rounds = F.array(*[F.struct(F.lit(k).cast("long").alias("key"), F.lit(m).cast("long").alias("size"))
                           for k, m in steps])
        right = F.pmod(number, F.lit(width).cast("long"))
        start = F.struct(((number - right) / width).cast("long").alias("left"), right.alias("right"))

        def forward(pair: Column, step: Column) -> Column:
            mixed = F.pmod(F.xxhash64(pair["right"], step["key"]), step["size"])
            return F.struct(pair["right"].alias("left"), F.pmod(pair["left"] + mixed, step["size"]).alias("right"))

        def backward(pair: Column, step: Column) -> Column:
            mixed = F.pmod(F.xxhash64(pair["left"], step["key"]), step["size"])
            return F.struct(F.pmod(pair["right"] - mixed, step["size"]).alias("left"), pair["left"].alias("right"))

        return F.aggregate(rounds, start, backward if inverse else forward,
                           lambda pair: pair["left"] * F.lit(width).cast("long") + pair["right"])

    def _walk(self, number: Column, inverse: bool) -> Column:
        height, width = self.grid
        outside = height * width - self.n_rows
        first = self._network(number, inverse)
        if not outside:
            return first
        # A walk visits each outside cell at most once, so `outside` more steps always suffice.
        # Only the few rows that land outside take them.
        inside = F.lit(self.n_rows).cast("long")
        return F.aggregate(
            F.when(first < inside, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.lit(outside))),
            first,
            lambda at, _: F.when(at < inside, at).otherwise(self._network(at, inverse)),
        )

    def position(self, row_no: Column) -> Column:
        """Shuffled position of a row number."""
        return self._walk(row_no.cast("long"), inverse=False)

    def row_at(self, position: Column) -> Column:
        """Row number found at a shuffled position."""
        return self._walk(position.cast("long"), inverse=True)


def number_rows(df: DataFrame, order: list[str], name: str = "row_no") -> DataFrame:
    """Add gapless row numbers from 0 in the order of the given columns.

    The rows are range-sorted once and written; a row's number is its place in
    its partition plus the rows of earlier partitions.  Rows that tie on all
    `order` columns are spread over partitions and numbered in any order.
    """
    rows = df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("tie"))
    in_order = rows.orderBy(*[F.col("row")[c] for c in order], "tie").select("row", F.monotonically_increasing_id().alias("place"))
    placed = stored(in_order, "sorted-rows").withColumn("part", F.shiftright("place", PLACE_BITS))
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    # One row per partition, so a single ordered window is small.
    earlier = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(earlier, "part").select("row.*", (F.col("before") + place).alias(name))


def shard_rows(df: DataFrame, n_shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """Deal all rows into shards whose row counts differ by at most one.

    Adds `shard` (0..n_shards-1) and `slot` (gapless from 0 within a shard).
    The same rows, seed and shard count always give the same shards, however
    the input is partitioned.  Nulls sort first; repeated rows get numbers of
    their own; an empty input gives an empty result.  Columns of `df` named
    `row_no`, `shard` or `slot` are replaced.
    """
    numbered = number_rows(df.drop("row_no", "shard", "slot"), order)
    position = Permutation(numbered.count(), seed).position(F.col("row_no"))
    return (
        numbered.withColumn("row_no", position)
        .withColumn("shard", F.pmod("row_no", F.lit(n_shards).cast("long")).cast("int"))
        .withColumn("slot", ((F.col("row_no") - F.col("shard")) / n_shards).cast("long"))
        .drop("row_no")
    )


def write_shards(sharded: DataFrame, path: str, n_tasks: int) -> None:
    """Write shards as folders, each in slot order; a large shard spans several files."""
    (
        sharded.repartitionByRange(n_tasks, "shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )


def document_shards(documents: DataFrame, n_shards: int = 16, seed: int = 0) -> DataFrame:
    """Shard, slot, size and checksum of every document, without moving the texts.

    Rows are numbered by doc_id, then size and checksum.  `size` is the text's
    UTF-8 length plus one; a null text has size 1 and checksum 0.
    """
    narrow = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return shard_rows(narrow, n_shards, ["doc_id", "size", "text_crc32"], seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
