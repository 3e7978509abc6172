"""Order-dependent steps that must not put a whole workbook into one task.

A workbook (`batch_id`) can hold a large share of all rows, so a window
partitioned by `batch_id` alone would run that share in a single task.  Both
helpers here split a batch into ordered chunks, do the row-level work per
chunk in parallel, and carry a small per-chunk summary forward.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one sheet processed by one window partition.  A chunk is a range of
# sheet rows, so each chunk holds at most this many rows.
DEFAULT_CHUNK_ROWS = 1 << 17

_CHUNK = "_fill_chunk"


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = ("batch_id",),
    order: str = "row_no",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Replace each NULL with the nearest non-NULL value above it.

    Rows are ordered by `order` within each group of `by`; values never cross
    groups and leading NULLs stay NULL.  Equivalent to
    `last(c, ignorenulls=True)` over a running window per group, but done per
    chunk of `chunk_rows` consecutive `order` values, with each chunk's
    missing prefix taken from the last value of the earlier chunks.
    """
    by = list(by)
    order_col = F.col(order)
    chunked = df.withColumn(_CHUNK, F.floor(order_col / F.lit(chunk_rows)).cast("long"))

    running = (
        Window.partitionBy(*by, _CHUNK)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = chunked.select(
        *[
            F.last(F.col(c), ignorenulls=True).over(running).alias(c) if c in columns else F.col(c)
            for c in chunked.columns
        ]
    )

    # Last non-NULL value of every column in every chunk: one row per chunk,
    # aggregated from the input with a map-side partial aggregate, so only a
    # few rows per task cross the network besides the window's own shuffle.
    summary = chunked.groupBy(*by, _CHUNK).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_col)).alias(c) for c in columns]
    )
    earlier = (
        Window.partitionBy(*by)
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = summary.select(
        *by,
        _CHUNK,
        *[F.last(F.col(c), ignorenulls=True).over(earlier).alias(f"_carry_{i}") for i, c in enumerate(columns)],
    )

    joined = local.join(carried, on=[*by, _CHUNK], how="left")
    out = []
    for c in df.columns:
        if c in columns:
            out.append(F.coalesce(F.col(c), F.col(f"_carry_{list(columns).index(c)}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def position_within(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add `name` = 1, 2, ... within each group of `by`, in `order`.

    `bucket` must be non-decreasing along `order` (for example the leading
    sort key divided by a constant).  Rows are numbered within each
    (group, bucket) in parallel; each bucket is then offset by the row count
    of the earlier buckets of its group, computed on a one-row-per-bucket
    summary.
    """
    by = list(by)
    with_bucket = df.withColumn("_pos_bucket", bucket)
    local = with_bucket.withColumn(
        "_pos_local", F.row_number().over(Window.partitionBy(*by, "_pos_bucket").orderBy(*order))
    )
    counts = with_bucket.groupBy(*by, "_pos_bucket").agg(F.count(F.lit(1)).alias("_pos_n"))
    offsets = counts.select(
        *by,
        "_pos_bucket",
        F.coalesce(
            F.sum("_pos_n").over(
                Window.partitionBy(*by).orderBy("_pos_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_pos_offset"),
    )
    return (
        local.join(offsets, on=[*by, "_pos_bucket"], how="left")
        .withColumn(name, (F.col("_pos_local") + F.col("_pos_offset")).cast("long"))
        .drop("_pos_bucket", "_pos_local", "_pos_offset")
    )
