"""Chunked fill-down and chunked numbering agree with one window per group,
including across chunk boundaries."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vatline.operators import cleaning
from vatline.operators.fill import forward_fill, position_within
from vatline.plans import sql as S
from vatline.sources import tables


@pytest.mark.parametrize("chunk_rows", [1, 3, 64])
def test_chunked_fill_matches_sql(spark, odd_root, chunk_rows):
    lines = cleaning.clean_order_lines(tables.order_lines(spark, odd_root), chunk_rows=chunk_rows)
    assert_same_rows(lines, odd_root, S.CLEAN_ORDER_LINES_SQL)


def test_fill_carries_across_empty_chunks(spark):
    # Made-up rows: group a has a value, then two chunks of blanks; group b
    # starts blank; row numbers have gaps.
    rows = [("a", 1, "x", None), ("a", 2, None, 5), ("a", 4, None, None), ("a", 7, None, None),
            ("a", 9, "y", None), ("b", 2, None, None), ("b", 5, "z", 1), ("b", 6, None, None)]
    df = spark.createDataFrame(rows, "g string, n long, s string, v long")
    got = sorted(tuple(r) for r in forward_fill(df, ["s", "v"], by=["g"], order="n", chunk_rows=2).collect())
    assert got == [("a", 1, "x", None), ("a", 2, "x", 5), ("a", 4, "x", 5), ("a", 7, "x", 5), ("a", 9, "y", 5),
                   ("b", 2, None, None), ("b", 5, "z", 1), ("b", 6, "z", 1)]


def test_position_within_small_buckets_matches_row_number(spark, odd_root):
    lines = cleaning.clean_order_lines(tables.order_lines(spark, odd_root))
    order = [F.col("order_group").asc_nulls_last(), F.col("row_no")]
    bucket = F.coalesce(F.floor(F.col("order_group") / F.lit(5)).cast("long"), F.lit(2**62))
    got = position_within(lines, ["batch_id"], bucket, order).select("batch_id", "row_no", "position")
    want = lines.select(
        "batch_id", "row_no", F.row_number().over(Window.partitionBy("batch_id").orderBy(*order)).cast("long").alias(
            "position")
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("bucket_numbers", [1, 2, 7])
def test_gaps_across_small_buckets_match_sql(spark, odd_root, bucket_numbers):
    from vatline.operators import audits
    from vatline.plans import audit_sql

    lines = cleaning.clean_order_lines(tables.order_lines(spark, odd_root))
    gaps = audits.invoice_number_gaps(lines, bucket_numbers=bucket_numbers)
    assert_same_rows(gaps, odd_root, audit_sql.INVOICE_NUMBER_GAPS_SQL)


def test_gaps_of_made_up_numbers(spark):
    from vatline.operators import audits

    # Made-up invoice numbers: repeats, a null, gaps inside and across buckets.
    rows = [("a", 1), ("a", 1), ("a", 2), ("a", 5), ("a", None), ("a", 9), ("a", 30), ("b", 4), ("b", 6)]
    lines = spark.createDataFrame(rows, "batch_id string, order_group long")
    got = sorted(tuple(r) for r in audits.invoice_number_gaps(lines, bucket_numbers=4).collect())
    assert got == [("a", 3, 4, 2), ("a", 6, 8, 3), ("a", 10, 29, 20), ("b", 5, 5, 1)]


def _brute_fill(rows):
    """Fill each NULL from the nearest earlier row of its group, in plain Python."""
    out, last = [], {}
    for g, n, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if v is None:
            v = last.get(g)
        else:
            last[g] = v
        out.append((g, n, v))
    return out


_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.one_of(st.none(), st.integers(-5, 5))),
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_rows, st.integers(1, 9))
def test_fill_matches_brute_force_and_is_idempotent(spark, rows, chunk_rows):
    df = spark.createDataFrame(rows, "g string, n long, v long")
    once = forward_fill(df, ["v"], by=["g"], order="n", chunk_rows=chunk_rows)
    got = sorted(tuple(r) for r in once.collect())
    assert got == _brute_fill(rows)
    twice = sorted(tuple(r) for r in forward_fill(once, ["v"], by=["g"], order="n", chunk_rows=chunk_rows).collect())
    assert twice == got
