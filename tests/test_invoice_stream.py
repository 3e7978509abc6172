"""Streaming invoices: stops, restarts and replays neither lose nor double
a workbook, and the final output equals the batch invoice lines."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from vatline.plans import sql as S
from vatline.plans import tables
from vatline.sources import tables as sources
from vatline.streaming.invoice_stream import (
    StreamPaths,
    invoice_batch_writer,
    read_stream_output,
    start_invoice_stream,
)


def _paths() -> tuple[str, StreamPaths]:
    base = tempfile.mkdtemp(prefix="invoice-stream-")
    return f"{base}/source", StreamPaths(f"{base}/checkpoint", f"{base}/staging", f"{base}/output")


def _run(spark, source, paths, root):
    query = start_invoice_stream(
        spark, source, tables.clean_discounts(spark, root), tables.clean_catalog(spark, root), paths,
        max_files_per_trigger=1,
    )
    query.awaitTermination()


def test_stream_over_whole_table_equals_invoice_lines(spark, odd_root):
    assert_same_rows(tables.invoice_stream(spark, odd_root), odd_root, S.INVOICE_LINES_SQL)


def test_restart_with_late_rows_of_seen_workbooks(spark, odd_root):
    source, paths = _paths()
    rows = sources.order_lines(spark, odd_root)
    # First arrival: the upper part of every workbook, in two files.
    cut = F.col("row_no") <= 20
    rows.where(cut).repartition(2).write.mode("append").parquet(source)
    _run(spark, source, paths, odd_root)
    first = read_stream_output(spark, paths.output).count()
    assert first > 0

    # After a stop, the rest of every workbook arrives; the restarted query
    # resumes from its checkpoint and rewrites the touched workbooks whole.
    rows.where(~cut).repartition(3).write.mode("append").parquet(source)
    _run(spark, source, paths, odd_root)
    assert_same_rows(read_stream_output(spark, paths.output), odd_root, S.INVOICE_LINES_SQL)

    # A restart with nothing new changes nothing.
    _run(spark, source, paths, odd_root)
    assert_same_rows(read_stream_output(spark, paths.output), odd_root, S.INVOICE_LINES_SQL)


def test_replayed_micro_batch_is_not_doubled(spark, odd_root):
    _, paths = _paths()
    write = invoice_batch_writer(
        spark, paths, tables.clean_discounts(spark, odd_root), tables.clean_catalog(spark, odd_root)
    )
    rows = sources.order_lines(spark, odd_root)
    write(rows, 0)
    # The same micro-batch id delivered again, as after a failure before commit.
    write(rows, 0)
    assert_same_rows(read_stream_output(spark, paths.output), odd_root, S.INVOICE_LINES_SQL)


def test_staged_rows_are_read_by_bucket(spark, odd_root):
    from vatline.streaming import invoice_stream as stream

    _, paths = _paths()
    rows = sources.order_lines(spark, odd_root)
    one = rows.select("batch_id").distinct().orderBy("batch_id").limit(1)
    last = rows.join(one, "batch_id", "left_semi").where("row_no >= 20")
    bucket = F.pmod(F.xxhash64("batch_id"), F.lit(stream.BUCKETS)).cast("int")
    # Every workbook arrives first, then more rows of one of them.
    for epoch, part in enumerate((rows, last)):
        part.withColumn(stream.EPOCH_COLUMN, F.lit(epoch).cast("long")).withColumn(stream.BUCKET_COLUMN, bucket).write.mode(
            "append").partitionBy(stream.EPOCH_COLUMN, stream.BUCKET_COLUMN).parquet(paths.staging)
    touched, picked = stream.staged_rows_of(spark, paths.staging, 1)
    assert touched.collect() == one.collect()
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert stream.BUCKET_COLUMN in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    want = rows.join(one, "batch_id", "left_semi").union(last.select(*rows.join(one, "batch_id", "left_semi").columns))
    got = picked.select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
