"""Invoices kept current while order lines arrive, workbook by workbook.

Order lines are read as a file stream.  A workbook's rows may arrive over
several micro-batches, and its invoice depends on all of them (blanks are
filled from the rows above, lines are numbered per order, discounts are
split over all of a SKU's lines).  Each micro-batch therefore:

1. stages its rows in a table partitioned by micro-batch id and by a hash
   bucket of the workbook, overwriting that micro-batch's own partitions, so
   a replay after a failure rewrites the same files instead of adding copies;
2. recomputes the invoice lines of the workbooks it touched from all of
   their staged rows, reading only those workbooks' buckets (see
   `staged_rows_of`);
3. overwrites those workbooks' partitions of the output table whole.

Progress lives in the checkpoint folder: a restarted query resumes after
the last committed micro-batch and replays an uncommitted one with the same
id, so no workbook is lost or doubled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vatline.config import InvoiceConfig
from vatline.operators import cleaning, invoice
from vatline.schemas import INVOICE_LINE_SCHEMA, ORDER_LINE_SCHEMA
from vatline.sinks.tables import write_batches

EPOCH_COLUMN = "_epoch"
BUCKET_COLUMN = "_bucket"
# Folders that a micro-batch stages at most, however many workbooks it holds.
BUCKETS = 64
STAGED_SCHEMA = T.StructType(
    ORDER_LINE_SCHEMA.fields + [T.StructField(EPOCH_COLUMN, T.LongType()), T.StructField(BUCKET_COLUMN, T.IntegerType())]
)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming invoice query, all on shared storage."""

    checkpoint: str
    staging: str
    output: str


def read_order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order-line Parquet files under `source` as a stream, in arrival order."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_staged_rows(spark: SparkSession, staging: str) -> DataFrame:
    """All staged order-line rows, with their workbook and micro-batch id."""
    return spark.read.schema(STAGED_SCHEMA).parquet(staging)


def staged_rows_of(spark: SparkSession, staging: str, epoch_id: int) -> tuple[DataFrame, DataFrame]:
    """The workbooks that a micro-batch touched, and all their staged rows so far.

    Only the buckets that the micro-batch staged are read.
    """
    staged = read_staged_rows(spark, staging)
    own = staged.where(F.col(EPOCH_COLUMN) == epoch_id)
    touched = own.select("batch_id").distinct()
    # At most BUCKETS numbers.
    buckets = [r[0] for r in own.select(BUCKET_COLUMN).distinct().collect()]
    rows = staged.where(F.col(BUCKET_COLUMN).isin(buckets)).join(touched, "batch_id", "left_semi")
    return touched, rows.drop(EPOCH_COLUMN, BUCKET_COLUMN)


def invoice_batch_writer(
    spark: SparkSession,
    paths: StreamPaths,
    discounts: DataFrame,
    products: DataFrame,
    config: InvoiceConfig | None = None,
):
    """The `foreachBatch` function of the streaming invoice query."""

    def write(rows: DataFrame, epoch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("batch_id"), F.lit(BUCKETS)).cast("int")
        staged = rows.withColumn(EPOCH_COLUMN, F.lit(epoch_id).cast("long")).withColumn(BUCKET_COLUMN, bucket)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(EPOCH_COLUMN, BUCKET_COLUMN)
            .parquet(paths.staging)
        )
        touched, workbook_rows = staged_rows_of(spark, paths.staging, epoch_id)
        # Only the touched workbooks' discounts take part.
        workbook_discounts = discounts.join(touched, "batch_id", "left_semi")
        lines = invoice.invoice_lines(
            cleaning.clean_order_lines(workbook_rows), workbook_discounts, products, config
        )
        write_batches(lines, paths.output)

    return write


def start_invoice_stream(
    spark: SparkSession,
    source: str,
    discounts: DataFrame,
    products: DataFrame,
    paths: StreamPaths,
    config: InvoiceConfig | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming invoice query.

    `discounts` and `products` are clean static tables.  With
    `available_now` the query processes every file present and stops;
    otherwise it runs on `processing_time` triggers until stopped.
    """
    writer = (
        read_order_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(invoice_batch_writer(spark, paths, discounts, products, config))
        .option("checkpointLocation", paths.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_output(spark: SparkSession, output: str) -> DataFrame:
    """The current invoice lines written by the streaming query."""
    return spark.read.schema(INVOICE_LINE_SCHEMA).parquet(output).select(*INVOICE_LINE_SCHEMA.fieldNames())
