"""Writing invoice tables and reports.

The invoice table is partitioned by workbook (`batch_id`).  A run rewrites
only the workbooks it produced lines for: Spark's dynamic partition
overwrite replaces exactly the partitions present in the written data, so a
workbook that yields no lines (rejected, empty or failed) never blanks out
the invoices written for it earlier.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatline.schemas import INVOICE_TABLE_SCHEMA

PARTITION_COLUMN = "batch_id"
# Upper bound on rows per written file, so a very large workbook is split
# over several files instead of one huge one.
MAX_RECORDS_PER_FILE = 5_000_000


def merged_invoice_table(prior: DataFrame, new_lines: DataFrame) -> DataFrame:
    """The invoice table after a run, as a DataFrame.

    Every new line, plus every earlier line whose workbook got no new line.
    A workbook with new lines loses all its earlier lines, even when the new
    run has fewer; repeated earlier rows stay repeated.  The anti-join side
    is the distinct workbooks of the new lines, one row per workbook.
    """
    rerun = new_lines.select(PARTITION_COLUMN).distinct()
    kept = prior.join(rerun, PARTITION_COLUMN, "left_anti")
    return new_lines.select(*prior.columns).unionByName(kept)


def write_batches(lines: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Replace the partitions of the workbooks present in `lines` at `path`.

    Other workbooks' partitions are left as they are, and an empty `lines`
    changes nothing.  Rows are sorted by workbook within each task (no
    shuffle), so a task writes its files one workbook after another.
    """
    (
        lines.sortWithinPartitions(PARTITION_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(PARTITION_COLUMN)
        .format(file_format)
        .save(path)
    )


def read_invoice_table(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """An invoice table written by `write_batches`, in its column order.

    The schema is given, so workbook paths in `batch_id` are read back as
    text rather than having their type guessed.
    """
    table = spark.read.schema(INVOICE_TABLE_SCHEMA).format(file_format).load(path)
    return table.select(*INVOICE_TABLE_SCHEMA.fieldNames())


def stamp_written_at(lines: DataFrame, written_at: datetime.datetime | None = None) -> DataFrame:
    """Add the run's time as `written_at`, one value for the whole run.

    A given time must carry its time zone; without one it is the time at
    which the query starts.
    """
    if written_at is not None and written_at.tzinfo is None:
        raise ValueError("written_at needs a time zone")
    return lines.withColumn("written_at", F.current_timestamp() if written_at is None else F.lit(written_at))


def upsert_invoice_lines(
    lines: DataFrame, path: str, file_format: str = "parquet", written_at: datetime.datetime | None = None
) -> None:
    """Merge a run's invoice lines into the invoice table at `path`.

    `lines` has `batch_id` and the 17 invoice fields; each is stamped with
    the run's time.  Workbooks with new lines are replaced whole; all other
    workbooks keep their earlier lines.
    """
    stamped = stamp_written_at(lines, written_at).select(*INVOICE_TABLE_SCHEMA.fieldNames())
    write_batches(stamped, path, file_format)


def write_report(report: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a whole report, replacing any earlier one at `path`.

    Unlike the invoice table, a report is rewritten in full, so a clean run
    leaves an empty report rather than an old one.
    """
    report.write.mode("overwrite").format(file_format).save(path)
