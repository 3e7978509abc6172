"""Parallel decoding of spreadsheet files into sheet rows.

Spark's `binaryFile` source lists and reads the files; each task decodes the
files it read with `mapInPandas`, so thousands of workbooks decode in
parallel and nothing passes through the Spark driver.  A file is never
split, so one task holds one whole workbook at a time (workbooks are
bounded by the sheet format's row limit).  Editor lock files (`~$...`) are
dropped by their path before decoding; they are a few bytes each.

Output rows match the `workbook_cells` table: `batch_id` (the file path),
`sheet`, `row_no` (1-based) and `cells` (texts by column, None for blank),
plus `sheet_index`, the sheet's 1-based position in the workbook.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatline.functions import spreadsheet
from vatline.sources.files import LOCK_PREFIX

SCANNED_ROW_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

SHEET_LIST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("sheet_index", T.IntegerType()),
        T.StructField("sheet", T.StringType()),
    ]
)

# Rows handed back to Spark per Arrow batch while decoding one file.
ROWS_PER_BATCH = 20_000


def read_spreadsheet_files(spark: SparkSession, paths: str | list[str], glob: str = "*.xls[xm]") -> DataFrame:
    """Spreadsheet files under `paths` (searched recursively), lock files left out.

    Columns of the `binaryFile` source: `path`, `modificationTime`, `length`
    and `content`.  Lock files are dropped by their path, so they are
    never decoded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return files.where(~F.col("path").contains(f"/{LOCK_PREFIX}"))


def _decode_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = SCANNED_ROW_SCHEMA.fieldNames()
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            chunk = []
            for index, sheet, row_no, cells in spreadsheet.read_workbook(bytes(content)):
                chunk.append((path, index, sheet, row_no, cells))
                if len(chunk) >= ROWS_PER_BATCH:
                    yield pd.DataFrame(chunk, columns=columns)
                    chunk = []
            if chunk:
                yield pd.DataFrame(chunk, columns=columns)


def _decode_sheet_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (path, i, name)
            for path, content in zip(batch["path"], batch["content"])
            for i, name in enumerate(spreadsheet.list_sheets(bytes(content)), start=1)
        ]
        yield pd.DataFrame(rows, columns=SHEET_LIST_SCHEMA.fieldNames())


def _plain_paths(files: DataFrame) -> DataFrame:
    # Local files are named by plain path, as in folder listings.
    return files.select(F.regexp_replace(F.col("path"), r"^file:", "").alias("path"), "content")


def workbook_sheet_scan(files: DataFrame) -> DataFrame:
    """One row per sheet row of every file in `files` (`path`, `content`)."""
    return _plain_paths(files).mapInPandas(_decode_rows, SCANNED_ROW_SCHEMA)


def workbook_sheets(files: DataFrame) -> DataFrame:
    """Every sheet of every file, empty sheets included, with its position."""
    return _plain_paths(files).mapInPandas(_decode_sheet_names, SHEET_LIST_SCHEMA)


def as_workbook_cells(scanned: DataFrame) -> DataFrame:
    """Scanned rows in the column layout of the `workbook_cells` table."""
    return scanned.select("batch_id", "sheet", "row_no", "cells")
