"""Invoices delivered as spreadsheet files, one new file per workbook.

Each workbook's laid-out invoice lines are rendered into the first sheet of
a new spreadsheet.  The lines are partitioned by workbook and sorted by sheet
row; a task writes them row by row, so it holds one compressed file, never a
workbook's lines.  A workbook with more lines than a sheet can hold gets no
file and is named in the result; the others are not affected.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatline.config import InvoiceConfig
from vatline.functions import spreadsheet

RENDERED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        # NULL for a workbook with more lines than a sheet can hold.
        T.StructField("content", T.BinaryType()),
    ]
)

WRITTEN_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
    ]
)


def invoice_file_name(batch_id: F.Column) -> F.Column:
    """`<workbook name without extension>-<hash of its path>.xlsx`.

    The hash keeps names apart when two data folders hold workbooks of the
    same name.
    """
    base = F.element_at(F.split(batch_id, "/"), -1)
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    return F.concat(stem, F.lit("-"), F.lower(F.hex(F.xxhash64(batch_id))), F.lit(".xlsx"))


def _workbook_files(
    layout: DataFrame, config: InvoiceConfig, sheet_name: str, header_rows: Sequence[tuple[int, Sequence]], titles: DataFrame | None
) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]]:
    """The rows of all spreadsheets, dealt to tasks by workbook, and the function that makes a task's files of them.

    The function yields `RENDERED_SCHEMA` tuples.  Each workbook's rows begin
    with one that tells its size, so the lines need no join with the sizes.
    """
    columns = {position: name for name, position in config.grid_positions.items()}
    header = [(int(r), list(v)) for r, v in header_rows]
    width, last_sheet_row = config.grid_width, config.last_sheet_row

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        book = writer = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            xml = spreadsheet.rows_xml(batch["sheet_row"], {position: batch[name] for position, name in columns.items()})
            # Rows that are no invoice lines: a workbook's size, or titles.
            special = pc.indices_nonzero(pc.or_(batch["n_lines"].is_valid(), batch["cells"].is_valid())).to_pylist()
            done = 0
            for at in [*special, batch.num_rows]:
                if writer is not None and at > done:
                    writer.add_xml(xml.slice(done, at - done))
                done = at + 1
                if at == batch.num_rows:
                    break
                n_lines = batch["n_lines"][at].as_py()
                if n_lines is None:
                    if writer is not None:
                        writer.add(batch["sheet_row"][at].as_py(), batch["cells"][at].as_py()[:width])
                    continue
                if book is not None:
                    yield *book, None if writer is None else writer.finish()
                book = batch["batch_id"][at].as_py(), batch["file_name"][at].as_py(), n_lines
                last_row, writer = batch["last_row"][at].as_py(), None
                if last_row <= last_sheet_row:
                    writer = spreadsheet.SheetWriter(sheet_name, width, last_row)
                    for row_no, cells in header:
                        writer.add(row_no, cells)
        if book is not None:
            yield *book, None if writer is None else writer.finish()

    sizes = layout.where("batch_id IS NOT NULL").groupBy("batch_id").agg(
        F.max("sheet_row").cast("long").alias("last_row"), F.count(F.lit(1)).alias("n_lines"))
    sizes = sizes.withColumn("sheet_row", F.lit(0).cast("long")).withColumn("file_name", invoice_file_name(F.col("batch_id")))
    # What a sheet cannot hold is not written, so no task receives more than a sheet of one workbook.
    lines = layout.where(F.col("batch_id").isNotNull() & (F.col("sheet_row") <= last_sheet_row)).select(
        "batch_id", F.col("sheet_row").cast("long"), *columns.values())
    rows = lines.unionByName(sizes, allowMissingColumns=True)
    if titles is None:
        rows = rows.withColumn("cells", F.lit(None).cast("array<string>"))
    else:
        titles = titles.select("batch_id", F.col("sheet_row").cast("long"), "cells").join(sizes.select("batch_id"), "batch_id", "left_semi")
        rows = rows.unionByName(titles, allowMissingColumns=True)
    return rows.repartition("batch_id").sortWithinPartitions("batch_id", "sheet_row"), render


def render_invoice_workbooks(
    layout: DataFrame,
    config: InvoiceConfig | None = None,
    sheet_name: str = "Sheet1",
    header_rows: Sequence[tuple[int, Sequence]] = (),
    titles: DataFrame | None = None,
) -> DataFrame:
    """One spreadsheet per workbook from `invoice_layout` output.

    Each field goes to its grid column at its `sheet_row`; other cells stay
    blank.  Numbers are written as numbers and text as text.  `header_rows`
    (row number, values) are placed above the lines, e.g. a template's
    banner and column titles.  `titles` (`batch_id`, `sheet_row`, `cells`) does
    the same with texts of each workbook's own.  `content` is NULL for a
    workbook that does not fit into one sheet.  Reads `layout` twice.
    """
    rows, render = _workbook_files(layout, config or InvoiceConfig(), sheet_name, header_rows, titles)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in render(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(file, (pa.string(), pa.string(), pa.int64(), pa.binary()))],
                RENDERED_SCHEMA.fieldNames())

    return rows.mapInArrow(files, RENDERED_SCHEMA)


def deliver_invoice_workbooks(
    layout: DataFrame,
    folder: str,
    config: InvoiceConfig | None = None,
    sheet_name: str = "Sheet1",
    header_rows: Sequence[tuple[int, Sequence]] = (),
    titles: DataFrame | None = None,
) -> DataFrame:
    """Render each workbook as `render_invoice_workbooks` does and write it as `write_workbook_files` does.

    The task that renders a file writes it at once, so it holds one file at a
    time.  Lazy, and returns what was written.
    """
    folder = mounted_path(folder)
    rows, render = _workbook_files(layout, config or InvoiceConfig(), sheet_name, header_rows, titles)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, name, _, content in render(batches):
            if content is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch_id]), pa.array([_write_file(folder, name, content)]), pa.array([len(content)], pa.int64())],
                    WRITTEN_SCHEMA.fieldNames())

    return rows.mapInArrow(files, WRITTEN_SCHEMA)


def mounted_path(path: str) -> str:
    """A path as Python's file functions need it: `file:` URIs unwrapped.

    Other URI schemes (hdfs:, s3a:, ...) are refused, since plain Python
    cannot write there.
    """
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        raise ValueError(f"not a mounted file system path: {path}")
    return path


def _write_file(folder: str, name: str, content: bytes) -> str:
    """Write under a unique temporary name, then rename: a reader never sees half a file."""
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, name)
    partial = f"{target}.{uuid.uuid4().hex}.partial"
    with open(partial, "wb") as f:
        f.write(content)
    os.replace(partial, target)
    return target


def write_workbook_files(rendered: DataFrame, folder: str) -> DataFrame:
    """Write each rendered file into `folder`; returns what was written.

    The folder must be a file system path mounted on every executor.  Each
    file is written under a unique temporary name and then renamed, so a
    retried task replaces the file whole and a reader never sees half of
    it.  Rows without content write nothing and leave an earlier file alone.  Lazy: run an action on the result, e.g. `collect()`, to write.
    """
    folder = mounted_path(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(batch_id, _write_file(folder, name, bytes(content)), len(content))
                   for batch_id, name, content in zip(batch["batch_id"], batch["file_name"], batch["content"])]
            yield pd.DataFrame(out, columns=WRITTEN_SCHEMA.fieldNames())

    return rendered.where("content IS NOT NULL").select("batch_id", "file_name", "content").mapInPandas(write, WRITTEN_SCHEMA)
