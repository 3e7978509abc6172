"""Invoices of all of a shop's workbooks packed into upload files.

The invoicing system takes files of limited length and needs every invoice
whole in one file, with a number that no other invoice of the shop has.
Invoices are taken in order, and each one starts a new file if the current one
has no room for it, so where a file starts depends on all invoices before it.
To pack a large shop in parallel, its invoices are cut into runs.  Each run is
first packed from every possible start, which gives a short table from "lines in
the file when the run begins" to "lines in the file when it ends"; following
these tables from run to run tells how each one really begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatline.schemas import INVOICE_COLUMN_NAMES
from vatline.session import stored

# Lines that the invoice template has room for.
MAX_LINES = 9990
FIRST_ROW = 11
# A run of invoices that one Python call packs has up to 2**16 of them, however large the shop.
RUN_BITS = 16
ORDERS_FOLDER = "/ecom_processed_data/"


def data_root(batch_id: F.Column) -> F.Column:
    """The shop's data folder: the workbook's path up to its folder of orders, or all of it without one."""
    return F.substring_index(batch_id, ORDERS_FOLDER, 1)


def _next_files(sizes: np.ndarray, max_lines: int) -> np.ndarray:
    """For a file that starts at each invoice, the invoice that starts the file after it."""
    ends = np.cumsum(sizes)
    full = np.searchsorted(ends, ends - sizes + max_lines, side="right")
    return np.maximum(full, np.arange(1, len(sizes) + 1))


def _run_table(run: pd.DataFrame, max_lines: int) -> pd.DataFrame:
    """One row: the run's size, and what follows from each invoice that may start its first new file."""
    sizes = run.sort_values("place")["n_lines"].to_numpy()
    ends = np.cumsum(sizes)
    following = _next_files(sizes, max_lines).tolist()
    files, last = [1] * len(sizes), list(range(len(sizes)))
    for k in range(len(sizes) - 1, -1, -1):
        if following[k] < len(sizes):
            files[k], last[k] = files[following[k]] + 1, last[following[k]]
    starts = int(np.searchsorted(ends, max_lines, side="right")) + 1
    last = np.array(last[:starts])
    return pd.DataFrame([(run["data_root"].iloc[0], run["run"].iloc[0], len(sizes), ends[-1], ends[:starts], files[:starts],
                          ends[-1] - ends[last] + sizes[last])],
                        columns=["data_root", "run", "n_invoices", "n_lines", "ends", "files", "left"])


def _follow(batches: Iterator[pd.DataFrame], max_lines: int) -> Iterator[pd.DataFrame]:
    """How each run begins: invoices and files before it, and lines in the current file.  Reads runs in order."""
    root = None
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.data_root != root:
                # A full file before the first invoice makes it start file 1.
                root, invoices, files, used = row.data_root, 0, 0, max_lines
            out.append((root, row.run, invoices, files, used))
            start = int(np.searchsorted(row.ends, max_lines - used, side="right"))
            invoices += row.n_invoices
            if start < len(row.ends):
                files, used = files + int(row.files[start]), int(row.left[start])
            else:
                used += row.n_lines
        yield pd.DataFrame(out, columns=["data_root", "run", "invoices_before", "files_before", "used"])


def _pack(run: pd.DataFrame, max_lines: int) -> pd.DataFrame:
    """Number a run's invoices and give each its file and first row."""
    run = run.sort_values("place")
    sizes = run["n_lines"].to_numpy()
    before = np.cumsum(sizes) - sizes
    following = _next_files(sizes, max_lines)
    used = int(run["used"].iloc[0])
    starts = np.zeros(len(sizes), bool)
    at = int(np.searchsorted(before + sizes, max_lines - used, side="right"))
    while at < len(sizes):
        starts[at] = True
        at = int(following[at])
    file = np.cumsum(starts)
    # Lines before each file of the run; the file that was open when the run began started `used` lines earlier.
    opened = np.concatenate([[-used], before[starts]])
    return pd.DataFrame({
        "data_root": run["data_root"], "file_no": run["files_before"] + file,
        "upload_group": run["invoices_before"] + np.arange(1, len(sizes) + 1), "batch_id": run["batch_id"],
        "order_group": run["order_group"], "first_row": FIRST_ROW + before - opened[file], "n_lines": sizes,
        "layout_row": run["layout_row"]})


def upload_files(layout: DataFrame, max_lines: int = MAX_LINES) -> DataFrame:
    """The upload file, new number and first sheet row of every invoice of `invoice_layout` output.

    An invoice is all lines of one (`batch_id`, `order_group`); a null
    `order_group` is an invoice of its own, the last of its workbook.  A shop's
    (`data_root`) invoices are numbered 1, 2, ... (`upload_group`) by workbook,
    then invoice number, and fill files of up to `max_lines` lines in that
    order; a longer invoice has a file of its own.  `layout_row` is the
    invoice's first row in its workbook's own layout.
    """
    if max_lines < 1:
        raise ValueError("an upload file needs room for at least one line")
    order = [F.col("data_root"), F.col("batch_id"), F.col("order_group").asc_nulls_last()]
    invoices = (
        layout.groupBy("batch_id", "order_group").agg(F.count(F.lit(1)).alias("n_lines"), F.min("sheet_row").alias("layout_row"))
        .withColumn("data_root", data_root(F.col("batch_id")))
        # Sorted ranges are cut into runs of up to 2**RUN_BITS invoices.  Storing them fixes where they are cut.
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id()).withColumn("run", F.shiftright("place", RUN_BITS))
    )
    invoices = stored(invoices, "shop-invoices")
    tables = invoices.select("data_root", "run", "place", "n_lines").groupBy("data_root", "run").applyInPandas(
        lambda run: _run_table(run, max_lines), "data_root string, run long, n_invoices long, n_lines long, "
        "ends array<long>, files array<long>, left array<long>")
    begins = tables.repartition("data_root").sortWithinPartitions("data_root", "run").mapInPandas(
        partial(_follow, max_lines=max_lines),
        "data_root string, run long, invoices_before long, files_before long, used long")
    return invoices.join(begins, ["data_root", "run"]).groupBy("data_root", "run").applyInPandas(
        lambda run: _pack(run, max_lines), "data_root string, file_no long, upload_group long, batch_id string, "
        "order_group long, first_row long, n_lines long, layout_row long")


def upload_id(root: F.Column, file_no: F.Column) -> F.Column:
    return F.concat(root, F.lit("/upload-"), file_no.cast("string"))


def upload_layout(layout: DataFrame, uploads: DataFrame) -> DataFrame:
    """The lines of `layout` at their place in the upload files, with the invoice's new number as `order_group`.

    `batch_id` names the upload file.
    """
    places = uploads.select(
        F.col("batch_id").alias("workbook"), F.col("order_group").alias("workbook_group"), "upload_group",
        upload_id(F.col("data_root"), F.col("file_no")).alias("upload"), (F.col("first_row") - F.col("layout_row")).alias("shift"))
    same = (F.col("batch_id") == F.col("workbook")) & F.col("order_group").eqNullSafe(F.col("workbook_group"))
    fields = [F.col("upload_group").alias(name) if name == "order_group" else F.col(name) for name in INVOICE_COLUMN_NAMES]
    return layout.join(places, same).select(
        F.col("upload").alias("batch_id"), (F.col("sheet_row") + F.col("shift")).alias("sheet_row"), *fields)


def upload_titles(template: DataFrame, uploads: DataFrame) -> DataFrame:
    """The rows above the lines of each upload file: those of its shop's template, whose old lines are left out."""
    titles = template.where(F.col("row_no") < FIRST_ROW).groupBy("data_root", "row_no").agg(F.min("cells").alias("cells"))
    files = uploads.select("data_root", "file_no").distinct()
    return files.join(titles, "data_root").select(
        upload_id(F.col("data_root"), F.col("file_no")).alias("batch_id"), F.col("row_no").alias("sheet_row"), "cells")
