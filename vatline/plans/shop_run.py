"""The run over many shop folders that delivers invoices as spreadsheets.

A shop folder that lacks a required input is skipped and reported; the others
go on.  Within a folder, each order workbook is checked by itself: one with
any fault is set aside whole and reported with all its faults, and keeps the
spreadsheet delivered earlier.  Every other workbook with order lines gets one
new spreadsheet.  All folders are handled in the same Spark jobs, so a run
over thousands of shops takes no more jobs than a run over one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatline.config import InvoiceConfig
from vatline.operators import audits, cleaning, invoice, uploads
from vatline.operators.pricing import priced_lines_detail
from vatline.session import stored
from vatline.sinks import spreadsheets as spreadsheet_sinks
from vatline.sinks import tables as sinks
from vatline.sources import cells as cell_source
from vatline.sources import files as file_source


@dataclass(frozen=True)
class Deliveries:
    """Where a run writes.

    `spreadsheets` must be a folder mounted on every executor; the reports are
    Parquet tables and may lie anywhere Spark can write.
    """

    spreadsheets: str
    failed_inputs: str
    workbook_report: str
    missing_products: str


def workbook_problems(files: DataFrame, cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Every listed order workbook with what keeps it from being invoiced.

    One row per workbook (`batch_id` = path), lock files left out: `data_root`
    and `problems`, all that apply in this order: 'folder' (a required input
    of its shop folder is missing or repeated), 'sheet' (a required sheet is
    absent, as both are without any cells), 'number' (a malformed number in the
    matching sheet), 'header' (a discount header is absent), 'discount' (a
    discount that is not a number).  Reads the cells twice.
    """
    failed = file_source.failed_roots(file_source.input_manifest_audit(files)).withColumn("failed", F.lit(True))
    workbooks = file_source.workbook_discovery(files).where(~F.col("is_lock")).select(
        F.col("path").alias("batch_id"), "data_root").distinct()
    listed = cells.join(workbooks.select("batch_id"), "batch_id", "left_semi")
    problems = F.array(
        F.when(F.col("failed"), F.lit("folder")),
        F.when(F.col("missing_sheets").isNull() | (F.size("missing_sheets") > 0), F.lit("sheet")),
        F.when(F.col("bad_numbers") > 0, F.lit("number")),
        F.when(F.size("missing_headers") > 0, F.lit("header")),
        F.when(F.col("bad_discounts") > 0, F.lit("discount")),
    )
    return (
        workbooks.join(failed, "data_root", "left")
        .join(cell_source.workbook_checks(listed, config), "batch_id", "left")
        .select("batch_id", "data_root", F.array_compact(problems).alias("problems"))
    )


def _sound_lines(cells: DataFrame, problems: DataFrame, config: InvoiceConfig) -> tuple[DataFrame, DataFrame]:
    """Clean order lines and discounts of the workbooks without problems."""
    sound = cells.join(problems.where(F.size("problems") == 0).select("batch_id"), "batch_id", "left_semi")
    decoded = stored(cell_source.decoded_order_lines(sound, config), "decoded-lines")
    return stored(cleaning.clean_order_lines(decoded), "order-lines"), cell_source.sku_discounts_from_cells(sound, config)


def _invoice_detail(lines: DataFrame, discounts: DataFrame, products: DataFrame, config: InvoiceConfig) -> DataFrame:
    priced = stored(priced_lines_detail(lines, products, config), "priced-lines")
    return stored(invoice.priced_invoice_detail(priced, discounts, config), "invoice-lines")


def _with_line_counts(problems: DataFrame, lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_lines"))
    return problems.join(counts, "batch_id", "left").fillna(0, ["n_lines"]).select("batch_id", "data_root", "problems", "n_lines")


def workbook_run_report(
    files: DataFrame, cells: DataFrame, catalog: DataFrame, config: InvoiceConfig | None = None
) -> DataFrame:
    """What a run would do with each order workbook, without delivering anything.

    The `workbook_problems` of every workbook and `n_lines`, the number of its
    invoice lines: 0 with a problem, and for a sound workbook without order
    lines.
    """
    config = config or InvoiceConfig()
    problems = stored(workbook_problems(files, cells, config), "workbook-problems")
    lines, discounts = _sound_lines(cells, problems, config)
    return _with_line_counts(problems, _invoice_detail(lines, discounts, cleaning.clean_products(catalog), config))


def run_shop_folders(
    files: DataFrame, cells: DataFrame, catalog: DataFrame, paths: Deliveries, config: InvoiceConfig | None = None
) -> DataFrame:
    """Invoice all shop folders of a listing and deliver one spreadsheet per workbook.

    `files` lists the folders, `cells` holds the decoded workbooks (cells of
    unlisted ones are ignored) and `catalog` serves all shops.  Writes

    - every failed role of the skipped folders (`failed_inputs`),
    - the missing-product report, empty or not (`missing_products`),
    - the spreadsheets: lines from sheet row 11, each file replaced whole, so
      no line of an earlier delivery is left in it; workbooks without new
      lines keep theirs,
    - each workbook's problems and number of delivered lines
      (`workbook_report`), where 'size' marks an invoice with more lines than a
      sheet can hold.

    Returns the delivered lines: `batch_id`, `sheet_row` and the 17 invoice
    fields.  A workbook's lines do not depend on any other workbook.
    """
    config = config or InvoiceConfig()
    sinks.write_report(file_source.input_manifest_audit(files).where(~F.col("ok")), paths.failed_inputs)
    problems = stored(workbook_problems(files, cells, config), "workbook-problems")
    lines, discounts = _sound_lines(cells, problems, config)
    products = cleaning.clean_products(catalog)
    sinks.write_report(audits.missing_products(lines, products), paths.missing_products)

    layout = stored(invoice.invoice_layout(_invoice_detail(lines, discounts, products, config)), "invoice-layout")
    too_long = layout.groupBy("batch_id").agg(F.max("sheet_row").alias("last")).where(F.col("last") > config.last_sheet_row)
    layout = layout.join(too_long, "batch_id", "left_anti")
    written = spreadsheet_sinks.deliver_invoice_workbooks(layout, paths.spreadsheets, config)
    # Storing the list of files writes them, once.
    delivered = layout.join(stored(written, "delivered-files").select("batch_id"), "batch_id", "left_semi")

    size = F.when(F.col("last").isNotNull(), F.array(F.lit("size"))).otherwise(F.array().cast("array<string>"))
    reported = problems.join(too_long, "batch_id", "left").withColumn("problems", F.concat("problems", size))
    sinks.write_report(_with_line_counts(reported, delivered), paths.workbook_report)
    return delivered


def deliver_upload_files(
    layout: DataFrame, template: DataFrame, folder: str, max_lines: int = uploads.MAX_LINES, config: InvoiceConfig | None = None
) -> DataFrame:
    """Combine the laid-out invoices of each shop's workbooks into upload files and write these.

    `template` holds the rows of each shop's invoice template (`data_root`,
    `row_no`, `cells`); a shop without one gets files without titles.  `folder`
    must be mounted on every executor, and new for each run: files that a
    shorter run does not replace would be uploaded again.  Returns one row per
    invoice, with its file (see `uploads.upload_files`).  An invoice longer
    than a sheet gets its row, but no file.
    """
    layout = stored(layout, "invoice-layout")
    placed = stored(uploads.upload_files(layout, max_lines), "upload-files")
    lines = stored(uploads.upload_layout(layout, placed), "upload-layout")
    written = spreadsheet_sinks.deliver_invoice_workbooks(lines, folder, config, titles=uploads.upload_titles(template, placed))
    # Storing the list of files writes them, once.
    stored(written, "delivered-files")
    return placed.drop("layout_row")
