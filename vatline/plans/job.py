"""The whole invoice run: data folders in, invoice table and reports out.

A run over many shop data folders at once:

1. check every data folder for its required files and skip the folders
   that fail (`input_manifest_audit`);
2. take the order workbooks of the remaining folders, never editor lock
   files, and keep those whose decoded cells hold both required sheets;
3. decode order lines and seller discounts from the cells of the workbooks
   that pass all checks; one with a malformed number, or whose discounts
   cannot be read, is set aside whole, since an invoice without its discounts
   would be wrong, and keeps its earlier invoice;
4. write the missing-product report, empty or not, and stop with an error
   after writing it when `fail_on_missing` is set and it has rows, before
   any invoice is written;
5. compute the invoice lines and merge them into the invoice table, one
   partition per workbook, replacing only the workbooks that got lines;
6. return one summary row per workbook.

The clean order lines feed the goods lines, the voucher lines and the
missing-product report, so they are checkpointed once into the shared
checkpoint folder: the fill-down runs once, and a lost executor does not
send the later steps back to the raw cells.  The invoice lines are computed
once too: the table write cuts the lineage and the summary reads the counts
back from the written table.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatline.config import InvoiceConfig
from vatline.operators import audits, cleaning, invoice
from vatline.session import scratch_root
from vatline.sinks import tables as sinks
from vatline.sources import cells as cell_source
from vatline.sources import files as file_source
from vatline.sources import spreadsheets


class MissingProductsError(RuntimeError):
    """Raised after the report is written when items are not in the catalog."""


@dataclass(frozen=True)
class JobPaths:
    """Where a run writes: the invoice table and the missing-product report."""

    invoice_table: str
    missing_report: str


def usable_workbooks(files: DataFrame) -> DataFrame:
    """Order workbooks (`batch_id` = path) of data folders that pass the audit.

    Lock files are dropped; folders lacking a required input are skipped.
    """
    failed = file_source.failed_roots(file_source.input_manifest_audit(files))
    return (
        file_source.workbook_discovery(files)
        .where(~F.col("is_lock"))
        .join(failed, "data_root", "left_anti")
        .select(F.col("path").alias("batch_id"), "data_root")
    )


def run_invoice_job(
    spark: SparkSession,
    files: DataFrame,
    cells: DataFrame,
    catalog: DataFrame,
    paths: JobPaths,
    config: InvoiceConfig | None = None,
    fail_on_missing: bool = False,
) -> DataFrame:
    """Run the whole invoice job and return its per-workbook summary.

    `files` is a folder listing, `cells` the decoded workbook cells and
    `catalog` the raw product catalog.  Writes the invoice table and the
    missing-product report at `paths`.  Summary columns: `batch_id`,
    `data_root`, `accepted` (both sheets present), `missing_sheets`,
    `missing_headers` (of the discount sheet), `bad_numbers` and
    `bad_discounts` (malformed cells), `n_invoice_lines` written and `status`.
    """
    config = config or InvoiceConfig()
    workbooks = usable_workbooks(files)
    run_cells = cells.join(workbooks.select("batch_id"), "batch_id", "left_semi")

    scratch_root(spark)
    checks = cell_source.workbook_checks(run_cells, config).checkpoint(eager=True)
    good_cells = run_cells.join(checks.where("usable").select("batch_id"), "batch_id", "left_semi")
    lines = cell_source.order_lines_from_cells(good_cells, config).checkpoint(eager=True)
    discounts = cell_source.sku_discounts_from_cells(good_cells, config)
    products = cleaning.clean_products(catalog)

    # The report comes first, so that a run stopped for missing items writes
    # the report but leaves the invoice table as it was.
    missing = audits.missing_products(lines, products)
    sinks.write_report(missing, paths.missing_report)
    if fail_on_missing:
        n_missing = spark.read.parquet(paths.missing_report).limit(1).count()
        if n_missing:
            raise MissingProductsError(f"items not in the catalog; see {paths.missing_report}")

    # One time for the run, with its zone, marks the lines that it wrote.
    run_time = datetime.datetime.now(datetime.timezone.utc)
    sinks.upsert_invoice_lines(
        invoice.invoice_lines(lines, discounts, products, config), paths.invoice_table, written_at=run_time)
    written = (
        sinks.read_invoice_table(spark, paths.invoice_table)
        .where(F.col("written_at") == F.lit(run_time))
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_invoice_lines"))
    )
    all_sheets = F.array(*[F.lit(s) for s in config.required_sheets])
    summary = (
        workbooks.join(checks, "batch_id", "left")
        .join(written, "batch_id", "left")
        .select(
            "batch_id",
            "data_root",
            (F.size(F.coalesce("missing_sheets", all_sheets)) == 0).alias("accepted"),
            F.coalesce("missing_sheets", all_sheets).alias("missing_sheets"),
            F.coalesce("missing_headers", F.array().cast("array<string>")).alias("missing_headers"),
            *[F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("bad_numbers", "bad_discounts", "n_invoice_lines")],
        )
    )
    status = (
        F.when(~F.col("accepted"), F.lit("rejected: missing sheets"))
        .when(F.size("missing_headers") > 0, F.lit("rejected: missing discount headers"))
        .when(F.col("bad_numbers") > 0, F.lit("rejected: malformed numbers"))
        .when(F.col("bad_discounts") > 0, F.lit("rejected: malformed discounts"))
        .when(F.col("n_invoice_lines") == 0, F.lit("no lines: earlier invoices kept"))
        .otherwise(F.lit("written"))
    )
    return summary.withColumn("status", status)


def decode_workbook_cells(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Decoded cells of spreadsheet files, parsed once.

    `files` come from `spreadsheets.read_spreadsheet_files`.  The cells are
    checkpointed into the shared checkpoint folder: the sheet gate, the
    number checks, the order lines and the discounts all read them, and
    decoding is the one costly Python step.
    """
    scratch_root(spark)
    return spreadsheets.as_workbook_cells(spreadsheets.workbook_sheet_scan(files)).checkpoint(eager=True)


def load_order_workbooks(
    spark: SparkSession,
    folder: str | list[str],
    config: InvoiceConfig | None = None,
    first_only: bool = False,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order workbook files under `folder` to (order lines, discounts, checks).

    Lock files are skipped.  `checks` tells for each workbook what is wrong
    (see `workbook_checks`; `usable` when nothing is).  Only usable workbooks
    give rows: one whose discounts cannot be read gives no order lines either,
    since an invoice without its discounts would be wrong.  With `first_only`,
    only the first workbook by path that has both sheets is used, as a
    single-workbook run would.
    """
    config = config or InvoiceConfig()
    cells = decode_workbook_cells(spark, spreadsheets.read_spreadsheet_files(spark, folder, "*.xlsm"))
    checks = cell_source.workbook_checks(cells, config).checkpoint(eager=True)
    usable = checks.where("usable")
    if first_only:
        gate = checks.select("batch_id", (F.size("missing_sheets") == 0).alias("accepted"))
        usable = usable.join(cell_source.first_valid_batch(gate), "batch_id", "left_semi")
    cells = cells.join(usable.select("batch_id"), "batch_id", "left_semi")
    return cell_source.order_lines_from_cells(cells, config), cell_source.sku_discounts_from_cells(cells, config), checks


def read_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """Products of the first sheet of every catalog file under `folder`."""
    files = spreadsheets.read_spreadsheet_files(spark, folder, "*.xlsx")
    first_sheets = spreadsheets.workbook_sheet_scan(files).where(F.col("sheet_index") == 1)
    return cell_source.products_from_cells(first_sheets)


def run_invoice_job_on_folder(
    spark: SparkSession,
    data_root: str,
    paths: JobPaths,
    config: InvoiceConfig | None = None,
    fail_on_missing: bool = False,
) -> DataFrame:
    """The whole run over one shop data folder of real files.

    `data_root` holds the order workbooks, the invoice template and the
    catalog in their usual subfolders.  The folder is listed and audited,
    the workbooks and the catalog files are decoded on executors, and the
    run continues as `run_invoice_job`.  A folder that fails the audit
    yields an empty summary and writes nothing but an empty report.
    """
    root = data_root.rstrip("/")
    listing = file_source.list_files(spark, root)
    audit = file_source.input_manifest_audit(listing)
    if file_source.failed_roots(audit).limit(1).count():
        cells = spark.createDataFrame([], "batch_id string, sheet string, row_no long, cells array<string>")
        catalog = spark.createDataFrame([], "item_code string, item_name string, item_unit string, tax_ratio double")
    else:
        orders = spreadsheets.read_spreadsheet_files(spark, f"{root}/{file_source.ORDERS_FOLDER}", "*.xlsm")
        cells = decode_workbook_cells(spark, orders)
        catalog = read_catalog_files(spark, f"{root}/{file_source.CATALOG_FOLDER}")
    return run_invoice_job(spark, listing, cells, catalog, paths, config, fail_on_missing)
