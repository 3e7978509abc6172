"""Named jobs over a data root of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(`shop_order_lines`, `seller_discounts`, `catalog_items`, ...) and returns a
DataFrame.  Nothing is collected to the Spark driver.  Jobs that read the
priced lines in several places store them once in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatline.config import InvoiceConfig
from vatline.operators import audits, cleaning, controls, deliveries, invoice, matching, pricing, reports, uploads, vouchers
from vatline.plans import shop_run
from vatline.sinks import spreadsheets as spreadsheet_sinks
from vatline.sinks import tables as sinks
from vatline.session import scratch_path, stored
from vatline.sources import catalogs, cells, files, tables
from vatline.streaming.invoice_stream import StreamPaths, read_stream_output, start_invoice_stream


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_order_lines(tables.order_lines(spark, root))


def clean_discounts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_sku_discounts(tables.seller_discounts(spark, root))


def clean_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_products(tables.catalog(spark, root))


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with stripped keys and every blank filled from above."""
    return clean_lines(spark, root)


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalog's four invoice fields, row for row."""
    return clean_catalog(spark, root)


def priced_lines(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """Every order line matched to the catalog, numbered and priced."""
    return pricing.priced_lines(clean_lines(spark, root), clean_catalog(spark, root), config)


def line_discount_shares(spark: SparkSession, root: str) -> DataFrame:
    """How each SKU discount is spread over the SKU's lines."""
    priced = pricing.priced_lines_detail(clean_lines(spark, root), clean_catalog(spark, root))
    return vouchers.line_discount_shares(priced, clean_discounts(spark, root))


def voucher_lines(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """One voucher line per invoice and VAT rate."""
    priced = pricing.priced_lines_detail(clean_lines(spark, root), clean_catalog(spark, root), config)
    return vouchers.voucher_lines(vouchers.line_discount_shares(priced, clean_discounts(spark, root)), config)


def invoice_detail(
    spark: SparkSession, root: str, config: InvoiceConfig | None = None, lines: DataFrame | None = None
) -> DataFrame:
    lines = clean_lines(spark, root) if lines is None else lines
    priced = stored(pricing.priced_lines_detail(lines, clean_catalog(spark, root), config), "priced-lines")
    return invoice.priced_invoice_detail(priced, clean_discounts(spark, root), config)


def invoice_lines(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """The 17-column invoice lines of every workbook, in written order."""
    return invoice.in_written_order(invoice_detail(spark, root, config))


def invoice_layout(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """Invoice lines with their sheet row, numbered from row 11 per workbook."""
    return invoice.invoice_layout(stored(invoice_detail(spark, root, config), "invoice-lines"))


def invoice_workbook_export(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """Each workbook's laid-out invoice as a new spreadsheet file.

    One row per workbook: `batch_id`, `file_name`, `n_lines` and the file's
    bytes in `content`; `sinks.spreadsheets.write_workbook_files` writes
    them out.
    """
    layout = stored(invoice_layout(spark, root, config), "invoice-layout")
    return spreadsheet_sinks.render_invoice_workbooks(layout, config)


# Workbook cells and folder listings.


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return tables.workbook_cells(spark, root)


def required_sheet_gate(spark: SparkSession, root: str) -> DataFrame:
    """Each workbook accepted or rejected by its required sheets."""
    return cells.required_sheet_gate(_cells(spark, root))


def first_valid_batch(spark: SparkSession, root: str) -> DataFrame:
    """The first accepted workbook, the only one a single-workbook run reads."""
    return cells.first_valid_batch(cells.required_sheet_gate(_cells(spark, root)))


def numeric_cell_violations(spark: SparkSession, root: str) -> DataFrame:
    """Matching-sheet cells that should hold numbers but do not."""
    return cells.numeric_cell_violations(_cells(spark, root))


def discount_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Absent discount headers of each source sheet."""
    return cells.discount_header_check(_cells(spark, root))


def discount_cell_violations(spark: SparkSession, root: str) -> DataFrame:
    """Source-sheet discount cells that are not numbers."""
    return cells.discount_cell_violations(_cells(spark, root))


def order_lines_from_cells(spark: SparkSession, root: str) -> DataFrame:
    """Typed, filled order lines decoded from matching-sheet cells.

    The decoded rows are stored, since the fill-down reads them twice.
    """
    return cleaning.clean_order_lines(stored(cells.decoded_order_lines(_cells(spark, root)), "decoded-lines"))


def sku_discounts_from_cells(spark: SparkSession, root: str) -> DataFrame:
    """Seller discounts decoded from source-sheet cells by header text."""
    return cells.sku_discounts_from_cells(_cells(spark, root))


def workbook_sheet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sheets of each decoded workbook with their row counts."""
    return cells.workbook_sheet_counts(_cells(spark, root))


def workbook_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Order workbooks in each data folder listing, lock files flagged."""
    return files.workbook_discovery(tables.workbook_files(spark, root))


def input_manifest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Required input files of every data folder, counted and checked."""
    return files.input_manifest_audit(tables.workbook_files(spark, root))


def shop_folder_run(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """Invoice lines delivered by a run over all shop folders.

    The spreadsheets and reports go to a new folder under the session's
    checkpoint folder, which must be mounted on every executor.
    """
    out = scratch_path(spark, "shop-folders")
    paths = shop_run.Deliveries(f"{out}/invoices", f"{out}/failed_inputs", f"{out}/workbooks", f"{out}/missing_products")
    return shop_run.run_shop_folders(
        tables.workbook_files(spark, root), _cells(spark, root), tables.catalog(spark, root), paths, config)


def workbook_run_report(spark: SparkSession, root: str) -> DataFrame:
    """What such a run does with each order workbook: lines invoiced, or every fault."""
    return shop_run.workbook_run_report(tables.workbook_files(spark, root), _cells(spark, root), tables.catalog(spark, root))


def shop_upload_files(
    spark: SparkSession, root: str, max_lines: int = uploads.MAX_LINES, config: InvoiceConfig | None = None
) -> DataFrame:
    """Every invoice with its place in the files that its shop uploads.

    The files go to a new folder under the session's checkpoint folder, which
    must be mounted on every executor.
    """
    return shop_run.deliver_upload_files(
        invoice_layout(spark, root, config), tables.invoice_templates(spark, root), scratch_path(spark, "upload-files"),
        max_lines, config)


# Catalogs that shops deliver as spreadsheet files.


def _scanned_catalogs(spark: SparkSession, root: str) -> DataFrame:
    return stored(catalogs.scan_catalog_files(tables.catalog_files(spark, root)), "catalog-rows")


def shop_catalogs(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of all sound catalog files."""
    return catalogs.shop_catalogs(_scanned_catalogs(spark, root))


def catalog_file_faults(spark: SparkSession, root: str) -> DataFrame:
    """Catalog files that were set aside, each with its fault."""
    return catalogs.catalog_file_faults(_scanned_catalogs(spark, root))


def shop_rate_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Items that the shops' catalogs tax at different rates, with the files that say so."""
    return catalogs.shop_rate_conflicts(shop_catalogs(spark, root))


# Checks of the inputs.


def missing_products(spark: SparkSession, root: str) -> DataFrame:
    """Items sold whose code is not in the catalog, with the sheet's name."""
    return audits.missing_products(clean_lines(spark, root), clean_catalog(spark, root))


def missing_product_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of rows of the missing-product report."""
    return audits.missing_product_count(missing_products(spark, root))


def bundle_value_check(spark: SparkSession, root: str) -> DataFrame:
    """SKUs whose catalog items do not add up to the SKU's sold value."""
    return audits.bundle_value_check(clean_lines(spark, root))


def unrated_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales invoiced without VAT, per workbook and cause."""
    priced = pricing.priced_lines_detail(clean_lines(spark, root), clean_catalog(spark, root))
    return audits.unrated_sales(priced)


def daily_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lines and gross value per order day."""
    return audits.daily_orders(clean_lines(spark, root))


def stale_invoice_batches(spark: SparkSession, root: str) -> DataFrame:
    """Issued invoice batches whose workbook is no longer delivered."""
    return audits.stale_invoice_batches(tables.prior_invoices(spark, root), tables.order_lines(spark, root))


def unmatched_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Seller discount rows that reach no order line."""
    return audits.unmatched_discounts(tables.seller_discounts(spark, root), clean_lines(spark, root))


def repeated_discount_rows(spark: SparkSession, root: str) -> DataFrame:
    """SKUs with several discount rows: their sum against the mean spread."""
    return audits.repeated_discount_rows(tables.seller_discounts(spark, root))


def discount_over_value(spark: SparkSession, root: str) -> DataFrame:
    """SKUs whose allocated seller discount exceeds their gross line value."""
    return audits.discount_over_value(clean_lines(spark, root), clean_discounts(spark, root))


def invoice_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of invoice numbers missing inside each workbook's numbering."""
    return audits.invoice_number_gaps(clean_lines(spark, root))


def early_dated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders dated a week or more before the week their workbook covers."""
    return audits.early_dated_orders(clean_lines(spark, root))


def catalog_issues(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows that will distort invoices."""
    return audits.catalog_issues(tables.catalog(spark, root))


def repeated_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines pasted twice or more into a sheet."""
    return audits.repeated_order_lines(clean_lines(spark, root))


def redelivered_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks delivered again under another file name."""
    return audits.redelivered_workbooks(tables.order_lines(spark, root))


def padded_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored key values with surrounding white space."""
    return audits.padded_keys(
        tables.order_lines(spark, root), tables.seller_discounts(spark, root), tables.catalog(spark, root)
    )


def shared_invoice_groups(spark: SparkSession, root: str) -> DataFrame:
    """Invoice numbers holding more than one order."""
    return audits.shared_invoice_groups(clean_lines(spark, root))


def blank_order_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fully blank rows inside order sheets."""
    return audits.blank_order_rows(tables.order_lines(spark, root))


def missing_product_candidates(
    spark: SparkSession, root: str, min_similarity: float = matching.MIN_SIMILARITY
) -> DataFrame:
    """Catalog items with the most similar name for each item whose code is not in the catalog."""
    return matching.missing_product_candidates(missing_products(spark, root), clean_catalog(spark, root), min_similarity)


def orders_in_several_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Orders that each of two or more workbooks would invoice."""
    return deliveries.orders_in_several_workbooks(clean_lines(spark, root))


def overlapping_workbooks(spark: SparkSession, root: str, min_share: float = deliveries.MIN_SHARE) -> DataFrame:
    """Pairs of workbooks that share most of their orders, such as a corrected redelivery."""
    return deliveries.overlapping_workbooks(clean_lines(spark, root), min_share)


def price_outliers(spark: SparkSession, root: str, factor: float = controls.PRICE_FACTOR) -> DataFrame:
    """Order lines priced far from their item's usual price."""
    return controls.price_outliers(stored(clean_lines(spark, root), "order-lines"), factor)


# Reports over invoice lines.


def lost_discounts(spark: SparkSession, root: str) -> DataFrame:
    """Discount money that no voucher line carries."""
    priced = pricing.priced_lines_detail(clean_lines(spark, root), clean_catalog(spark, root))
    shares = vouchers.line_discount_shares(priced, clean_discounts(spark, root))
    return reports.lost_discounts(shares, vouchers.voucher_lines(shares))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Goods, deductions and amount payable per invoice."""
    return reports.invoice_totals(invoice_detail(spark, root))


def batch_invoice_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run summary per workbook."""
    return reports.batch_invoice_summary(invoice_detail(spark, root))


def vat_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Net sales and output VAT per month and rate."""
    lines = stored(clean_lines(spark, root), "order-lines")
    return reports.vat_by_month(invoice_detail(spark, root, lines=lines), lines)


def issued_vat_by_rate(spark: SparkSession, root: str) -> DataFrame:
    """VAT already issued per workbook and rate."""
    return reports.issued_vat_by_rate(tables.prior_invoices(spark, root))


def top_items_by_net_sales(spark: SparkSession, root: str) -> DataFrame:
    """The twenty items with the largest net invoiced value."""
    return reports.top_items_by_net_sales(invoice_detail(spark, root))


def invoice_rerun_diff(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """New invoice lines of each workbook compared with those already issued."""
    return reports.invoice_rerun_diff(tables.prior_invoices(spark, root), invoice_detail(spark, root, config))


def invoice_line_changes(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """Every line that the new invoices add, remove or change in those already issued."""
    return controls.invoice_line_changes(tables.prior_invoices(spark, root), invoice_detail(spark, root, config))


def order_value_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Goods value invoiced against the order value the shop recorded, per invoice."""
    lines = stored(clean_lines(spark, root), "order-lines")
    return controls.order_value_reconciliation(lines, pricing.priced_lines_detail(lines, clean_catalog(spark, root)))


def voucher_remainders(spark: SparkSession, root: str) -> DataFrame:
    """What rounding changes in each invoice's discount, and whole amounts that add up to it."""
    return controls.voucher_remainders(stored(line_discount_shares(spark, root), "discount-shares"))


def run_row_balance(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """Order lines of a run against the invoice lines that it wrote, per workbook."""
    lines = stored(clean_lines(spark, root), "order-lines")
    written = stored(invoice_detail(spark, root, config, lines=lines), "invoice-lines")
    return controls.run_row_balance(lines, clean_catalog(spark, root), written)


def returned_sales(spark: SparkSession, root: str) -> DataFrame:
    """Goods still invoiced although their order was cancelled or returned."""
    priced = stored(pricing.priced_lines_detail(clean_lines(spark, root), clean_catalog(spark, root)), "priced-lines")
    shares = stored(vouchers.line_discount_shares(priced, clean_discounts(spark, root)), "discount-shares")
    return controls.returned_sales(tables.seller_discounts(spark, root), priced, shares)


def invoice_upsert(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """The invoice table after a run: rerun workbooks replaced whole.

    New lines are stamped with the run's time; earlier lines of workbooks
    without new lines are kept.  `sinks.tables.upsert_invoice_lines` writes
    the same result into a partitioned table.
    """
    new_lines = sinks.stamp_written_at(invoice_lines(spark, root, config))
    return sinks.merged_invoice_table(tables.prior_invoices(spark, root), new_lines)


def invoice_stream(spark: SparkSession, root: str, config: InvoiceConfig | None = None) -> DataFrame:
    """Invoice lines kept by the streaming job after all order lines arrived.

    Streams the order-line files, keeping progress and staged rows in a new
    folder under the session's checkpoint folder, runs until every file
    present is processed, and reads the per-workbook output back.
    """
    out = scratch_path(spark, "invoice-stream")
    paths = StreamPaths(checkpoint=f"{out}/checkpoint", staging=f"{out}/staging", output=f"{out}/output")
    query = start_invoice_stream(
        spark, tables.table_glob(root, tables.ORDER_LINES), clean_discounts(spark, root), clean_catalog(spark, root),
        paths, config,
    )
    query.awaitTermination()
    return read_stream_output(spark, paths.output)
