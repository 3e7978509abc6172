"""The whole run over a shop data folder of real spreadsheet files writes
the same invoice lines as the library computes from the decoded tables."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from tests.compare import canon
from vatline.config import InvoiceConfig
from vatline.functions import spreadsheet
from vatline.operators import cleaning, invoice
from vatline.plans.job import JobPaths, load_order_workbooks, run_invoice_job_on_folder
from vatline.sinks.tables import read_invoice_table
from vatline.sources import cells as cell_source
from vatline.sources import tables


def _build_data_folder(spark, odd_root: str) -> tuple[str, dict[str, str]]:
    root = tempfile.mkdtemp(prefix="shop-")
    for sub in ("ecom_processed_data", "invoice_template", "product_data"):
        os.makedirs(f"{root}/{sub}")
    sheets: dict[str, dict[str, list]] = defaultdict(lambda: defaultdict(list))
    for r in tables.workbook_cells(spark, odd_root).collect():
        sheets[r.batch_id][r.sheet].append((r.row_no, list(r.cells)))
    names = {}
    for i, (batch, by_sheet) in enumerate(sorted(sheets.items())):
        path = f"{root}/ecom_processed_data/{i:03d}-{batch.rsplit('/', 1)[-1]}"
        ordered = sorted(by_sheet.items(), key=lambda kv: (kv[0] != "GHEPSP", kv[0]))
        with open(path, "wb") as f:
            f.write(spreadsheet.write_workbook([(name, sorted(rows)) for name, rows in ordered], macro_enabled=True))
        names[path] = batch
    # Made-up files: an editor lock file and a template that is never read.
    with open(f"{root}/ecom_processed_data/~$000-open.xlsm", "wb") as f:
        f.write(b"made-up lock file")
    with open(f"{root}/invoice_template/mau_hoa_don.xls", "wb") as f:
        f.write(b"made-up template")
    catalog = cleaning.clean_products(tables.catalog(spark, odd_root)).collect()
    rows = [(1, ["item_code", "item_name", "item_unit", "tax_ratio"])]
    rows += [(i, [r.item_code, r.item_name, r.item_unit, r.tax_ratio]) for i, r in enumerate(catalog, start=2)]
    with open(f"{root}/product_data/catalog.xlsx", "wb") as f:
        f.write(spreadsheet.write_workbook([("Sheet1", rows)]))
    return root, names


def test_folder_run_matches_table_computation(spark, odd_root):
    root, names = _build_data_folder(spark, odd_root)
    out = tempfile.mkdtemp(prefix="run-")
    paths = JobPaths(f"{out}/invoices", f"{out}/missing")
    summary = run_invoice_job_on_folder(spark, root, paths).collect()
    assert {r.batch_id for r in summary} == set(names)

    # Expected: the invoice lines of the same workbooks from the cell table.
    config = InvoiceConfig()
    cells = tables.workbook_cells(spark, odd_root)
    cells = cells.join(cell_source.workbook_checks(cells, config).where("usable"), "batch_id", "left_semi")
    expected_lines = invoice.invoice_lines(
        cell_source.order_lines_from_cells(cells, config),
        cell_source.sku_discounts_from_cells(cells, config),
        cleaning.clean_products(tables.catalog(spark, odd_root)),
        config,
    )
    expected = canon(tuple(r) for r in expected_lines.collect())
    to_batch = F.create_map(*[x for p, b in names.items() for x in (F.lit(p), F.lit(b))])
    written = read_invoice_table(spark, paths.invoice_table).drop("written_at").withColumn(
        "batch_id", to_batch[F.col("batch_id")]
    )
    assert canon(tuple(r) for r in written.collect()) == expected
    assert sum(r.n_invoice_lines for r in summary) == sum(expected.values())


def test_first_only_takes_one_accepted_workbook(spark, odd_root):
    root, names = _build_data_folder(spark, odd_root)
    lines, discounts, checks = load_order_workbooks(spark, f"{root}/ecom_processed_data", first_only=True)
    accepted = sorted(r.batch_id for r in checks.collect() if not r.missing_sheets)
    assert accepted
    assert {r.batch_id for r in lines.select("batch_id").distinct().collect()} <= {accepted[0]}
    assert {r.batch_id for r in discounts.select("batch_id").distinct().collect()} <= {accepted[0]}
