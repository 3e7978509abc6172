"""The run over many shop folders: what it skips, sets aside, delivers and keeps.  All orders are made up."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from vatline.config import InvoiceConfig
from vatline.functions import spreadsheet
from vatline.plans.shop_run import Deliveries, run_shop_folders
from vatline.schemas import SHEET_COLUMNS
from vatline.sinks.spreadsheets import invoice_file_name

HEADERS = ["Order ID", "SKU ID", "SKU Seller Discount"]


def order_row(group, order, code="A1", price="1080"):
    values = {"order_group": str(group), "order_id": order, "sku_id": "S", "item_code": code, "item_name": f"item {code}",
              "item_price": price, "item_quantity": "2", "quantity": "2"}
    return [values.get(name) for name, _ in SHEET_COLUMNS]


def workbook(path, orders, headers=HEADERS, discounts=(("o1", "S", "216"),)):
    cells = [(path, "GHEPSP", 10, ["header"]), *((path, "GHEPSP", 11 + k, row) for k, row in enumerate(orders))]
    return cells + [(path, "NGUON", 1, list(headers)), *((path, "NGUON", 2 + k, list(row)) for k, row in enumerate(discounts))]


def listing(shop, names, template=True):
    files = [(f"/{shop}/ecom_processed_data/{name}", "ecom_processed_data", name) for name in names]
    files.append((f"/{shop}/product_data/list.xlsx", "product_data", "list.xlsx"))
    return files + ([(f"/{shop}/invoice_template/form.xls", "invoice_template", "form.xls")] if template else [])


def run(spark, files, cells, out, config=None):
    catalog = spark.createDataFrame([("A1", "Thing", "pc", 0.08)], "item_code string, item_name string, item_unit string, tax_ratio double")
    paths = Deliveries(f"{out}/invoices", f"{out}/failed", f"{out}/workbooks", f"{out}/missing")
    delivered = run_shop_folders(
        spark.createDataFrame(files, "path string, folder string, file_name string"),
        spark.createDataFrame(cells, "batch_id string, sheet string, row_no long, cells array<string>"), catalog, paths, config).collect()
    report = {r.batch_id: (r.problems, r.n_lines) for r in spark.read.parquet(paths.workbook_report).collect()}
    return delivered, report, paths


def sheet(spark, paths, batch):
    name = spark.range(1).select(invoice_file_name(F.lit(batch))).first()[0]
    with open(os.path.join(paths.spreadsheets, name), "rb") as file:
        return {row_no: cells for _, _, row_no, cells in spreadsheet.read_workbook(file.read()) if any(cells)}


def test_faulty_folders_and_workbooks_do_not_stop_the_others(spark):
    out = tempfile.mkdtemp(prefix="shops-")
    good, second, faulty, empty, shut = (f"/good/ecom_processed_data/{n}.xlsm" for n in ("a", "b", "c", "d", "e"))
    bad = "/bad/ecom_processed_data/a.xlsm"
    files = listing("good", ["a.xlsm", "b.xlsm", "c.xlsm", "d.xlsm", "e.xlsm", "~$a.xlsm"]) + listing("bad", ["a.xlsm"], template=False)
    cells = (
        workbook(good, [order_row(1, "o1"), order_row(2, "o2"), order_row(2, "o3", code="B9")])
        + workbook(second, [order_row(1, "o1", price="0")], discounts=[])
        + workbook(faulty, [order_row(1, "o1", price="1,080")], headers=["Order ID", "sku", "SKU Seller Discount"], discounts=[("o1", "S", "x")])
        + workbook(empty, []) + workbook(bad, [order_row(1, "o1")]) + workbook("/unlisted/a.xlsm", [order_row(1, "o1")])
    )
    delivered, report, paths = run(spark, files, cells, out)
    assert report == {good: ([], 4), second: ([], 1), faulty: (["number", "header", "discount"], 0), empty: ([], 0),
                      shut: (["sheet"], 0), bad: (["folder"], 0)}
    assert {r.batch_id for r in delivered} == {good, second} and len(delivered) == 5
    failed = spark.read.parquet(paths.failed_inputs).collect()
    assert [(r.data_root, r.role, r.n_files) for r in failed] == [("/bad", "template", 0)]
    assert [r.item_code for r in spark.read.parquet(paths.missing_products).collect()] == ["B9"]
    assert len(os.listdir(paths.spreadsheets)) == 2
    first = sheet(spark, paths, good)
    assert sorted(first) == [11, 12, 13, 14] and len(first[11]) == 40
    positions = InvoiceConfig().grid_positions
    assert [first[k][positions["selection"] - 1] for k in range(11, 15)] == ["1", "3", "1", "1"]

    # A second run: one workbook got shorter, the other is now too long for its sheet, so its first file stays.
    cells = workbook(good, [order_row(7, "o7")], discounts=[]) + workbook(second, [order_row(k, f"o{k}") for k in range(1, 9)])
    delivered, report, paths = run(spark, files, cells, out, InvoiceConfig(last_sheet_row=15))
    assert report[good] == ([], 1) and report[second] == (["size"], 0)
    assert [r.order_group for r in delivered] == [7]
    assert sorted(sheet(spark, paths, good)) == [11]
    assert sheet(spark, paths, second)[11][positions["selection"] - 1] == "5"
    assert spark.read.parquet(paths.missing_products).count() == 0
