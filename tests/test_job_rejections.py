"""Workbooks that a run must set aside, and a summary that no time zone changes.

All workbooks, products and discounts are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from vatline.config import InvoiceConfig
from vatline.operators import audits, pricing
from vatline.plans.job import JobPaths, run_invoice_job
from vatline.schemas import INVOICE_TABLE_SCHEMA, PRODUCT_SCHEMA, SHEET_COLUMN_NAMES
from vatline.sinks import tables as sinks
from vatline.sources import cells as cell_source

ROOT = "/shop"
HEADERS = ["Order ID", "SKU ID", "SKU Seller Discount"]
LINE = {"order_group": "1", "order_id": "o1", "sku_id": "s1", "item_code": "A", "item_price": "1100", "item_quantity": "2"}


def path(name: str) -> str:
    return f"{ROOT}/ecom_processed_data/{name}.xlsm"


def workbook(name: str, headers=HEADERS, discount="110", price="1100", sheets=("GHEPSP", "NGUON")) -> list[tuple]:
    line = LINE | {"item_price": price}
    rows = [
        (path(name), "GHEPSP", 10, list(SHEET_COLUMN_NAMES)),
        (path(name), "GHEPSP", 11, [line.get(c) for c in SHEET_COLUMN_NAMES]),
        (path(name), "NGUON", 1, list(headers)),
        (path(name), "NGUON", 2, ["o1", "s1", discount]),
    ]
    return [row for row in rows if row[1] in sheets]


WORKBOOKS = {
    "good": {},
    "no-header": {"headers": ["Order ID", "Other", "SKU Seller Discount"]},
    "bad-discount": {"discount": "abc"},
    "bad-price": {"price": "1,100"},
    "one-sheet": {"sheets": ("GHEPSP",)},
}


def run(spark, tables_folder: str):
    cells = spark.createDataFrame(
        [row for name, options in WORKBOOKS.items() for row in workbook(name, **options)],
        "batch_id string, sheet string, row_no long, cells array<string>")
    now = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    listing = [(path(name), "ecom_processed_data", f"{name}.xlsm", 1, now) for name in WORKBOOKS]
    listing += [(f"{ROOT}/{folder}/{name}", folder, name, 1, now)
                for folder, name in (("invoice_template", "mau_hoa_don.xls"), ("product_data", "catalog.xlsx"))]
    files = spark.createDataFrame(
        listing, "path string, folder string, file_name string, length long, modification_time timestamp")
    catalog = spark.createDataFrame([("A", "Tea", "Box", 0.1)], PRODUCT_SCHEMA)
    paths = JobPaths(f"{tables_folder}/invoices", f"{tables_folder}/missing")
    return {r.batch_id: r for r in run_invoice_job(spark, files, cells, catalog, paths).collect()}


def earlier_line(name: str) -> tuple:
    when = datetime.datetime(2024, 1, 2, 3, 4, 5)
    return (path(name), 1, 1, 1, "B", "Buyer", "TM/CK", 2, "VND", 1, "old", "old", "Box", 1.0, 10.0, 10.0, 8, 1.0, when)


def test_unreadable_discounts_keep_the_earlier_invoice(spark):
    folder = tempfile.mkdtemp(prefix="rejections-")
    sinks.write_batches(spark.createDataFrame([earlier_line(n) for n in WORKBOOKS], INVOICE_TABLE_SCHEMA), f"{folder}/invoices")
    summary = run(spark, folder)
    assert {name: summary[path(name)].status for name in WORKBOOKS} == {
        "good": "written",
        "no-header": "rejected: missing discount headers",
        "bad-discount": "rejected: malformed discounts",
        "bad-price": "rejected: malformed numbers",
        "one-sheet": "rejected: missing sheets",
    }
    assert summary[path("no-header")].missing_headers == ["SKU ID"]
    assert summary[path("one-sheet")].missing_sheets == ["NGUON"]
    table = sinks.read_invoice_table(spark, f"{folder}/invoices").collect()
    by_workbook = {name: sorted((r.selection, r.item_code) for r in table if r.batch_id == path(name)) for name in WORKBOOKS}
    assert by_workbook.pop("good") == [(1, "A"), (3, None)]
    assert set(map(tuple, by_workbook.values())) == {((1, "old"),)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Ho_Chi_Minh"])
def test_summary_does_not_depend_on_the_time_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        summary = run(spark, tempfile.mkdtemp(prefix="zones-"))
    finally:
        monkeypatch.undo()
        time.tzset()
    assert {os.path.basename(b): r.n_invoice_lines for b, r in summary.items() if r.n_invoice_lines} == {"good.xlsm": 2}
    assert summary[path("good")].status == "written"


def test_discount_checks_name_the_cell_and_the_sheet(spark):
    cells = spark.createDataFrame(
        [row for name, options in WORKBOOKS.items() for row in workbook(name, **options)],
        "batch_id string, sheet string, row_no long, cells array<string>")
    assert [tuple(r) for r in cell_source.discount_cell_violations(cells).collect()] == [
        (path("bad-discount"), 2, "sku_seller_discount", "abc")]
    gate = {r.batch_id: (r.missing, r.accepted) for r in cell_source.required_sheet_gate(cells).collect()}
    assert gate[path("one-sheet")] == (["NGUON"], False) and gate[path("good")] == ([], True)
    discounts = cell_source.sku_discounts_from_cells(cells).collect()
    assert {r.batch_id for r in discounts} == {path("good"), path("bad-price")}


def test_rates_out_of_range_are_reported(spark):
    catalog = spark.createDataFrame([("A", "Tea", "Box", 1.5), ("B", "Cup", "Box", 0.08)], PRODUCT_SCHEMA)
    issues = audits.catalog_issues(catalog).where(F.col("item_code") == "A").collect()
    assert any("rate_out_of_range" in str(tuple(r)) for r in issues)


def test_a_code_on_most_lines_joins_the_catalog_without_a_broadcast(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        code = F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("c"), F.col("id") % 50))
        lines = spark.range(0, 40_000, 1, 16).select(
            F.lit("wb").alias("batch_id"), F.col("id").alias("row_no"), F.lit(1).cast("long").alias("order_group"),
            F.lit("o").alias("order_id"), F.lit("s").alias("sku_id"), code.alias("item_code"),
            F.lit(1.0).alias("item_price"), F.lit(1.0).alias("item_quantity"))
        products = spark.createDataFrame([("hot", "Tea", "Box", 0.1), ("hot", "Tea 2", "Box", 0.1), ("c8", "Cup", "Box", 0.1)], PRODUCT_SCHEMA)
        matched = pricing.match_catalog(lines, products).groupBy("item_code").agg(
            F.count("*").alias("n"), F.count("catalog_name").alias("named")).collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    counts = {r.item_code: (r.n, r.named) for r in matched}
    assert counts["hot"] == (56_000, 56_000)
    assert counts["c8"] == (800, 800) and counts["c9"] == (800, 0)
    assert InvoiceConfig().required_sheets == ("GHEPSP", "NGUON")
