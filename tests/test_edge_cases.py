"""Edge cases of the money rules and the whole run, on small made-up rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_worked_example import _tables
from vatline.config import InvoiceConfig
from vatline.functions import money
from vatline.operators import invoice, vouchers
from vatline.schemas import PRODUCT_SCHEMA, SKU_DISCOUNT_SCHEMA


def test_rounding_and_rates(spark):
    df = spark.createDataFrame([(2.5, 0.29), (-2.5, 0.125), (0.5005, 0.08)], "x double, t double")
    got = df.select(money.r0(F.col("x")), money.r3(F.col("x")), money.vat_percentage(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(3.0, 2.5, 29), (-3.0, -2.5, 12), (1.0, 0.5, 8)]


def test_line_kind_and_gift_label(spark):
    config = InvoiceConfig()
    df = spark.createDataFrame(
        [("A", "Tea", 0.0004, 0.0), ("A", "Tea", 0.0, 0.0), (None, None, 5.0, 5.0), ("B", "Cup", 9.0, 9.0)],
        "code string, name string, gross double, net double",
    )
    got = df.select(
        money.line_kind(F.col("code"), F.col("net")), money.gift_label(F.col("name"), F.col("gross"), config)
    ).collect()
    # A tiny price rounds to a net price of 0: a gift by kind, but without the
    # suffix, which looks at the gross price.
    assert [tuple(r) for r in got] == [
        (5, "Tea"), (5, "Tea" + config.gift_suffix), (3, None), (1, "Cup")
    ]


def test_negative_discount_gives_a_negative_voucher(spark):
    shares = spark.createDataFrame(
        [("wb", 1, 1, "o", "s", "A", 0.1, 10, -1100.0, 1, -1100.0, -1000.0, -100.0)],
        "batch_id string, row_no long, order_group long, order_id string, sku_id string, item_code string, "
        "tax_ratio double, tax_percentage int, sku_seller_discount double, n_shares long, share double, "
        "net double, vat double",
    )
    out = vouchers.voucher_lines(shares).collect()
    assert [(r.item_price_novat, r.total_value_novat, r.tax_amount, r.selection) for r in out] == [
        (-1000.0, -1000.0, -100.0, 3)
    ]


def test_negative_one_rate_stops_the_job(spark):
    lines, discounts, _ = _tables(spark)
    products = spark.createDataFrame([("A", "Tea", "Box", -1.0)], PRODUCT_SCHEMA)
    with pytest.raises(Exception):
        invoice.invoice_lines(lines, discounts, products).collect()


def test_padded_discount_key_does_not_match(spark):
    lines, _, products = _tables(spark)
    # The order-line side is stripped; a padded discount ID stays as written.
    padded = spark.createDataFrame([("wb.xlsm", "ord7 ", "cup", 1100.0)], SKU_DISCOUNT_SCHEMA)
    out = invoice.invoice_lines(lines, padded, products).where(F.col("selection") == 3).count()
    assert out == 0


def test_missing_items_stop_the_run_only_when_asked(spark):
    from vatline.plans.job import JobPaths, MissingProductsError, run_invoice_job
    from vatline.sources import tables

    root = tempfile.mkdtemp(prefix="missing-")
    data = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"
    args = (tables.workbook_files(spark, data), tables.workbook_cells(spark, data), tables.catalog(spark, data))
    kept = run_invoice_job(spark, *args, JobPaths(f"{root}/a/invoices", f"{root}/a/missing"))
    assert kept.where(F.col("status") == "written").count() > 0
    report = spark.read.parquet(f"{root}/a/missing").count()
    assert report > 0
    with pytest.raises(MissingProductsError):
        run_invoice_job(spark, *args, JobPaths(f"{root}/b/invoices", f"{root}/b/missing"), fail_on_missing=True)
    assert spark.read.parquet(f"{root}/b/missing").count() == report
    # The stopped run wrote the report but no invoice.
    assert not os.path.exists(f"{root}/b/invoices")
