"""Invoices packed into upload files, and the spreadsheets delivered for them.  All orders are made up."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from tests.compare import assert_same_rows
from vatline.config import InvoiceConfig
from vatline.functions import spreadsheet
from vatline.operators import uploads
from vatline.plans import tables
from vatline.plans.control_sql import SHOP_UPLOAD_FILES_SQL
from vatline.plans.shop_run import deliver_upload_files
from vatline.schemas import INVOICE_COLUMN_NAMES


def packed(invoices, max_lines):
    """{(batch_id, order_group): (file, number, first row)}, one invoice after the other."""
    out, state = {}, {}
    for batch, group, size in sorted(invoices, key=lambda x: (x[0], x[1] is None, x[1] or 0)):
        root = batch.split("/ecom_processed_data/")[0]
        file, number, used = state.get(root, (0, 0, max_lines))
        if used + size > max_lines:
            file, used = file + 1, 0
        out[batch, group] = file, number + 1, 11 + used
        state[root] = file, number + 1, used + size
    return out


def layout_of(spark, invoices):
    rows, last = [], {}
    for batch, group, size in sorted(invoices, key=lambda x: (x[0], x[1] is None, x[1] or 0)):
        for line in range(size):
            last[batch] = last.get(batch, 10) + 1
            rows.append((batch, last[batch], group, f"{batch}:{group}:{line}"))
    df = spark.createDataFrame(rows, "batch_id string, sheet_row long, order_group long, item_name string")
    return df.selectExpr("batch_id", "sheet_row", *(
        name if name in df.columns else f"cast(null as {'long' if name == 'item_group' else 'string'}) AS {name}"
        for name in INVOICE_COLUMN_NAMES))


@pytest.mark.parametrize("max_lines", [1, 7, 30, 1000])
def test_files_fill_up_in_order_over_many_runs(spark, max_lines):
    rng = random.Random(max_lines)
    invoices = [(f"/s{shop}/ecom_processed_data/{book}.xlsm", group, rng.choice([1, 1, 2, 3, 6, 7, 8, 31]))
                for shop in range(2) for book in range(3) for group in [*range(1, 60 if shop else 12), None]]
    invoices.append(("no folder of orders", 5, 2))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several runs in each shop
    try:
        rows = uploads.upload_files(layout_of(spark, invoices), max_lines).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == len(invoices)
    assert {(r.batch_id, r.order_group): (r.file_no, r.upload_group, r.first_row) for r in rows} == packed(invoices, max_lines)


def test_a_large_shop_is_packed_in_runs_of_limited_size(spark, monkeypatch):
    monkeypatch.setattr(uploads, "RUN_BITS", 2)
    invoices = [("/s/ecom_processed_data/a.xlsm", group, 1 + group % 5) for group in range(50)]
    pack = uploads._pack

    def watched(run, max_lines):
        assert len(run) <= 4
        return pack(run, max_lines)

    monkeypatch.setattr(uploads, "_pack", watched)
    rows = uploads.upload_files(layout_of(spark, invoices), 9).collect()
    assert {(r.batch_id, r.order_group): (r.file_no, r.upload_group, r.first_row) for r in rows} == packed(invoices, 9)


def test_spreadsheets_hold_titles_and_whole_invoices(spark):
    out = tempfile.mkdtemp(prefix="uploads-")
    a, b = "/s/ecom_processed_data/a.xlsm", "/s/ecom_processed_data/b.xlsm"
    layout = layout_of(spark, [(a, 1, 2), (a, None, 1), (b, 1, 2), ("/t/ecom_processed_data/a.xlsm", 9, 1)])
    template = spark.createDataFrame(
        [("/s", 1, ["Title", None]), ("/s", 10, ["No.", "Invoice"]), ("/s", 10, ["No.", "Invoice"]), ("/s", 11, ["old", "line"])],
        "data_root string, row_no long, cells array<string>")
    result = deliver_upload_files(layout, template, out, max_lines=4)
    assert result.columns == ["data_root", "file_no", "upload_group", "batch_id", "order_group", "first_row", "n_lines"]
    positions = InvoiceConfig().grid_positions
    files = {}
    for name in os.listdir(out):
        with open(os.path.join(out, name), "rb") as file:
            sheet = {row_no: cells for _, _, row_no, cells in spreadsheet.read_workbook(file.read()) if any(cells)}
        titles = [(k, v[:2]) for k, v in sorted(sheet.items()) if k < 11]
        lines = [(k, v[positions["order_group"] - 1], v[positions["item_name"] - 1]) for k, v in sorted(sheet.items()) if k > 10]
        files[lines[0][2]] = titles, lines
    titles = [(1, ["Title", None]), (10, ["No.", "Invoice"])]
    assert files == {
        f"{a}:1:0": (titles, [(11, "1", f"{a}:1:0"), (12, "1", f"{a}:1:1"), (13, "2", f"{a}:None:0")]),
        f"{b}:1:0": (titles, [(11, "3", f"{b}:1:0"), (12, "3", f"{b}:1:1")]),
        "/t/ecom_processed_data/a.xlsm:9:0": ([], [(11, "1", "/t/ecom_processed_data/a.xlsm:9:0")]),
    }


def test_short_files_match_the_sql_statement(spark, sf_small):
    sql = SHOP_UPLOAD_FILES_SQL.replace(str(uploads.MAX_LINES), "40")
    assert_same_rows(tables.shop_upload_files(spark, sf_small, max_lines=40), sf_small, sql)


def test_no_invoices_and_no_room(spark):
    layout = layout_of(spark, [("a", 1, 1)]).where("false")
    assert uploads.upload_files(layout).count() == 0
    with pytest.raises(ValueError):
        uploads.upload_files(layout, 0)
