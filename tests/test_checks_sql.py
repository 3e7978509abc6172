"""Cell decoding, folder checks, input audits and invoice reports agree
with their SQL statements run by DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from vatline.plans import audit_sql as A
from vatline.plans import cells_sql as C
from vatline.plans import tables

CASES = [
    ("required_sheet_gate", C.REQUIRED_SHEET_GATE_SQL),
    ("first_valid_batch", C.FIRST_VALID_BATCH_SQL),
    ("numeric_cell_violations", C.NUMERIC_CELL_VIOLATIONS_SQL),
    ("order_lines_from_cells", C.ORDER_LINES_FROM_CELLS_SQL),
    ("discount_header_check", C.DISCOUNT_HEADER_CHECK_SQL),
    ("discount_cell_violations", C.DISCOUNT_CELL_VIOLATIONS_SQL),
    ("sku_discounts_from_cells", C.SKU_DISCOUNTS_FROM_CELLS_SQL),
    ("workbook_sheet_counts", C.WORKBOOK_SHEET_COUNTS_SQL),
    ("workbook_discovery", C.WORKBOOK_DISCOVERY_SQL),
    ("input_manifest_audit", C.INPUT_MANIFEST_AUDIT_SQL),
    ("missing_products", A.MISSING_PRODUCTS_SQL),
    ("missing_product_count", A.MISSING_PRODUCT_COUNT_SQL),
    ("bundle_value_check", A.BUNDLE_VALUE_CHECK_SQL),
    ("unrated_sales", A.UNRATED_SALES_SQL),
    ("daily_orders", A.DAILY_ORDERS_SQL),
    ("stale_invoice_batches", A.STALE_INVOICE_BATCHES_SQL),
    ("unmatched_discounts", A.UNMATCHED_DISCOUNTS_SQL),
    ("repeated_discount_rows", A.REPEATED_DISCOUNT_ROWS_SQL),
    ("discount_over_value", A.DISCOUNT_OVER_VALUE_SQL),
    ("invoice_number_gaps", A.INVOICE_NUMBER_GAPS_SQL),
    ("early_dated_orders", A.EARLY_DATED_ORDERS_SQL),
    ("catalog_issues", A.CATALOG_ISSUES_SQL),
    ("repeated_order_lines", A.REPEATED_ORDER_LINES_SQL),
    ("redelivered_workbooks", A.REDELIVERED_WORKBOOKS_SQL),
    ("padded_keys", A.PADDED_KEYS_SQL),
    ("shared_invoice_groups", A.SHARED_INVOICE_GROUPS_SQL),
    ("blank_order_rows", A.BLANK_ORDER_ROWS_SQL),
    ("lost_discounts", A.LOST_DISCOUNTS_SQL),
    ("invoice_totals", A.INVOICE_TOTALS_SQL),
    ("batch_invoice_summary", A.BATCH_INVOICE_SUMMARY_SQL),
    ("vat_by_month", A.VAT_BY_MONTH_SQL),
    ("issued_vat_by_rate", A.ISSUED_VAT_BY_RATE_SQL),
    ("top_items_by_net_sales", A.TOP_ITEMS_BY_NET_SALES_SQL),
    ("invoice_rerun_diff", A.INVOICE_RERUN_DIFF_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_job_matches_sql(request, spark, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(tables, name)(spark, root), root, sql)
