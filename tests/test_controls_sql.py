"""The folder run, the name matching and the controls before issuing agree
with their SQL statements run by DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from vatline.plans import control_sql as S
from vatline.plans import tables

CASES = [
    ("shop_folder_run", S.SHOP_FOLDER_RUN_SQL),
    ("shop_upload_files", S.SHOP_UPLOAD_FILES_SQL),
    ("workbook_run_report", S.WORKBOOK_RUN_REPORT_SQL),
    ("missing_product_candidates", S.MISSING_PRODUCT_CANDIDATES_SQL),
    ("orders_in_several_workbooks", S.ORDERS_IN_SEVERAL_WORKBOOKS_SQL),
    ("overlapping_workbooks", S.OVERLAPPING_WORKBOOKS_SQL),
    ("order_value_reconciliation", S.ORDER_VALUE_RECONCILIATION_SQL),
    ("price_outliers", S.PRICE_OUTLIERS_SQL),
    ("invoice_line_changes", S.INVOICE_LINE_CHANGES_SQL),
    ("voucher_remainders", S.VOUCHER_REMAINDERS_SQL),
    ("run_row_balance", S.RUN_ROW_BALANCE_SQL),
    ("returned_sales", S.RETURNED_SALES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_job_matches_sql(request, spark, name, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(tables, name)(spark, root), root, sql)
