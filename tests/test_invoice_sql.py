"""The invoice jobs agree with their SQL statements run by DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from vatline.plans import sql as S
from vatline.plans import tables

CASES = [
    ("clean_order_lines", tables.clean_order_lines, S.CLEAN_ORDER_LINES_SQL),
    ("clean_products", tables.clean_products, S.CLEAN_PRODUCTS_SQL),
    ("priced_lines", tables.priced_lines, S.PRICED_LINES_SQL),
    ("line_discount_shares", tables.line_discount_shares, S.LINE_DISCOUNT_SHARES_SQL),
    ("voucher_lines", tables.voucher_lines, S.VOUCHER_LINES_SQL),
    ("invoice_lines", tables.invoice_lines, S.INVOICE_LINES_SQL),
    ("invoice_layout", tables.invoice_layout, S.INVOICE_LAYOUT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_job_matches_sql(request, spark, name, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)
