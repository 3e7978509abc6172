"""Compare a Spark result with rows from DuckDB, ignoring row order.

Doubles are compared with a small relative tolerance, since unrounded
shares may differ in the last bit between engines; rounded amounts are
compared the same way and so must agree to within that tolerance.
"""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

from vatline.sources.tables import table_path

TABLES = (
    "shop_order_lines",
    "seller_discounts",
    "catalog_items",
    "prior_invoice_lines",
    "workbook_cells",
    "workbook_files",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def _norm(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, places - mag)
    if isinstance(v, list):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def canon(rows, places: int = 9) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False) -> None:
    names, expected = duckdb_rows(root, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    if ordered:
        a = [tuple(_norm(v, 9) for v in r) for r in actual]
        e = [tuple(_norm(v, 9) for v in r) for r in expected]
        assert len(a) == len(e)
        for i, (x, y) in enumerate(zip(a, e)):
            assert x == y, (i, x, y)
        return
    ca, ce = canon(actual), canon(expected)
    if ca != ce:
        extra = list((ca - ce).elements())[:5]
        missing = list((ce - ca).elements())[:5]
        raise AssertionError(
            f"{sum(ca.values())} rows vs {sum(ce.values())} expected; "
            f"only in Spark: {extra}; only in DuckDB: {missing}"
        )
