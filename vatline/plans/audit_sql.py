"""SQL statements for DuckDB stating what the input checks and the invoice
reports return, over views named after the tables.  The tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from vatline.functions.text import PADDED_PATTERN
from vatline.plans.sql import FILLED_CTES, INVOICE_CTES, PRICED_CTES, VOUCHER_CTES
from vatline.schemas import INVOICE_COLUMN_NAMES, SHEET_COLUMN_NAMES, SHEET_COLUMNS

_SHEET = ", ".join(SHEET_COLUMN_NAMES)
_FIELDS = ", ".join(INVOICE_COLUMN_NAMES)
_GROSS = "CASE WHEN item_price IS NOT NULL AND item_quantity IS NOT NULL THEN item_price * item_quantity END"
_DAY_FORMAT = "'%d/%m/%Y %H:%M'"

MISSING_PRODUCTS_SQL = f"""WITH {FILLED_CTES}
SELECT DISTINCT item_code, item_name FROM filled f
WHERE item_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog_items c WHERE c.item_code = f.item_code)"""

MISSING_PRODUCT_COUNT_SQL = f"""WITH {FILLED_CTES},
missing AS (
    SELECT DISTINCT item_code, item_name FROM filled f
    WHERE item_code IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM catalog_items c WHERE c.item_code = f.item_code)
)
SELECT CAST(count(*) AS BIGINT) AS n_missing FROM missing"""

BUNDLE_VALUE_CHECK_SQL = f"""WITH {FILLED_CTES},
firsts AS (
    SELECT batch_id, order_id, sku_id, sku_subtotal_after_discount AS sku_value,
           row_number() OVER (PARTITION BY batch_id, order_id, sku_id ORDER BY row_no) AS rn
    FROM filled
),
per_sku AS (
    SELECT batch_id, order_id, sku_id, count(*) AS n_items, sum({_GROSS}) AS items_value
    FROM filled GROUP BY batch_id, order_id, sku_id
)
SELECT p.batch_id, p.order_id, p.sku_id, p.n_items, p.items_value, f.sku_value,
       p.items_value - f.sku_value AS diff
FROM per_sku p
JOIN firsts f ON f.rn = 1 AND f.batch_id = p.batch_id
  AND f.order_id IS NOT DISTINCT FROM p.order_id AND f.sku_id IS NOT DISTINCT FROM p.sku_id
WHERE p.items_value IS NOT NULL AND f.sku_value IS NOT NULL AND abs(p.items_value - f.sku_value) > 0.5"""

UNRATED_SALES_SQL = f"""WITH {PRICED_CTES}
SELECT batch_id, CASE WHEN in_catalog THEN 'unrated' ELSE 'uncatalogued' END AS kind,
       count(*) AS n_lines, coalesce(sum({_GROSS}), 0) AS gross
FROM priced WHERE tax_percentage IS NULL GROUP BY ALL"""

DAILY_ORDERS_SQL = f"""WITH {FILLED_CTES}
SELECT CAST(try_strptime(date, {_DAY_FORMAT}) AS DATE) AS day,
       count(DISTINCT (batch_id, order_id)) FILTER (WHERE order_id IS NOT NULL) AS n_orders,
       count(*) AS n_lines,
       sum({_GROSS}) AS gross
FROM filled GROUP BY ALL"""

STALE_INVOICE_BATCHES_SQL = """SELECT batch_id, count(*) AS n_lines, timezone('UTC', max(written_at)) AS last_written
FROM prior_invoice_lines
WHERE batch_id NOT IN (SELECT batch_id FROM shop_order_lines)
GROUP BY batch_id"""

UNMATCHED_DISCOUNTS_SQL = f"""WITH {FILLED_CTES}
SELECT d.batch_id, d.order_id, d.sku_id, d.sku_seller_discount, d.order_status, d.sku_quantity, d.created_time
FROM seller_discounts d
WHERE NOT EXISTS (
    SELECT 1 FROM filled f
    WHERE f.batch_id = d.batch_id AND f.order_id = d.order_id AND f.sku_id = d.sku_id
)"""

REPEATED_DISCOUNT_ROWS_SQL = """SELECT batch_id, order_id, sku_id, count(*) AS n_rows,
       count(DISTINCT sku_seller_discount) AS n_values,
       sum(sku_seller_discount) AS total, avg(sku_seller_discount) AS allocated
FROM seller_discounts GROUP BY batch_id, order_id, sku_id HAVING count(*) >= 2"""

DISCOUNT_OVER_VALUE_SQL = f"""WITH {FILLED_CTES},
per_sku AS (
    SELECT batch_id, order_id, sku_id, count(*) AS n_lines, sum({_GROSS}) AS goods_value
    FROM filled GROUP BY batch_id, order_id, sku_id
),
allocated AS (
    SELECT batch_id, order_id, sku_id, count(*) AS n_discount_rows,
           sum(CASE WHEN isnan(sku_seller_discount) THEN NULL ELSE sku_seller_discount END) / count(*)
               AS allocated_discount
    FROM seller_discounts GROUP BY batch_id, order_id, sku_id
)
SELECT p.batch_id, p.order_id, p.sku_id, p.n_lines, p.goods_value, a.n_discount_rows, a.allocated_discount,
       a.allocated_discount - p.goods_value AS excess
FROM per_sku p
JOIN allocated a ON a.batch_id = p.batch_id AND a.order_id = p.order_id AND a.sku_id = p.sku_id
WHERE a.allocated_discount > p.goods_value"""

INVOICE_NUMBER_GAPS_SQL = f"""WITH {FILLED_CTES},
nums AS (SELECT DISTINCT batch_id, order_group AS g FROM filled WHERE order_group IS NOT NULL),
prev AS (SELECT batch_id, g, lag(g) OVER (PARTITION BY batch_id ORDER BY g) AS p FROM nums)
SELECT batch_id, p + 1 AS gap_start, g - 1 AS gap_end, g - p - 1 AS n_missing
FROM prev WHERE g - p > 1"""

EARLY_DATED_ORDERS_SQL = f"""WITH {FILLED_CTES},
orders AS (
    SELECT batch_id, order_id, min(CAST(try_strptime(date, {_DAY_FORMAT}) AS DATE)) AS order_day
    FROM filled
    WHERE order_id IS NOT NULL AND try_strptime(date, {_DAY_FORMAT}) IS NOT NULL
    GROUP BY batch_id, order_id
),
weeks AS (
    SELECT batch_id, CAST(date_trunc('week', order_day) AS DATE) AS week_start, count(*) AS n_orders
    FROM orders GROUP BY ALL
),
main AS (
    SELECT batch_id, week_start AS workbook_week FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY n_orders DESC, week_start DESC) AS rn
        FROM weeks
    ) WHERE rn = 1
)
SELECT o.batch_id, o.order_id, o.order_day, m.workbook_week,
       CAST(date_diff('day', o.order_day, m.workbook_week) AS INTEGER) AS days_before
FROM orders o JOIN main m ON m.batch_id = o.batch_id
WHERE date_diff('day', o.order_day, m.workbook_week) >= 7"""

CATALOG_ISSUES_SQL = f"""WITH c AS (
    SELECT item_code, item_name, CASE WHEN isnan(tax_ratio) THEN NULL ELSE tax_ratio END AS tax_ratio
    FROM catalog_items
),
repeated AS (SELECT item_code FROM c WHERE item_code IS NOT NULL GROUP BY item_code HAVING count(*) > 1)
SELECT item_code, item_name, tax_ratio, 'repeated_code' AS issue FROM c
WHERE item_code IN (SELECT item_code FROM repeated)
UNION ALL
SELECT item_code, item_name, tax_ratio, 'no_rate' FROM c WHERE tax_ratio IS NULL
UNION ALL
SELECT item_code, item_name, tax_ratio, 'rate_out_of_range' FROM c WHERE tax_ratio < 0 OR tax_ratio > 1
UNION ALL
SELECT item_code, item_name, tax_ratio, 'padded_code' FROM c WHERE regexp_matches(item_code, '{PADDED_PATTERN}')"""

REPEATED_ORDER_LINES_SQL = f"""WITH {FILLED_CTES}
SELECT batch_id, min(row_no) AS first_row_no, count(*) AS n_rows
FROM filled GROUP BY batch_id, {_SHEET} HAVING count(*) >= 2"""

REDELIVERED_WORKBOOKS_SQL = f"""WITH rows AS (
    SELECT batch_id, CAST(to_json(struct_pack(row_no, {_SHEET})) AS VARCHAR) AS j FROM shop_order_lines
),
sigs AS (SELECT batch_id, string_agg(j, chr(10) ORDER BY j) AS sig FROM rows GROUP BY batch_id),
classes AS (SELECT sig, min(batch_id) AS copy_of FROM sigs GROUP BY sig HAVING count(*) >= 2)
SELECT s.batch_id, c.copy_of FROM sigs s JOIN classes c ON s.sig = c.sig WHERE s.batch_id <> c.copy_of"""

PADDED_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS source_table, '{col}' AS \"column\", {batch} AS batch_id, {row} AS row_no, "
    f"{col} AS value FROM {table} WHERE regexp_matches({col}, '{PADDED_PATTERN}')"
    for table, col, batch, row in (
        ("shop_order_lines", "order_id", "batch_id", "CAST(row_no AS BIGINT)"),
        ("shop_order_lines", "sku_id", "batch_id", "CAST(row_no AS BIGINT)"),
        ("seller_discounts", "order_id", "batch_id", "CAST(NULL AS BIGINT)"),
        ("seller_discounts", "sku_id", "batch_id", "CAST(NULL AS BIGINT)"),
        ("catalog_items", "item_code", "CAST(NULL AS VARCHAR)", "CAST(NULL AS BIGINT)"),
    )
)

SHARED_INVOICE_GROUPS_SQL = f"""WITH {FILLED_CTES}
SELECT batch_id, order_group, count(DISTINCT order_id) AS n_orders,
       list_sort(list(DISTINCT order_id)) AS order_ids
FROM filled WHERE order_id IS NOT NULL GROUP BY batch_id, order_group HAVING count(DISTINCT order_id) >= 2"""

_ALL_NULL = " AND ".join(
    f"({n} IS NULL OR isnan({n}))" if t.typeName() == "double" else f"{n} IS NULL" for n, t in SHEET_COLUMNS
)

BLANK_ORDER_ROWS_SQL = f"""WITH flagged AS (
    SELECT batch_id, CAST(row_no AS BIGINT) AS row_no, {_ALL_NULL} AS blank FROM shop_order_lines
),
firsts AS (SELECT batch_id, min(row_no) FILTER (WHERE NOT blank) AS first_row FROM flagged GROUP BY batch_id)
SELECT f.batch_id, f.row_no, (s.first_row IS NULL OR f.row_no < s.first_row) AS leading
FROM flagged f JOIN firsts s ON f.batch_id = s.batch_id WHERE f.blank"""

LOST_DISCOUNTS_SQL = f"""WITH {VOUCHER_CTES},
groups AS (
    SELECT batch_id, order_group, tax_percentage, sum(share) AS lost FROM shares GROUP BY ALL
)
SELECT g.batch_id, g.order_group, g.tax_percentage, g.lost,
       CASE WHEN g.tax_percentage IS NULL THEN 'no_rate'
            WHEN g.tax_percentage = 0 THEN 'zero_rate' ELSE 'rounded_zero' END AS reason
FROM groups g
WHERE g.lost IS NOT NULL AND g.lost <> 0
  AND NOT EXISTS (
    SELECT 1 FROM vouchers v
    WHERE v.batch_id = g.batch_id AND v.order_group IS NOT DISTINCT FROM g.order_group
      AND v.tax_percentage IS NOT DISTINCT FROM g.tax_percentage
)"""


def _sum(cond: str, col: str) -> str:
    return f"coalesce(sum(CASE WHEN {cond} THEN {col} END), 0)"


_GOODS = "item_group IS NOT NULL"
_VOUCHER = "item_group IS NULL"

INVOICE_TOTALS_SQL = f"""WITH {INVOICE_CTES},
t AS (
    SELECT batch_id, order_group, count(item_group) AS n_lines,
           {_sum(_GOODS, "total_value_novat")} AS goods_net, {_sum(_GOODS, "tax_amount")} AS goods_vat,
           {_sum(_VOUCHER, "total_value_novat")} AS discount_net, {_sum(_VOUCHER, "tax_amount")} AS discount_vat
    FROM invoice GROUP BY batch_id, order_group
)
SELECT *, goods_net + goods_vat - discount_net - discount_vat AS payable FROM t"""

BATCH_INVOICE_SUMMARY_SQL = f"""WITH {INVOICE_CTES}
SELECT batch_id, count(DISTINCT order_group) AS n_invoices,
       count(*) FILTER (WHERE selection = 1) AS n_goods,
       count(*) FILTER (WHERE selection = 5) AS n_gifts,
       count(*) FILTER (WHERE selection = 3 AND item_group IS NOT NULL) AS n_uncoded,
       count(*) FILTER (WHERE item_group IS NULL) AS n_vouchers,
       count(*) FILTER (WHERE item_group IS NOT NULL AND tax_percentage IS NULL) AS n_unrated
FROM invoice GROUP BY batch_id"""

VAT_BY_MONTH_SQL = f"""WITH {INVOICE_CTES},
firsts AS (
    SELECT batch_id, order_group, date,
           row_number() OVER (PARTITION BY batch_id, order_group ORDER BY row_no) AS rn
    FROM filled
),
months AS (
    SELECT batch_id, order_group, strftime(try_strptime(date, {_DAY_FORMAT}), '%Y-%m') AS month
    FROM firsts WHERE rn = 1
)
SELECT m.month, i.tax_percentage,
       {_sum(_GOODS, "total_value_novat")} - {_sum(_VOUCHER, "total_value_novat")} AS net,
       {_sum(_GOODS, "tax_amount")} - {_sum(_VOUCHER, "tax_amount")} AS vat
FROM invoice i
LEFT JOIN months m ON m.batch_id = i.batch_id AND m.order_group IS NOT DISTINCT FROM i.order_group
GROUP BY m.month, i.tax_percentage"""

ISSUED_VAT_BY_RATE_SQL = f"""SELECT batch_id, tax_percentage,
       {_sum(_GOODS, "total_value_novat")} AS goods_net, {_sum(_GOODS, "tax_amount")} AS goods_vat,
       {_sum(_VOUCHER, "total_value_novat")} AS voucher_net, {_sum(_VOUCHER, "tax_amount")} AS voucher_vat
FROM prior_invoice_lines GROUP BY batch_id, tax_percentage"""

TOP_ITEMS_BY_NET_SALES_SQL = f"""WITH {INVOICE_CTES},
per_item AS (
    SELECT item_code, coalesce(sum(total_value_novat), 0) AS net_sales, count(*) AS n_lines
    FROM invoice WHERE item_group IS NOT NULL AND item_code IS NOT NULL GROUP BY item_code
)
SELECT CAST(row_number() OVER (ORDER BY net_sales DESC, item_code) AS INTEGER) AS rank,
       item_code, net_sales, n_lines
FROM per_item ORDER BY net_sales DESC, item_code LIMIT 20"""

INVOICE_RERUN_DIFF_SQL = f"""WITH {INVOICE_CTES},
signed AS (
    SELECT batch_id, {_FIELDS}, 1 AS p, 0 AS n FROM prior_invoice_lines
    UNION ALL
    SELECT batch_id, {_FIELDS}, 0, 1 FROM invoice
),
per_line AS (SELECT batch_id, {_FIELDS}, sum(p) AS p, sum(n) AS n FROM signed GROUP BY ALL)
SELECT batch_id, CAST(sum(p) AS BIGINT) AS prior_lines, CAST(sum(n) AS BIGINT) AS new_lines,
       bool_and(p = n) AS same
FROM per_line GROUP BY batch_id"""
