"""SQL statements for DuckDB stating what the folder run, the name matching and
the controls before issuing return.  The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from vatline.functions.text import STRIP_PATTERN, WHITESPACE_CLASS
from vatline.operators.uploads import MAX_LINES
from vatline.plans.audit_sql import MISSING_PRODUCTS_SQL
from vatline.plans.cells_sql import (
    DISCOUNT_HEADER_CHECK_SQL,
    INPUT_MANIFEST_AUDIT_SQL,
    NUMERIC_CELL_VIOLATIONS_SQL,
    ORDER_LINES_FROM_CELLS_SQL,
    REQUIRED_SHEET_GATE_SQL,
    SKU_DISCOUNTS_FROM_CELLS_SQL,
    WORKBOOK_DISCOVERY_SQL,
    violates,
)
from vatline.plans.sql import FILLED_CTES, INVOICE_CTES, INVOICE_LAYOUT_SQL, PRICED_CTES, VOUCHER_CTES
from vatline.schemas import INVOICE_COLUMN_NAMES

_FIELDS = ", ".join(INVOICE_COLUMN_NAMES)

_PROBLEM_CTES = f"""workbooks AS (SELECT DISTINCT path AS batch_id, data_root FROM ({WORKBOOK_DISCOVERY_SQL}) WHERE NOT is_lock),
failed AS (SELECT DISTINCT data_root FROM ({INPUT_MANIFEST_AUDIT_SQL}) WHERE NOT ok),
whole AS (SELECT batch_id FROM ({REQUIRED_SHEET_GATE_SQL}) WHERE accepted),
bad_numbers AS (SELECT DISTINCT batch_id FROM ({NUMERIC_CELL_VIOLATIONS_SQL})),
bad_headers AS (SELECT batch_id FROM ({DISCOUNT_HEADER_CHECK_SQL}) WHERE NOT accepted),
discount_places AS (
    SELECT batch_id, max(coalesce(list_position(cells, 'SKU Seller Discount'), 0)) AS place
    FROM workbook_cells WHERE sheet = 'NGUON' AND row_no = 1 GROUP BY batch_id
),
bad_discounts AS (
    SELECT DISTINCT batch_id FROM (
        SELECT c.batch_id, c.cells[p.place] AS discount FROM workbook_cells c
        JOIN discount_places p ON p.batch_id = c.batch_id AND p.place > 0 WHERE c.sheet = 'NGUON' AND c.row_no > 1
    ) WHERE {violates("discount", False)}
),
outcomes AS (
    SELECT batch_id, data_root, list_filter([
        CASE WHEN data_root IN (SELECT data_root FROM failed) THEN 'folder' END,
        CASE WHEN batch_id NOT IN (SELECT batch_id FROM whole) THEN 'sheet' END,
        CASE WHEN batch_id IN (SELECT batch_id FROM bad_numbers) THEN 'number' END,
        CASE WHEN batch_id IN (SELECT batch_id FROM bad_headers) THEN 'header' END,
        CASE WHEN batch_id IN (SELECT batch_id FROM bad_discounts) THEN 'discount' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM workbooks
)"""

# The layout of the sound workbooks' lines: their decoded sheets take the place of the typed tables.
SHOP_FOLDER_RUN_SQL = f"""WITH {_PROBLEM_CTES},
sound AS (SELECT batch_id FROM outcomes WHERE len(problems) = 0),
shop_order_lines AS (SELECT * FROM ({ORDER_LINES_FROM_CELLS_SQL}) WHERE batch_id IN (SELECT batch_id FROM sound)),
seller_discounts AS (SELECT * FROM ({SKU_DISCOUNTS_FROM_CELLS_SQL}) WHERE batch_id IN (SELECT batch_id FROM sound)),
{INVOICE_LAYOUT_SQL.removeprefix("WITH ")}"""

WORKBOOK_RUN_REPORT_SQL = f"""WITH {_PROBLEM_CTES},
counts AS (SELECT batch_id, count(*) AS n FROM ({SHOP_FOLDER_RUN_SQL}) GROUP BY batch_id)
SELECT o.batch_id, o.data_root, o.problems, coalesce(c.n, 0) AS n_lines
FROM outcomes o LEFT JOIN counts c ON c.batch_id = o.batch_id"""

_NAME_WORDS = (
    f"list_distinct(list_filter(regexp_split_to_array(nfc_normalize(lower(item_name)), '{WHITESPACE_CLASS}+'), lambda x: x <> ''))"
)

# Compares every missing name with every catalog name.
MISSING_PRODUCT_CANDIDATES_SQL = f"""WITH sold AS (SELECT *, {_NAME_WORDS} AS words FROM ({MISSING_PRODUCTS_SQL})),
codes AS (
    SELECT DISTINCT item_code AS catalog_code, item_name AS catalog_name, {_NAME_WORDS} AS words
    FROM catalog_items WHERE item_code IS NOT NULL
),
compared AS (
    SELECT item_code, item_name, catalog_code, catalog_name,
           len(list_intersect(s.words, c.words)) / len(list_distinct(list_concat(s.words, c.words))) AS similarity
    FROM sold s CROSS JOIN codes c WHERE len(s.words) > 0 AND len(c.words) > 0
)
SELECT * FROM compared WHERE similarity >= 0.5
QUALIFY similarity = max(similarity) OVER (PARTITION BY item_code, item_name)"""

_WORKBOOK_ORDERS = f"""{FILLED_CTES},
workbook_orders AS (SELECT DISTINCT batch_id, order_id FROM filled WHERE order_id <> '')"""

ORDERS_IN_SEVERAL_WORKBOOKS_SQL = f"""WITH {_WORKBOOK_ORDERS}
SELECT order_id, list(batch_id ORDER BY batch_id) AS batch_ids FROM workbook_orders GROUP BY order_id HAVING count(*) > 1"""

OVERLAPPING_WORKBOOKS_SQL = f"""WITH {_WORKBOOK_ORDERS},
sizes AS (SELECT batch_id, count(*) AS n FROM workbook_orders GROUP BY batch_id),
shared AS (
    SELECT a.batch_id, b.batch_id AS other_batch_id, count(*) AS shared
    FROM workbook_orders a JOIN workbook_orders b ON a.order_id = b.order_id AND a.batch_id < b.batch_id GROUP BY ALL
)
SELECT s.batch_id, s.other_batch_id, a.n AS n_orders, b.n AS other_n_orders, s.shared, s.shared / least(a.n, b.n) AS share
FROM shared s JOIN sizes a ON a.batch_id = s.batch_id JOIN sizes b ON b.batch_id = s.other_batch_id
WHERE s.shared / least(a.n, b.n) >= 0.5"""

ORDER_VALUE_RECONCILIATION_SQL = f"""WITH {PRICED_CTES},
recorded AS (
    SELECT batch_id, order_group, sum(value) AS order_value FROM (
        SELECT batch_id, order_group, total_order_value AS value FROM filled
        QUALIFY row_number() OVER (PARTITION BY batch_id, order_group, order_id ORDER BY row_no) = 1
    ) GROUP BY ALL
),
issued AS (
    SELECT batch_id, order_group, sum(coalesce(total_value_novat, 0) + coalesce(tax_amount, 0)) AS invoiced FROM priced GROUP BY ALL
)
SELECT r.batch_id, r.order_group, r.order_value, i.invoiced, i.invoiced - r.order_value AS diff
FROM recorded r JOIN issued i ON i.batch_id = r.batch_id AND i.order_group IS NOT DISTINCT FROM r.order_group"""

PRICE_OUTLIERS_SQL = f"""WITH {FILLED_CTES},
sold AS (
    SELECT batch_id, row_no, item_code, item_price, median(item_price) OVER (PARTITION BY item_code) AS usual_price
    FROM filled WHERE item_code IS NOT NULL AND item_price > 0
)
SELECT * FROM sold WHERE item_price >= 5 * usual_price OR item_price * 5 <= usual_price"""

INVOICE_LINE_CHANGES_SQL = f"""WITH {INVOICE_CTES},
sides AS (
    SELECT batch_id, {_FIELDS}, 'old' AS side FROM prior_invoice_lines WHERE batch_id IN (SELECT batch_id FROM invoice)
    UNION ALL
    SELECT batch_id, {_FIELDS}, 'new' FROM invoice WHERE batch_id IN (SELECT batch_id FROM prior_invoice_lines)
),
copies AS (SELECT *, row_number() OVER (PARTITION BY batch_id, {_FIELDS}, side) AS copy FROM sides),
single AS (SELECT * FROM copies QUALIFY count(*) OVER (PARTITION BY batch_id, {_FIELDS}, copy) = 1),
placed AS (
    SELECT *, CASE WHEN item_group IS NULL THEN tax_percentage END AS rate,
           row_number() OVER (PARTITION BY batch_id, order_group, item_group, item_code,
                              CASE WHEN item_group IS NULL THEN tax_percentage END, side
                              ORDER BY total_value_novat NULLS LAST, tax_amount NULLS LAST) AS place
    FROM single
)
SELECT batch_id, order_group, item_group, item_code,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END AS change,
       max(total_value_novat) FILTER (WHERE side = 'old') AS old_net, max(tax_amount) FILTER (WHERE side = 'old') AS old_vat,
       max(total_value_novat) FILTER (WHERE side = 'new') AS new_net, max(tax_amount) FILTER (WHERE side = 'new') AS new_vat
FROM placed GROUP BY batch_id, order_group, item_group, item_code, rate, place"""

VOUCHER_REMAINDERS_SQL = f"""WITH {VOUCHER_CTES},
behind AS (SELECT batch_id, order_group, tax_percentage, round(sum(share), 6) AS discount FROM shares GROUP BY ALL),
joined AS (
    SELECT v.batch_id, v.order_group, v.tax_percentage, b.discount, v.total_value_novat + v.tax_amount AS issued
    FROM vouchers v JOIN behind b ON b.batch_id = v.batch_id AND b.order_group IS NOT DISTINCT FROM v.order_group
     AND b.tax_percentage = v.tax_percentage
),
ranked AS (
    SELECT *, round(round(sum(discount) OVER w, 6)) - sum(floor(discount)) OVER w AS lacking,
           row_number() OVER (PARTITION BY batch_id, order_group ORDER BY round(discount - floor(discount), 6) DESC, tax_percentage) AS place
    FROM joined WINDOW w AS (PARTITION BY batch_id, order_group)
)
SELECT batch_id, order_group, tax_percentage, discount, issued, issued - discount AS rounding,
       CAST(floor(discount) + CASE WHEN place <= lacking THEN 1 ELSE 0 END AS BIGINT) AS proposed
FROM ranked"""

RUN_ROW_BALANCE_SQL = f"""WITH {INVOICE_CTES},
extra AS (SELECT item_code, count(*) - 1 AS extra FROM catalog_items WHERE item_code IS NOT NULL GROUP BY item_code),
ordered AS (
    SELECT f.batch_id, count(*) AS order_lines, CAST(coalesce(sum(e.extra), 0) AS BIGINT) AS extra_lines
    FROM filled f LEFT JOIN extra e ON e.item_code = f.item_code GROUP BY f.batch_id
),
issued AS (SELECT batch_id, count(item_group) AS goods, count(*) - count(item_group) AS vouchers FROM invoice GROUP BY batch_id)
SELECT o.batch_id, o.order_lines, o.extra_lines, coalesce(i.goods, 0) AS goods_lines, coalesce(i.vouchers, 0) AS voucher_lines,
       coalesce(i.goods, 0) = o.order_lines + o.extra_lines AS balanced
FROM ordered o LEFT JOIN issued i ON i.batch_id = o.batch_id"""


def _stripped(column: str) -> str:
    return f"regexp_replace({column}, '{STRIP_PATTERN}', '', 'g')"


RETURNED_SALES_SQL = f"""WITH {VOUCHER_CTES},
returned AS (
    SELECT DISTINCT batch_id, {_stripped("order_id")} AS order_id, {_stripped("sku_id")} AS sku_id
    FROM seller_discounts WHERE order_status IN ('Đã hủy', 'Trả hàng/Hoàn tiền')
),
goods AS (
    SELECT batch_id, order_id, sku_id, count(*) AS n_lines, coalesce(sum(total_value_novat), 0) AS net, coalesce(sum(tax_amount), 0) AS vat
    FROM priced GROUP BY ALL
),
taken AS (
    SELECT batch_id, order_id, sku_id, sum(net) AS net, sum(vat) AS vat FROM shares s
    WHERE EXISTS (SELECT 1 FROM vouchers v WHERE v.batch_id = s.batch_id AND v.order_group IS NOT DISTINCT FROM s.order_group
                  AND v.tax_percentage IS NOT DISTINCT FROM s.tax_percentage)
    GROUP BY ALL
)
SELECT g.batch_id, g.order_id, g.sku_id, g.n_lines, g.net AS goods_net, g.vat AS goods_vat,
       coalesce(t.net, 0) AS discount_net, coalesce(t.vat, 0) AS discount_vat
FROM goods g JOIN returned r ON r.batch_id = g.batch_id AND r.order_id = {_stripped("g.order_id")} AND r.sku_id = {_stripped("g.sku_id")}
LEFT JOIN taken t ON t.batch_id = g.batch_id AND t.order_id = g.order_id AND t.sku_id = g.sku_id"""

SHOP_UPLOAD_FILES_SQL = f"""WITH RECURSIVE {INVOICE_CTES},
invoices AS (
    SELECT split_part(batch_id, '/ecom_processed_data/', 1) AS data_root, batch_id, order_group, count(*) AS n_lines
    FROM invoice GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER w AS upload_group, CAST(sum(n_lines) OVER w AS BIGINT) AS total
    FROM invoices WINDOW w AS (PARTITION BY data_root ORDER BY batch_id, order_group NULLS LAST ROWS UNBOUNDED PRECEDING)
),
files AS (
    SELECT data_root, CAST(1 AS BIGINT) AS file_no, upload_group AS opens, total - n_lines AS lines_before FROM numbered WHERE upload_group = 1
    UNION ALL
    SELECT data_root, file_no + 1, opens, lines_before FROM (
        SELECT f.data_root, f.file_no, n.upload_group AS opens, n.total - n.n_lines AS lines_before,
               row_number() OVER (PARTITION BY f.data_root ORDER BY n.upload_group) AS place
        FROM files f JOIN numbered n ON n.data_root = f.data_root AND n.upload_group > f.opens AND n.total - f.lines_before > {MAX_LINES}
    ) WHERE place = 1
)
SELECT n.data_root, f.file_no, n.upload_group, n.batch_id, n.order_group,
       11 + n.total - n.n_lines - f.lines_before AS first_row, n.n_lines
FROM numbered n ASOF JOIN files f ON n.data_root = f.data_root AND n.upload_group >= f.opens"""
