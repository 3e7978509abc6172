"""SQL statements for DuckDB stating what the cell-decoding and folder
checks return, over views named after the tables (`workbook_cells`,
`workbook_files`).  The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from vatline.functions.text import MISSING_MARKERS, NUMBER_PATTERN
from vatline.plans.sql import filled_ctes
from vatline.schemas import SHEET_COLUMNS

_MARKERS = ", ".join("'" + m + "'" for m in MISSING_MARKERS)


def _text(cell: str) -> str:
    return f"CASE WHEN {cell} IN ({_MARKERS}) THEN NULL ELSE {cell} END"


def violates(cell: str, whole: bool) -> str:
    bad = f"NOT regexp_matches({cell}, '{NUMBER_PATTERN}')"
    if whole:
        value = f"TRY_CAST(trim({cell}) AS DOUBLE)"
        bad = f"({bad} OR {value} <> floor({value}))"
    return f"({cell} IS NOT NULL AND {cell} NOT IN ({_MARKERS}) AND {bad})"


_NUMERIC = [(i + 1, n, t.typeName() == "long") for i, (n, t) in enumerate(SHEET_COLUMNS) if t.typeName() != "string"]

_HAS_CONTENT = "len(list_filter(cells, lambda x: x IS NOT NULL AND x <> '')) > 0"

GATE_CTE = """gate AS (
    SELECT batch_id,
           list_filter([CASE WHEN NOT bool_or(sheet = 'GHEPSP') THEN 'GHEPSP' END,
                        CASE WHEN NOT bool_or(sheet = 'NGUON') THEN 'NGUON' END],
                       lambda x: x IS NOT NULL) AS missing
    FROM workbook_cells GROUP BY batch_id
),
accepted AS (
    SELECT * FROM workbook_cells WHERE batch_id IN (SELECT batch_id FROM gate WHERE len(missing) = 0)
)"""

REQUIRED_SHEET_GATE_SQL = f"""WITH {GATE_CTE}
SELECT batch_id, missing, len(missing) = 0 AS accepted FROM gate"""

FIRST_VALID_BATCH_SQL = f"""WITH {GATE_CTE}
SELECT min(batch_id) AS batch_id FROM gate WHERE len(missing) = 0 HAVING min(batch_id) IS NOT NULL"""


def _violation_select(source: str) -> str:
    parts = []
    for pos, name, whole in _NUMERIC:
        cell = f"cells[{pos}]"
        parts.append(
            f"SELECT batch_id, CAST(row_no AS BIGINT) AS row_no, '{name}' AS \"column\", {cell} AS cell_value "
            f"FROM {source} WHERE sheet = 'GHEPSP' AND row_no >= 11 AND {violates(cell, whole)}"
        )
    return "\nUNION ALL\n".join(parts)


NUMERIC_CELL_VIOLATIONS_SQL = _violation_select("workbook_cells")


def _typed(pos: int, name: str, type_name: str) -> str:
    text = _text(f"cells[{pos}]")
    if type_name == "string":
        return f"{text} AS {name}"
    value = f"CASE WHEN regexp_matches({text}, '{NUMBER_PATTERN}') THEN CAST(trim({text}) AS DOUBLE) END"
    if type_name == "long":
        return f"CASE WHEN {value} = floor({value}) THEN CAST({value} AS BIGINT) END AS {name}"
    return f"{value} AS {name}"


_TYPED_COLUMNS = ",\n           ".join(_typed(i + 1, n, t.typeName()) for i, (n, t) in enumerate(SHEET_COLUMNS))

ORDER_LINES_FROM_CELLS_SQL = f"""WITH {GATE_CTE},
bad AS (SELECT DISTINCT batch_id FROM ({_violation_select("accepted")})),
last_rows AS (
    SELECT batch_id, max(CASE WHEN {_HAS_CONTENT} THEN row_no END) AS last_row
    FROM accepted WHERE sheet = 'GHEPSP' GROUP BY batch_id
),
decoded_lines AS (
    SELECT a.batch_id, CAST(a.row_no AS BIGINT) AS row_no,
           {_TYPED_COLUMNS}
    FROM accepted a JOIN last_rows l ON a.batch_id = l.batch_id
    WHERE a.sheet = 'GHEPSP' AND a.row_no >= 11 AND a.row_no <= l.last_row
      AND a.batch_id NOT IN (SELECT batch_id FROM bad)
),
{filled_ctes("decoded_lines")}
SELECT * FROM filled"""

_HEADERS_CTE = """headers AS (
    SELECT batch_id,
           max(coalesce(list_position(cells, 'Order ID'), 0)) AS p_order,
           max(coalesce(list_position(cells, 'SKU ID'), 0)) AS p_sku,
           max(coalesce(list_position(cells, 'SKU Seller Discount'), 0)) AS p_disc
    FROM {src} WHERE sheet = 'NGUON' AND row_no = 1 GROUP BY batch_id
),
checked AS (
    SELECT p.batch_id,
           list_filter([CASE WHEN coalesce(h.p_order, 0) = 0 THEN 'Order ID' END,
                        CASE WHEN coalesce(h.p_sku, 0) = 0 THEN 'SKU ID' END,
                        CASE WHEN coalesce(h.p_disc, 0) = 0 THEN 'SKU Seller Discount' END],
                       lambda x: x IS NOT NULL) AS missing_headers,
           h.p_order, h.p_sku, h.p_disc
    FROM (SELECT DISTINCT batch_id FROM {src} WHERE sheet = 'NGUON') p
    LEFT JOIN headers h ON p.batch_id = h.batch_id
)"""

DISCOUNT_HEADER_CHECK_SQL = f"""WITH {_HEADERS_CTE.format(src="workbook_cells")}
SELECT batch_id, missing_headers, len(missing_headers) = 0 AS accepted FROM checked"""

_DISCOUNT_ROWS = f"""{GATE_CTE},
{_HEADERS_CTE.format(src="accepted")},
last_rows AS (
    SELECT batch_id, max(CASE WHEN {_HAS_CONTENT} THEN row_no END) AS last_row
    FROM accepted WHERE sheet = 'NGUON' GROUP BY batch_id
),
discount_rows AS (
    SELECT a.batch_id, CAST(a.row_no AS BIGINT) AS row_no,
           a.cells[c.p_order] AS order_id, a.cells[c.p_sku] AS sku_id, a.cells[c.p_disc] AS discount
    FROM accepted a
    JOIN checked c ON a.batch_id = c.batch_id AND len(c.missing_headers) = 0
    JOIN last_rows l ON a.batch_id = l.batch_id
    WHERE a.sheet = 'NGUON' AND a.row_no >= 2 AND a.row_no <= l.last_row
)"""

DISCOUNT_CELL_VIOLATIONS_SQL = f"""WITH {_DISCOUNT_ROWS}
SELECT batch_id, row_no, 'sku_seller_discount' AS "column", discount AS cell_value
FROM discount_rows WHERE {violates("discount", False)}"""

SKU_DISCOUNTS_FROM_CELLS_SQL = f"""WITH {_DISCOUNT_ROWS}
SELECT batch_id, {_text("order_id")} AS order_id, {_text("sku_id")} AS sku_id,
       CASE WHEN regexp_matches({_text("discount")}, '{NUMBER_PATTERN}')
            THEN CAST(trim(discount) AS DOUBLE) END AS sku_seller_discount
FROM discount_rows
WHERE batch_id NOT IN (SELECT batch_id FROM discount_rows WHERE {violates("discount", False)})"""

WORKBOOK_SHEET_COUNTS_SQL = """SELECT batch_id, sheet, count(*) AS n_rows, max(CAST(row_no AS BIGINT)) AS max_row_no,
       count(*) FILTER (WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0) AS n_nonblank
FROM workbook_cells GROUP BY batch_id, sheet"""

WORKBOOK_DISCOVERY_SQL = """SELECT path, substr(path, 1, strpos(path, '/ecom_processed_data/') - 1) AS data_root,
       file_name, starts_with(file_name, '~$') AS is_lock
FROM workbook_files
WHERE folder = 'ecom_processed_data' AND suffix(lower(file_name), '.xlsm')"""

INPUT_MANIFEST_AUDIT_SQL = """WITH listed AS (
    SELECT path, substr(path, 1, strpos(path, '/' || folder || '/') - 1) AS data_root,
           CASE WHEN starts_with(file_name, '~$') THEN NULL
                WHEN folder = 'ecom_processed_data' AND suffix(lower(file_name), '.xlsm') THEN 'orders'
                WHEN folder = 'invoice_template' AND suffix(lower(file_name), '.xls') THEN 'template'
                WHEN folder = 'product_data' AND suffix(lower(file_name), '.xlsx') THEN 'catalog'
           END AS role
    FROM workbook_files
),
counts AS (
    SELECT data_root, role, count(DISTINCT path) AS n FROM listed WHERE role IS NOT NULL GROUP BY ALL
),
roles(role) AS (VALUES ('orders'), ('template'), ('catalog'))
SELECT r.data_root, roles.role, CAST(coalesce(c.n, 0) AS INTEGER) AS n_files,
       CASE roles.role WHEN 'orders' THEN coalesce(c.n, 0) >= 1
                       WHEN 'template' THEN coalesce(c.n, 0) = 1
                       ELSE coalesce(c.n, 0) >= 1 END AS ok
FROM (SELECT DISTINCT data_root FROM listed) r CROSS JOIN roles
LEFT JOIN counts c ON c.data_root = r.data_root AND c.role = roles.role"""
