"""SQL statements of the invoice rules, for DuckDB over the same tables.

Each constant is one complete statement over views named after the tables
(`shop_order_lines`, `seller_discounts`, `catalog_items`, ...).  The tests run
them with DuckDB and compare the Spark jobs against them.  They restate the
rules independently of the Spark code: one window per workbook for the
fill-down, plain row numbers, ordered sums.
"""

from __future__ import annotations

from vatline.config import DEFAULT_BUYER_CODE, InvoiceConfig
from vatline.functions.text import STRIP_PATTERN

_C = InvoiceConfig()

_FILL_COLUMNS = [
    "order_group",
    "order_id",
    "sku_id",
    "product_name",
    "variation",
    "sku_unit_original_price",
    "quantity",
    "sku_subtotal_before_discount",
    "sku_subtotal_after_discount",
    "shipping_fee_after_discount",
    "original_shipping_fee",
    "order_amount",
    "shipping_provider_name",
    "date",
    "item_code",
    "item_name",
    "item_price",
    "item_quantity",
    "total_order_value",
]


def filled_ctes(source: str = "shop_order_lines") -> str:
    """CTEs `stripped` and `filled`: keys stripped, blanks filled from above."""
    stripped_cols = ",\n           ".join(
        f"regexp_replace({c}, '{STRIP_PATTERN}', '', 'g') AS {c}" if c in ("order_id", "sku_id") else c
        for c in _FILL_COLUMNS
    )
    filled_cols = ",\n           ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _FILL_COLUMNS)
    return f"""stripped AS (
    SELECT batch_id, row_no,
           {stripped_cols}
    FROM {source}
),
filled AS (
    SELECT batch_id, row_no,
           {filled_cols}
    FROM stripped
    WINDOW w AS (PARTITION BY batch_id ORDER BY row_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""


FILLED_CTES = filled_ctes()

PRICED_CTES = (
    FILLED_CTES
    + f""",
matched AS (
    SELECT f.batch_id, f.row_no, f.order_group, f.order_id, f.sku_id, f.item_code,
           f.item_price, f.item_quantity,
           c.item_name AS catalog_name, c.item_unit, c.tax_ratio,
           c.item_code IS NOT NULL AS in_catalog
    FROM filled f
    LEFT JOIN catalog_items c ON f.item_code = c.item_code
),
net_priced AS (
    SELECT *,
           round(item_price / (1 + coalesce(tax_ratio, 0)) * CAST(1000 AS DOUBLE)) / CAST(1000 AS DOUBLE)
               AS item_price_novat
    FROM matched
),
priced AS (
    SELECT batch_id, row_no, order_group, order_id, sku_id, item_code,
           row_number() OVER (PARTITION BY batch_id, order_id
                              ORDER BY order_group ASC NULLS LAST, row_no ASC NULLS LAST,
                                       catalog_name ASC NULLS LAST, item_unit ASC NULLS LAST,
                                       tax_ratio ASC NULLS LAST) AS item_group,
           CASE WHEN item_price = 0 THEN catalog_name || '{_C.gift_suffix}' ELSE catalog_name END
               AS item_name,
           item_unit, item_price, item_quantity, tax_ratio, item_price_novat,
           round(item_price_novat * item_quantity) AS total_value_novat,
           CAST(round_even(tax_ratio * 100, 0) AS INTEGER) AS tax_percentage,
           round(item_price_novat * item_quantity * tax_ratio) AS tax_amount,
           catalog_name, in_catalog
    FROM net_priced
)"""
)

SHARES_CTES = (
    PRICED_CTES
    + """,
joined_shares AS (
    SELECT p.batch_id, p.row_no, p.order_group, p.order_id, p.sku_id, p.item_code,
           p.tax_ratio, p.tax_percentage, d.sku_seller_discount,
           count(*) OVER (PARTITION BY p.batch_id, p.order_id, p.sku_id) AS n_shares
    FROM priced p
    LEFT JOIN seller_discounts d
      ON p.batch_id = d.batch_id AND p.order_id = d.order_id AND p.sku_id = d.sku_id
),
shares AS (
    SELECT *,
           sku_seller_discount / n_shares AS share,
           sku_seller_discount / n_shares / (1 + tax_ratio) AS net,
           sku_seller_discount / n_shares / (1 + tax_ratio) * tax_ratio AS vat
    FROM joined_shares
)"""
)

VOUCHER_CTES = (
    SHARES_CTES
    + f""",
voucher_sums AS (
    SELECT batch_id, order_group, tax_percentage,
           sum(net ORDER BY row_no, net, vat) AS sum_net,
           sum(vat ORDER BY row_no, net, vat) AS sum_vat
    FROM shares
    WHERE net IS NOT NULL OR vat IS NOT NULL
    GROUP BY batch_id, order_group, tax_percentage
),
vouchers AS (
    SELECT batch_id, order_group, tax_percentage,
           CAST(NULL AS BIGINT) AS item_group,
           3 AS selection,
           CAST(NULL AS VARCHAR) AS item_code,
           '{_C.voucher_name}' AS item_name,
           '{_C.voucher_unit}' AS item_unit,
           CAST(NULL AS DOUBLE) AS item_quantity,
           round(sum_net * CAST(1000 AS DOUBLE)) / CAST(1000 AS DOUBLE) AS item_price_novat,
           round(sum_net) AS total_value_novat,
           round(sum_vat) AS tax_amount
    FROM voucher_sums
    WHERE round(sum_net * CAST(1000 AS DOUBLE)) / CAST(1000 AS DOUBLE) <> 0
      AND round(sum_net) <> 0 AND round(sum_vat) <> 0
)"""
)


def _invoice_ctes(buyer_code: str = DEFAULT_BUYER_CODE) -> str:
    return (
        VOUCHER_CTES
        + f""",
invoice_union AS (
    SELECT batch_id, item_group, order_group,
           CASE WHEN item_code IS NOT NULL AND item_price_novat = 0 THEN 5
                WHEN item_code IS NOT NULL THEN 1 ELSE 3 END AS selection,
           item_code, item_name, item_unit, item_quantity, item_price_novat,
           total_value_novat, tax_percentage, tax_amount,
           row_no, catalog_name, item_unit AS unit_key, tax_ratio
    FROM priced
    UNION ALL
    SELECT batch_id, item_group, order_group, selection, item_code, item_name, item_unit,
           item_quantity, item_price_novat, total_value_novat, tax_percentage, tax_amount,
           CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE)
    FROM vouchers
),
invoice AS (
    SELECT batch_id, item_group, order_group,
           1 AS receive_receipt, '{buyer_code}' AS buyer_code,
           '{_C.buyer_legal_name}' AS buyer_legal_name, '{_C.pay_method}' AS pay_method,
           2 AS pay_status, '{_C.currency_code}' AS currency_code,
           selection, item_code, item_name, item_unit, item_quantity, item_price_novat,
           total_value_novat, tax_percentage, tax_amount,
           row_no, catalog_name, unit_key, tax_ratio
    FROM invoice_union
)"""
    )


INVOICE_CTES = _invoice_ctes()

_INVOICE_FIELDS = (
    "batch_id, item_group, order_group, receive_receipt, buyer_code, buyer_legal_name, "
    "pay_method, pay_status, currency_code, selection, item_code, item_name, item_unit, "
    "item_quantity, item_price_novat, total_value_novat, tax_percentage, tax_amount"
)

CLEAN_ORDER_LINES_SQL = f"WITH {FILLED_CTES}\nSELECT * FROM filled"

CLEAN_PRODUCTS_SQL = "SELECT item_code, item_name, item_unit, tax_ratio FROM catalog_items"

PRICED_LINES_SQL = f"""WITH {PRICED_CTES}
SELECT batch_id, row_no, order_group, order_id, sku_id, item_code, item_group, item_name,
       item_unit, item_price, item_quantity, tax_ratio, item_price_novat, total_value_novat,
       tax_percentage, tax_amount
FROM priced"""

LINE_DISCOUNT_SHARES_SQL = f"""WITH {SHARES_CTES}
SELECT batch_id, row_no, order_group, order_id, sku_id, item_code, tax_ratio, tax_percentage,
       sku_seller_discount, n_shares, share, net, vat
FROM shares"""

VOUCHER_LINES_SQL = f"""WITH {VOUCHER_CTES}
SELECT * FROM vouchers"""

INVOICE_LINES_SQL = f"""WITH {INVOICE_CTES}
SELECT {_INVOICE_FIELDS} FROM invoice
ORDER BY batch_id, order_group NULLS LAST, item_group NULLS LAST, tax_percentage NULLS LAST,
         row_no NULLS LAST"""

INVOICE_LAYOUT_SQL = f"""WITH {INVOICE_CTES}
SELECT batch_id,
       10 + row_number() OVER (PARTITION BY batch_id
                               ORDER BY order_group NULLS LAST, item_group NULLS LAST,
                                        tax_percentage NULLS LAST, row_no NULLS LAST,
                                        catalog_name NULLS LAST, unit_key NULLS LAST,
                                        tax_ratio NULLS LAST) AS sheet_row,
       {_INVOICE_FIELDS.replace('batch_id, ', '')}
FROM invoice"""
