"""A hand-computed invoice of one made-up workbook, checked line by line in
written order: bundle and gift shares, a 0% rate, unknown and unrated items,
repeated discount rows, a voucher rounding to no VAT, and fill-down."""

from __future__ import annotations

from vatline.config import InvoiceConfig
from vatline.operators import audits, cleaning, invoice
from vatline.schemas import ORDER_LINE_SCHEMA, PRODUCT_SCHEMA, SKU_DISCOUNT_SCHEMA

GIFT = "(Hàng khuyến mãi không thu tiền)"
VOUCHER = "Mã giảm giá và shop voucher"

# row_no, order_group, order_id, sku_id, item_code, item_name, item_price, item_quantity
ORDER_ROWS = [
    (11, 1, "ord1", "set", "A", "tea", 108000.0, 2.0),
    (12, None, None, None, "B", "cup", 55000.0, 1.0),
    (13, None, None, None, "C", "spoon", 0.0, None),
    (14, None, None, "tea", "A", "tea", 100000.0, 3.0),
    (15, 2, "ord2", "rice", "Z", "rice", 20000.0, 1.0),
    (16, 3, "ord3", "tray", "X", "tray", 30000.0, 2.0),
    (17, 4, "ord4", "card", "N", "card", None, 1.0),
    (18, 5, "ord5", "cup", "B", "cup", 11000.0, 1.0),
    (19, 6, "ord6", "cup", "B", "cup", 11000.0, 1.0),
    (20, 7, "ord7", "cup", "B", "cup", 11005.0, 1.0),
]
PRODUCTS = [("A", "Tea", "Box", 0.08), ("B", "Cup", "Piece", 0.10), ("C", "Spoon", "Piece", 0.10),
            ("Z", "Rice", "Bag", 0.0), ("N", "Card", "Piece", None)]
DISCOUNTS = [("ord1", "set", 29700.0), ("ord1", "tea", 5400.0), ("ord2", "rice", 2000.0), ("ord3", "tray", 1000.0),
             ("ord4", "card", 500.0), ("ord5", "cup", 1100.0), ("ord5", "cup", 3300.0), ("ord6", "cup", 4.0)]

# item_group, order_group, selection, item_code, item_name, item_unit, item_quantity,
# item_price_novat, total_value_novat, tax_percentage, tax_amount
EXPECTED = [
    (1, 1, 1, "A", "Tea", "Box", 2.0, 100000.0, 200000.0, 8, 16000.0),
    (2, 1, 1, "B", "Cup", "Piece", 1.0, 50000.0, 50000.0, 10, 5000.0),
    (3, 1, 5, "C", "Spoon" + GIFT, "Piece", 1.0, 0.0, 0.0, 10, 0.0),
    (4, 1, 1, "A", "Tea", "Box", 3.0, 92592.593, 277778.0, 8, 22222.0),
    (None, 1, 3, None, VOUCHER, "Lần", None, 14166.667, 14167.0, 8, 1133.0),
    (None, 1, 3, None, VOUCHER, "Lần", None, 18000.0, 18000.0, 10, 1800.0),
    (1, 2, 1, "Z", "Rice", "Bag", 1.0, 20000.0, 20000.0, 0, 0.0),
    (1, 3, 1, "X", None, None, 2.0, 30000.0, 60000.0, None, None),
    (1, 4, 1, "N", "Card", "Piece", 1.0, 30000.0, 30000.0, None, None),
    (1, 5, 1, "B", "Cup", "Piece", 1.0, 10000.0, 10000.0, 10, 1000.0),
    (None, 5, 3, None, VOUCHER, "Lần", None, 2000.0, 2000.0, 10, 200.0),
    (1, 6, 1, "B", "Cup", "Piece", 1.0, 10000.0, 10000.0, 10, 1000.0),
    (1, 7, 1, "B", "Cup", "Piece", 1.0, 10004.545, 10005.0, 10, 1000.0),
]

FIELDS = ["item_group", "order_group", "selection", "item_code", "item_name", "item_unit", "item_quantity",
          "item_price_novat", "total_value_novat", "tax_percentage", "tax_amount"]


def _tables(spark):
    names = ORDER_LINE_SCHEMA.fieldNames()
    rows = []
    for row_no, group, order, sku, code, name, price, qty in ORDER_ROWS:
        values = dict.fromkeys(names)
        values.update(batch_id="wb.xlsm", row_no=row_no, order_group=group, order_id=order, sku_id=sku,
                      item_code=code, item_name=name, item_price=price, item_quantity=qty)
        rows.append(tuple(values[n] for n in names))
    lines = cleaning.clean_order_lines(spark.createDataFrame(rows, ORDER_LINE_SCHEMA))
    products = spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)
    discounts = spark.createDataFrame([("wb.xlsm", *d) for d in DISCOUNTS], SKU_DISCOUNT_SCHEMA)
    return lines, discounts, products


def test_invoice_lines_of_the_worked_example(spark):
    lines, discounts, products = _tables(spark)
    out = invoice.invoice_lines(lines, discounts, products, InvoiceConfig()).collect()
    got = [tuple(getattr(r, f) for f in FIELDS) for r in out]
    assert got == EXPECTED
    assert {(r.receive_receipt, r.pay_method, r.pay_status, r.currency_code) for r in out} == {
        (1, "TM/CK", 2, "VND")
    }


def test_missing_products_of_the_worked_example(spark):
    lines, _, products = _tables(spark)
    assert [tuple(r) for r in audits.missing_products(lines, products).collect()] == [("X", "tray")]


def test_priced_lines_come_in_sheet_order(spark):
    from vatline.operators import pricing

    lines, _, products = _tables(spark)
    out = pricing.priced_lines(lines.repartition(4), products).collect()
    assert [r.row_no for r in out] == [r[0] for r in ORDER_ROWS]
