"""Column names and types of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of the product-matching sheet, in sheet order (columns A-S).
SHEET_COLUMNS: list[tuple[str, T.DataType]] = [
    ("order_group", T.LongType()),
    ("order_id", T.StringType()),
    ("sku_id", T.StringType()),
    ("product_name", T.StringType()),
    ("variation", T.StringType()),
    ("sku_unit_original_price", T.DoubleType()),
    ("quantity", T.DoubleType()),
    ("sku_subtotal_before_discount", T.DoubleType()),
    ("sku_subtotal_after_discount", T.DoubleType()),
    ("shipping_fee_after_discount", T.DoubleType()),
    ("original_shipping_fee", T.DoubleType()),
    ("order_amount", T.DoubleType()),
    ("shipping_provider_name", T.StringType()),
    ("date", T.StringType()),
    ("item_code", T.StringType()),
    ("item_name", T.StringType()),
    ("item_price", T.DoubleType()),
    ("item_quantity", T.DoubleType()),
    ("total_order_value", T.DoubleType()),
]
SHEET_COLUMN_NAMES = [name for name, _ in SHEET_COLUMNS]
NUMERIC_SHEET_COLUMNS = [name for name, t in SHEET_COLUMNS if not isinstance(t, T.StringType)]

ORDER_LINE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType()), T.StructField("row_no", T.LongType())]
    + [T.StructField(n, t) for n, t in SHEET_COLUMNS]
)

SKU_DISCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("sku_seller_discount", T.DoubleType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("item_code", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_unit", T.StringType()),
        T.StructField("tax_ratio", T.DoubleType()),
    ]
)

# The 17 invoice fields, in the order the invoicing system expects.
INVOICE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("item_group", T.LongType()),
    ("order_group", T.LongType()),
    ("receive_receipt", T.IntegerType()),
    ("buyer_code", T.StringType()),
    ("buyer_legal_name", T.StringType()),
    ("pay_method", T.StringType()),
    ("pay_status", T.IntegerType()),
    ("currency_code", T.StringType()),
    ("selection", T.IntegerType()),
    ("item_code", T.StringType()),
    ("item_name", T.StringType()),
    ("item_unit", T.StringType()),
    ("item_quantity", T.DoubleType()),
    ("item_price_novat", T.DoubleType()),
    ("total_value_novat", T.DoubleType()),
    ("tax_percentage", T.IntegerType()),
    ("tax_amount", T.DoubleType()),
]
INVOICE_COLUMN_NAMES = [name for name, _ in INVOICE_COLUMNS]

INVOICE_LINE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType())] + [T.StructField(n, t) for n, t in INVOICE_COLUMNS]
)

INVOICE_TABLE_SCHEMA = T.StructType(
    INVOICE_LINE_SCHEMA.fields + [T.StructField("written_at", T.TimestampType())]
)

SHEET_ROW_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)
