"""Typed sheet tables to clean inputs of the invoice.

Order-line sheets write an order's and a SKU's fields only on their first
row and pad IDs with white space.  `clean_order_lines` strips the two join
keys and fills every blank from the row above, per workbook in sheet order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatline.functions.money import nan_to_null
from vatline.functions.text import strip_ws
from vatline.operators.fill import DEFAULT_CHUNK_ROWS, forward_fill
from vatline.schemas import SHEET_COLUMNS, SHEET_COLUMN_NAMES


def typed_sheet_columns(df: DataFrame) -> list:
    """The 19 sheet columns cast to their types, with NaN read as NULL."""
    out = []
    for name, dtype in SHEET_COLUMNS:
        c = F.col(name).cast(dtype)
        if isinstance(dtype, T.DoubleType):
            c = nan_to_null(c)
        out.append(c.alias(name))
    return out


def strip_order_keys(df: DataFrame) -> DataFrame:
    """Strip Unicode white space around `order_id` and `sku_id`.

    Only these two keys are stripped; `item_code` and all names stay as
    written, so a padded code will not match the catalog.
    """
    return df.withColumn("order_id", strip_ws(F.col("order_id"))).withColumn(
        "sku_id", strip_ws(F.col("sku_id"))
    )


def clean_order_lines(df: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Typed order-line rows to complete lines.

    Input has `batch_id`, `row_no` and the 19 sheet columns.  Keys are
    stripped first (a whitespace-only ID becomes '' and counts as a value);
    then each NULL takes the nearest value above it in its batch.  A fully
    blank row becomes a copy of the line above; rows are never dropped.
    """
    typed = df.select(F.col("batch_id"), F.col("row_no").cast("long"), *typed_sheet_columns(df))
    return forward_fill(strip_order_keys(typed), SHEET_COLUMN_NAMES, chunk_rows=chunk_rows)


def clean_products(df: DataFrame) -> DataFrame:
    """Catalog rows reduced to the four fields the invoice uses, row for row.

    Codes and names are kept exactly, so repeated or padded codes stay.
    """
    return df.select(
        F.col("item_code").cast("string"),
        F.col("item_name").cast("string"),
        F.col("item_unit").cast("string"),
        nan_to_null(F.col("tax_ratio").cast("double")).alias("tax_ratio"),
    )


def clean_sku_discounts(df: DataFrame) -> DataFrame:
    """Seller discounts per order and SKU; IDs are not stripped."""
    return df.select(
        F.col("batch_id"),
        F.col("order_id").cast("string"),
        F.col("sku_id").cast("string"),
        nan_to_null(F.col("sku_seller_discount").cast("double")).alias("sku_seller_discount"),
    )
