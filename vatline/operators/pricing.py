"""Order lines matched to the catalog, numbered and priced without VAT."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatline.config import InvoiceConfig
from vatline.functions import money

PRICED_COLUMNS = [
    "batch_id",
    "row_no",
    "order_group",
    "order_id",
    "sku_id",
    "item_code",
    "item_group",
    "item_name",
    "item_unit",
    "item_price",
    "item_quantity",
    "tax_ratio",
    "item_price_novat",
    "total_value_novat",
    "tax_percentage",
    "tax_amount",
]


def match_catalog(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join clean order lines to the catalog on the exact item code.

    Adds `catalog_name`, `item_unit`, `tax_ratio` and `in_catalog` (true when
    some catalog row matched).  A code listed twice gives two rows.  Spark
    broadcasts the catalog while it is small; beyond that, adaptive execution
    splits the partition of a code that a large share of the lines carries.
    """
    catalog = products.select(
        "item_code",
        F.col("item_name").alias("catalog_name"),
        "item_unit",
        "tax_ratio",
        F.lit(True).alias("in_catalog"),
    )
    base = lines.select(
        "batch_id", "row_no", "order_group", "order_id", "sku_id", "item_code", "item_price", "item_quantity"
    )
    matched = base.join(catalog, "item_code", "left")
    return matched.withColumn("in_catalog", F.coalesce(F.col("in_catalog"), F.lit(False)))


def add_prices(matched: DataFrame, config: InvoiceConfig) -> DataFrame:
    """Net unit price, net total, VAT and rate of each matched line."""
    p, q, t = F.col("item_price"), F.col("item_quantity"), F.col("tax_ratio")
    net = money.net_unit_price(p, t)
    return (
        matched.withColumn("item_price_novat", net)
        .withColumn("total_value_novat", money.net_line_total(F.col("item_price_novat"), q))
        .withColumn("tax_amount", money.line_vat(F.col("item_price_novat"), q, t))
        .withColumn("tax_percentage", money.vat_percentage(t))
        .withColumn("item_name", money.gift_label(F.col("catalog_name"), p, config))
    )


def number_lines(priced: DataFrame) -> DataFrame:
    """`item_group` = 1, 2, ... within each order, in invoice order.

    Ordered by invoice number and sheet row; a code listed twice in the
    catalog is ordered by catalog name, unit and rate.
    """
    w = Window.partitionBy("batch_id", "order_id").orderBy(
        F.col("order_group").asc_nulls_last(),
        F.col("row_no").asc_nulls_last(),
        F.col("catalog_name").asc_nulls_last(),
        F.col("item_unit").asc_nulls_last(),
        F.col("tax_ratio").asc_nulls_last(),
    )
    return priced.withColumn("item_group", F.row_number().over(w).cast("long"))


def priced_lines_detail(
    lines: DataFrame, products: DataFrame, config: InvoiceConfig | None = None
) -> DataFrame:
    """Priced and numbered lines, keeping `catalog_name` and `in_catalog`."""
    config = config or InvoiceConfig()
    return number_lines(add_prices(match_catalog(lines, products), config))


def in_sheet_order(df: DataFrame) -> DataFrame:
    """Rows by workbook and sheet row, for results read as they were entered.

    A global sort: Spark samples the keys and range-partitions the rows, so
    a large workbook is spread over many tasks.  Rows of one sheet row (a
    code listed twice in the catalog) follow in catalog name, unit and rate
    order.
    """
    return df.orderBy(
        "batch_id",
        "row_no",
        F.col("catalog_name").asc_nulls_last(),
        F.col("item_unit").asc_nulls_last(),
        F.col("tax_ratio").asc_nulls_last(),
    )


def priced_lines(lines: DataFrame, products: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Each clean order line with catalog fields, line number and VAT split.

    `item_price_novat` = R3(price / (1 + rate or 0)), `total_value_novat` =
    R0(net price * quantity), `tax_amount` = R0(net price * quantity * rate),
    `tax_percentage` = rate * 100 rounded half to even.  Unknown items and
    missing rates keep the gross price and get NULL VAT.  Gifts (gross price
    0) get the gift suffix on their catalog name.  Lines come in sheet order.
    """
    return in_sheet_order(priced_lines_detail(lines, products, config)).select(*PRICED_COLUMNS)
