"""Seller discounts turned into one voucher line per invoice and VAT rate.

A SKU's discount is split equally over the SKU's lines (gifts included),
VAT is separated from each share at the line's rate, and the shares are
totalled per invoice and rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatline.config import InvoiceConfig
from vatline.functions import money

SHARE_COLUMNS = [
    "batch_id",
    "row_no",
    "order_group",
    "order_id",
    "sku_id",
    "item_code",
    "tax_ratio",
    "tax_percentage",
    "sku_seller_discount",
    "n_shares",
    "share",
    "net",
    "vat",
]

VOUCHER_COLUMNS = [
    "batch_id",
    "order_group",
    "tax_percentage",
    "item_group",
    "selection",
    "item_code",
    "item_name",
    "item_unit",
    "item_quantity",
    "item_price_novat",
    "total_value_novat",
    "tax_amount",
]

SKU_KEY = ["batch_id", "order_id", "sku_id"]


def line_discount_shares(priced: DataFrame, discounts: DataFrame) -> DataFrame:
    """Every priced line paired with every discount row of its SKU.

    The discount side is matched exactly (not stripped); a line without a
    match stays once with a NULL discount.  `n_shares` counts the joined rows
    of the SKU, so m discount rows on a SKU allocate their mean.  A line
    without a rate has NULL `net` and `vat`.
    """
    d = discounts.select(*SKU_KEY, "sku_seller_discount")
    joined = priced.select(
        "batch_id", "row_no", "order_group", "order_id", "sku_id", "item_code", "tax_ratio", "tax_percentage"
    ).join(d, on=SKU_KEY, how="left")
    n = F.count(F.lit(1)).over(Window.partitionBy(*SKU_KEY))
    return (
        joined.withColumn("n_shares", n)
        .withColumn("share", F.col("sku_seller_discount") / F.col("n_shares"))
        .withColumn("net", money.discount_net(F.col("share"), F.col("tax_ratio")))
        .withColumn("vat", money.discount_vat(F.col("net"), F.col("tax_ratio")))
        .select(*SHARE_COLUMNS)
    )


def voucher_totals(shares: DataFrame) -> DataFrame:
    """Per (batch, invoice, rate): shares summed in sheet-row order.

    The sums are folded in sheet-row order (then by value), because a sum of
    doubles depends on its order and the totals are rounded afterwards.  The
    fold runs in a window frame over the group, which Spark buffers with
    spilling rather than collecting the group into memory.
    """
    valued = shares.where(F.col("net").isNotNull() | F.col("vat").isNotNull())
    key = ["batch_id", "order_group", "tax_percentage"]
    ordered = Window.partitionBy(*key).orderBy("row_no", "net", "vat")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        valued.select(
            *key,
            F.sum("net").over(whole).alias("sum_net"),
            F.sum("vat").over(whole).alias("sum_vat"),
            F.row_number().over(ordered).alias("_rn"),
        )
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def voucher_lines(shares: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """One deduction line per invoice and VAT rate.

    Unit price R3(sum net), total R0(sum net), VAT R0(sum vat).  A line is
    kept only when all three are non-NULL and non-zero, so discounts on
    unrated or 0% goods, and vouchers whose VAT rounds to 0, disappear; this
    follows the invoicing rules as issued, and `lost_discounts` reports the
    money concerned.  Amounts stay positive; the NULL `item_group` and
    selection 3 mark the deduction.
    """
    config = config or InvoiceConfig()
    totals = voucher_totals(shares)
    out = totals.select(
        "batch_id",
        "order_group",
        "tax_percentage",
        F.lit(None).cast("long").alias("item_group"),
        F.lit(money.KIND_DISCOUNT).alias("selection"),
        F.lit(None).cast("string").alias("item_code"),
        F.lit(config.voucher_name).alias("item_name"),
        F.lit(config.voucher_unit).alias("item_unit"),
        F.lit(None).cast("double").alias("item_quantity"),
        money.r3(F.col("sum_net")).alias("item_price_novat"),
        money.r0(F.col("sum_net")).alias("total_value_novat"),
        money.r0(F.col("sum_vat")).alias("tax_amount"),
    )
    keep = F.lit(True)
    for c in ("item_price_novat", "total_value_novat", "tax_amount"):
        keep = keep & F.col(c).isNotNull() & (F.col(c) != 0)
    return out.where(keep)
