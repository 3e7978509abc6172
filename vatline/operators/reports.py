"""Reports over invoice lines: totals per invoice, run summaries, VAT for
tax filing, and comparisons with the invoice table written by earlier runs.

Voucher lines carry positive amounts; a NULL `item_group` is what marks
them as deductions, so every report here separates the two by that field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatline.functions.money import KIND_DISCOUNT, KIND_GIFT, KIND_GOODS
from vatline.operators.audits import order_month
from vatline.schemas import INVOICE_COLUMN_NAMES

INVOICE_KEY = ["batch_id", "order_group"]


def _is_goods() -> Column:
    return F.col("item_group").isNotNull()


def _is_voucher() -> Column:
    return F.col("item_group").isNull()


def _sum_where(cond: Column, value: str) -> Column:
    """Sum of `value` over rows meeting `cond`; NULLs add nothing, empty is 0."""
    return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0.0))


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per invoice: goods net and VAT, deductions and the amount payable."""
    return (
        lines.groupBy(*INVOICE_KEY)
        .agg(
            F.count(F.col("item_group")).alias("n_lines"),
            _sum_where(_is_goods(), "total_value_novat").alias("goods_net"),
            _sum_where(_is_goods(), "tax_amount").alias("goods_vat"),
            _sum_where(_is_voucher(), "total_value_novat").alias("discount_net"),
            _sum_where(_is_voucher(), "tax_amount").alias("discount_vat"),
        )
        .withColumn(
            "payable",
            F.col("goods_net") + F.col("goods_vat") - F.col("discount_net") - F.col("discount_vat"),
        )
    )


def batch_invoice_summary(lines: DataFrame) -> DataFrame:
    """Per workbook: invoices, goods, gifts, uncoded lines, vouchers, unrated."""

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    sel = F.col("selection")
    return lines.groupBy("batch_id").agg(
        F.count_distinct("order_group").alias("n_invoices"),
        n(sel == KIND_GOODS).alias("n_goods"),
        n(sel == KIND_GIFT).alias("n_gifts"),
        n((sel == KIND_DISCOUNT) & _is_goods()).alias("n_uncoded"),
        n(_is_voucher()).alias("n_vouchers"),
        n(_is_goods() & F.col("tax_percentage").isNull()).alias("n_unrated"),
    )


def invoice_months(clean_lines: DataFrame) -> DataFrame:
    """Month of each invoice: that of its first sheet row's order date."""
    return clean_lines.groupBy(*INVOICE_KEY).agg(
        order_month(F.min_by("date", "row_no")).alias("month")
    )


def vat_by_month(lines: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Net sales and output VAT per month and rate, after vouchers."""
    months = invoice_months(clean_lines)
    cond = [lines[k].eqNullSafe(months[k]) for k in INVOICE_KEY]
    dated = lines.join(months, cond, "left").select(
        lines["item_group"], lines["total_value_novat"], lines["tax_amount"], lines["tax_percentage"], months["month"]
    )
    return dated.groupBy("month", "tax_percentage").agg(
        (_sum_where(_is_goods(), "total_value_novat") - _sum_where(_is_voucher(), "total_value_novat")).alias("net"),
        (_sum_where(_is_goods(), "tax_amount") - _sum_where(_is_voucher(), "tax_amount")).alias("vat"),
    )


def issued_vat_by_rate(prior: DataFrame) -> DataFrame:
    """VAT already issued per workbook and rate, goods and vouchers apart."""
    return prior.groupBy("batch_id", "tax_percentage").agg(
        _sum_where(_is_goods(), "total_value_novat").alias("goods_net"),
        _sum_where(_is_goods(), "tax_amount").alias("goods_vat"),
        _sum_where(_is_voucher(), "total_value_novat").alias("voucher_net"),
        _sum_where(_is_voucher(), "tax_amount").alias("voucher_vat"),
    )


def top_items_by_net_sales(lines: DataFrame, k: int = 20) -> DataFrame:
    """The `k` catalog items with the largest net invoiced value.

    Ties go to the smaller item code.  The limit is a distributed top-k
    (each task keeps its best `k`), and the rank is numbered over those `k`
    rows only.
    """
    per_item = (
        lines.where(_is_goods() & F.col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(
            F.coalesce(F.sum("total_value_novat"), F.lit(0.0)).alias("net_sales"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    order = [F.col("net_sales").desc(), F.col("item_code").asc()]
    top = per_item.orderBy(*order).limit(k).coalesce(1)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "item_code", "net_sales", "n_lines"
    )


def invoice_rerun_diff(prior: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Per workbook: issued and new line counts, and whether they are equal.

    The two sides are compared as multisets of the 17 invoice fields by
    counting each distinct line on both sides; NULLs compare equal.
    """
    fields = INVOICE_COLUMN_NAMES
    signed = prior.select("batch_id", *fields, F.lit(1).alias("_p"), F.lit(0).alias("_n")).unionByName(
        new_lines.select("batch_id", *fields, F.lit(0).alias("_p"), F.lit(1).alias("_n"))
    )
    per_line = signed.groupBy("batch_id", *fields).agg(F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
    return per_line.groupBy("batch_id").agg(
        F.sum("_p").cast("long").alias("prior_lines"),
        F.sum("_n").cast("long").alias("new_lines"),
        F.bool_and(F.col("_p") == F.col("_n")).alias("same"),
    )


def lost_discounts(shares: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Discount money that no voucher line carries, per invoice and rate.

    `lost` is the gross share total of a group without a voucher line;
    `reason` tells why: no rate, a 0% rate, or totals rounding to zero.
    """
    key = ["batch_id", "order_group", "tax_percentage"]
    groups = shares.groupBy(*key).agg(F.sum("share").alias("lost"))
    kept = vouchers.select(*key)
    cond = [groups[k].eqNullSafe(kept[k]) for k in key]
    reason = (
        F.when(F.col("tax_percentage").isNull(), F.lit("no_rate"))
        .when(F.col("tax_percentage") == 0, F.lit("zero_rate"))
        .otherwise(F.lit("rounded_zero"))
    )
    return (
        groups.join(kept, cond, "left_anti")
        .where(F.col("lost").isNotNull() & (F.col("lost") != 0))
        .select(*key, "lost", reason.alias("reason"))
    )
