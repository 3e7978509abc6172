"""The 17-column electronic-invoice lines and their sheet layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatline.config import InvoiceConfig
from vatline.functions import money
from vatline.operators.fill import position_within
from vatline.operators.pricing import priced_lines_detail
from vatline.operators.vouchers import line_discount_shares, voucher_lines
from vatline.schemas import INVOICE_COLUMN_NAMES

# Columns that fix the written order but are not invoice fields.
ORDER_HELPERS = ["row_no", "catalog_name", "unit_key", "tax_ratio"]

# Invoices per numbering bucket when sheet rows are counted in parallel.
LAYOUT_BUCKET_INVOICES = 1 << 14


def _header_fields(config: InvoiceConfig) -> list:
    return [
        F.lit(config.receive_receipt).alias("receive_receipt"),
        F.lit(config.buyer_code).alias("buyer_code"),
        F.lit(config.buyer_legal_name).alias("buyer_legal_name"),
        F.lit(config.pay_method).alias("pay_method"),
        F.lit(config.pay_status).alias("pay_status"),
        F.lit(config.currency_code).alias("currency_code"),
    ]


def _invoice_select(df: DataFrame, selection, config: InvoiceConfig, helpers: list) -> DataFrame:
    return df.select(
        "batch_id",
        F.col("item_group").cast("long").alias("item_group"),
        F.col("order_group").cast("long").alias("order_group"),
        *_header_fields(config),
        selection.cast("int").alias("selection"),
        F.col("item_code").cast("string").alias("item_code"),
        F.col("item_name").cast("string").alias("item_name"),
        F.col("item_unit").cast("string").alias("item_unit"),
        F.col("item_quantity").cast("double").alias("item_quantity"),
        F.col("item_price_novat").cast("double").alias("item_price_novat"),
        F.col("total_value_novat").cast("double").alias("total_value_novat"),
        F.col("tax_percentage").cast("int").alias("tax_percentage"),
        F.col("tax_amount").cast("double").alias("tax_amount"),
        *helpers,
    )


def invoice_lines_detail(
    lines: DataFrame,
    discounts: DataFrame,
    products: DataFrame,
    config: InvoiceConfig | None = None,
) -> DataFrame:
    """Goods, gift and voucher lines of every batch, with sort helpers.

    `lines` are clean order lines, `discounts` clean seller discounts and
    `products` the clean catalog.  The helpers (`row_no`, `catalog_name`,
    `unit_key`, `tax_ratio`) are NULL on vouchers.
    """
    return priced_invoice_detail(priced_lines_detail(lines, products, config), discounts, config)


def priced_invoice_detail(
    priced: DataFrame, discounts: DataFrame, config: InvoiceConfig | None = None
) -> DataFrame:
    """`invoice_lines_detail` from lines that are priced already.

    Goods and vouchers both read `priced`, so a stored one spares its work.
    """
    config = config or InvoiceConfig()
    goods = _invoice_select(
        priced,
        money.line_kind(F.col("item_code"), F.col("item_price_novat")),
        config,
        [
            F.col("row_no").cast("long"),
            F.col("catalog_name"),
            F.col("item_unit").alias("unit_key"),
            F.col("tax_ratio"),
        ],
    )
    vouchers = _invoice_select(
        voucher_lines(line_discount_shares(priced, discounts), config),
        F.col("selection"),
        config,
        [
            F.lit(None).cast("long").alias("row_no"),
            F.lit(None).cast("string").alias("catalog_name"),
            F.lit(None).cast("string").alias("unit_key"),
            F.lit(None).cast("double").alias("tax_ratio"),
        ],
    )
    return goods.unionByName(vouchers)


def invoice_sort_keys() -> list:
    """Written order within a batch; NULLs last, so vouchers follow goods."""
    return [
        F.col("order_group").asc_nulls_last(),
        F.col("item_group").asc_nulls_last(),
        F.col("tax_percentage").asc_nulls_last(),
        F.col("row_no").asc_nulls_last(),
        F.col("catalog_name").asc_nulls_last(),
        F.col("unit_key").asc_nulls_last(),
        F.col("tax_ratio").asc_nulls_last(),
    ]


def invoice_lines(
    lines: DataFrame,
    discounts: DataFrame,
    products: DataFrame,
    config: InvoiceConfig | None = None,
) -> DataFrame:
    """The invoice of every workbook: `batch_id` plus the 17 invoice fields.

    Sorted by batch, then invoice number, line number and rate with NULLs
    last, then sheet row.
    """
    return in_written_order(invoice_lines_detail(lines, discounts, products, config))


def in_written_order(detail: DataFrame) -> DataFrame:
    """Invoice lines sorted as they are written, without the sort helpers."""
    return detail.orderBy(F.col("batch_id"), *invoice_sort_keys()).select(
        "batch_id", *INVOICE_COLUMN_NAMES
    )


def invoice_layout(detail: DataFrame) -> DataFrame:
    """Number each batch's invoice lines from sheet row 11, in written order.

    `detail` is the output of `invoice_lines_detail`.  Numbering runs in
    parallel over buckets of invoice numbers (see `position_within`), so a
    very large workbook is not numbered by a single task.
    """
    bucket = F.coalesce(
        F.floor(F.col("order_group") / F.lit(LAYOUT_BUCKET_INVOICES)).cast("long"),
        F.lit(2**62),
    )
    numbered = position_within(detail, ["batch_id"], bucket, invoice_sort_keys(), name="_position")
    return numbered.select(
        "batch_id",
        (F.col("_position") + F.lit(10)).cast("long").alias("sheet_row"),
        *INVOICE_COLUMN_NAMES,
    )
