"""Checks of the inputs that explain, before invoicing, why an invoice will
look wrong: uncatalogued items, repeated rows and codes, padded keys,
discounts that reach no line, workbooks delivered twice.

Every check is a grouping or a join on its natural key.  Where one key can
be hot (a single item code carries a large share of the lines), the rows are
reduced with a map-side partial aggregate before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatline.functions.money import nan_to_null
from vatline.functions.text import is_padded
from vatline.schemas import SHEET_COLUMN_NAMES, SHEET_COLUMNS
from vatline.sources import tables as T

SKU_KEY = ["batch_id", "order_id", "sku_id"]


def gross_value(price: Column, quantity: Column) -> Column:
    """price * quantity when both are known, else NULL (adds nothing to a sum)."""
    return F.when(price.isNotNull() & quantity.isNotNull(), price * quantity)


def missing_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (item_code, item_name) sold whose code is not in the catalog.

    Codes and names compare exactly.  Pairs are made distinct before the
    anti-join, so a hot code reaches the shuffle once per task.
    """
    sold = lines.where(F.col("item_code").isNotNull()).select("item_code", "item_name").distinct()
    return sold.join(products.select("item_code").distinct(), "item_code", "left_anti")


def missing_product_count(missing: DataFrame) -> DataFrame:
    """Rows of the missing-product report; 0 when it is empty."""
    return missing.agg(F.count(F.lit(1)).cast("long").alias("n_missing"))


def bundle_value_check(lines: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """SKUs whose item values do not add up to the SKU's sold value.

    Per SKU of clean lines: `items_value` sums price * quantity, `sku_value`
    is `sku_subtotal_after_discount` of the SKU's first sheet row; SKUs
    differing by more than `tolerance` are kept.
    """
    per_sku = lines.groupBy(*SKU_KEY).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(gross_value(F.col("item_price"), F.col("item_quantity"))).alias("items_value"),
        F.min_by("sku_subtotal_after_discount", "row_no").alias("sku_value"),
    )
    return (
        per_sku.where(F.col("items_value").isNotNull() & F.col("sku_value").isNotNull())
        .withColumn("diff", F.col("items_value") - F.col("sku_value"))
        .where(F.abs(F.col("diff")) > F.lit(tolerance))
        .select(*SKU_KEY, "n_items", "items_value", "sku_value", "diff")
    )


def unrated_sales(priced_detail: DataFrame) -> DataFrame:
    """Lines invoiced without VAT, per workbook and cause.

    `priced_detail` is the output of `priced_lines_detail`.  'uncatalogued'
    lines match no catalog row; 'unrated' lines match one without a rate.
    """
    kind = F.when(F.col("in_catalog"), F.lit("unrated")).otherwise(F.lit("uncatalogued"))
    return (
        priced_detail.where(F.col("tax_percentage").isNull())
        .groupBy("batch_id", kind.alias("kind"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(
                F.sum(gross_value(F.col("item_price"), F.col("item_quantity"))), F.lit(0.0)
            ).alias("gross"),
        )
    )


def order_day(date_text: Column) -> Column:
    """Day of a 'dd/mm/yyyy HH:MM' text; NULL when it does not parse."""
    return F.to_date(F.try_to_timestamp(date_text, F.lit("dd/MM/yyyy HH:mm")))


def order_month(date_text: Column) -> Column:
    """'yyyy-mm' of a 'dd/mm/yyyy HH:MM' text; NULL when it does not parse."""
    return F.date_format(F.try_to_timestamp(date_text, F.lit("dd/MM/yyyy HH:mm")), "yyyy-MM")


def daily_orders(lines: DataFrame) -> DataFrame:
    """Orders, lines and gross item value per order day."""
    return lines.groupBy(order_day(F.col("date")).alias("day")).agg(
        F.count_distinct("batch_id", "order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(gross_value(F.col("item_price"), F.col("item_quantity"))).alias("gross"),
    )


def stale_invoice_batches(prior: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Batches of the invoice table whose workbook is no longer delivered."""
    delivered = raw_lines.select("batch_id").distinct()
    return (
        prior.join(delivered, "batch_id", "left_anti")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.max("written_at").alias("last_written"))
    )


def unmatched_discounts(discounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Discount rows whose exact key meets no clean order line.

    NULL keys never match, so such rows are listed too.
    """
    keys = lines.select(*SKU_KEY).distinct()
    return discounts.join(keys, SKU_KEY, "left_anti")


def repeated_discount_rows(discounts: DataFrame) -> DataFrame:
    """SKUs with two or more discount rows: their sum against the mean spread."""
    d = F.col("sku_seller_discount")
    return (
        discounts.groupBy(*SKU_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(d).alias("n_values"),
            F.sum(d).alias("total"),
            F.avg(d).alias("allocated"),
        )
        .where(F.col("n_rows") >= 2)
    )


def discount_over_value(lines: DataFrame, discounts: DataFrame) -> DataFrame:
    """SKUs whose allocated seller discount exceeds the gross value of their lines.

    The invoice spreads a SKU's discount rows over its lines and keeps
    `sum / number of rows` in total (a repeated row halves each copy), so
    that is the amount compared with the SKU's gross line value.  Such a
    voucher reduces the invoice by more than the goods it belongs to.  Both
    sides are reduced to one row per SKU before they meet, so a hot SKU key
    never crosses the network as many rows.
    """
    goods = lines.groupBy(*SKU_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(gross_value(F.col("item_price"), F.col("item_quantity"))).alias("goods_value"),
    )
    allocated = discounts.groupBy(*SKU_KEY).agg(
        F.count(F.lit(1)).alias("n_discount_rows"),
        (F.sum("sku_seller_discount") / F.count(F.lit(1))).alias("allocated_discount"),
    )
    return (
        goods.join(allocated, SKU_KEY)
        .where(F.col("allocated_discount") > F.col("goods_value"))
        .select(
            *SKU_KEY,
            "n_lines",
            "goods_value",
            "n_discount_rows",
            "allocated_discount",
            (F.col("allocated_discount") - F.col("goods_value")).alias("excess"),
        )
    )


# Invoice numbers per bucket when gaps are searched in parallel.
GAP_BUCKET_NUMBERS = 1 << 16


def invoice_number_gaps(lines: DataFrame, bucket_numbers: int = GAP_BUCKET_NUMBERS) -> DataFrame:
    """Runs of invoice numbers missing inside each workbook's numbering.

    Between the smallest and the largest invoice number (`order_group`) of a
    workbook, every run of absent numbers gives one row: `gap_start`,
    `gap_end` and `n_missing`.  Each distinct number is compared with the
    one before it: within buckets of `bucket_numbers` consecutive numbers in
    parallel, and across buckets through the largest number of the previous
    non-empty bucket, so a large workbook is not handled by one task.
    """
    nums = lines.where(F.col("order_group").isNotNull()).select("batch_id", F.col("order_group").alias("g")).distinct()
    bucket = F.floor(F.col("g") / F.lit(bucket_numbers)).cast("long")
    nums = nums.withColumn("_bucket", bucket)
    local = nums.withColumn("_prev", F.lag("g").over(Window.partitionBy("batch_id", "_bucket").orderBy("g")))
    carried = (
        nums.groupBy("batch_id", "_bucket")
        .agg(F.max("g").alias("_bucket_max"))
        .select(
            "batch_id",
            "_bucket",
            F.lag("_bucket_max").over(Window.partitionBy("batch_id").orderBy("_bucket")).alias("_carry"),
        )
    )
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    return (
        local.join(carried, ["batch_id", "_bucket"], "left")
        .where(prev.isNotNull() & (F.col("g") - prev > 1))
        .select(
            "batch_id",
            (prev + 1).alias("gap_start"),
            (F.col("g") - 1).alias("gap_end"),
            (F.col("g") - prev - 1).alias("n_missing"),
        )
    )


def early_dated_orders(lines: DataFrame, min_days_before: int = 7) -> DataFrame:
    """Orders dated well before the week their workbook covers.

    A workbook's week is the week (starting Monday) that holds most of its
    orders, the latest such week on a tie.  An order whose day (its earliest
    parsable date) lies `min_days_before` days or more before that week
    starts is listed, with `days_before`.  Such orders may belong to an
    earlier workbook and be invoiced twice.  Orders are made distinct and
    weeks counted per workbook before anything is joined, so the join sees
    one row per order and one per workbook.
    """
    orders = (
        lines.where(F.col("order_id").isNotNull())
        .select("batch_id", "order_id", order_day(F.col("date")).alias("order_day"))
        .where(F.col("order_day").isNotNull())
        .groupBy("batch_id", "order_id")
        .agg(F.min("order_day").alias("order_day"))
    )
    week = F.to_date(F.date_trunc("week", F.col("order_day")))
    main_week = (
        orders.groupBy("batch_id", week.alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .groupBy("batch_id")
        .agg(F.max_by("week_start", F.struct("n_orders", "week_start")).alias("workbook_week"))
    )
    days_before = F.datediff(F.col("workbook_week"), F.col("order_day"))
    return (
        orders.join(main_week, "batch_id")
        .where(days_before >= min_days_before)
        .select("batch_id", "order_id", "order_day", "workbook_week", days_before.alias("days_before"))
    )


def catalog_issues(catalog: DataFrame) -> DataFrame:
    """One row per catalog row and issue: repeated, unrated, odd rate, padded."""
    repeats = (
        catalog.where(F.col("item_code").isNotNull())
        .groupBy("item_code")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("item_code", F.lit(True).alias("_repeated"))
    )
    rate = nan_to_null(F.col("tax_ratio"))
    rows = catalog.select("item_code", "item_name", rate.alias("tax_ratio")).join(repeats, "item_code", "left")
    issues = F.array_compact(
        F.array(
            F.when(F.col("_repeated"), F.lit("repeated_code")),
            F.when(F.col("tax_ratio").isNull(), F.lit("no_rate")),
            F.when((F.col("tax_ratio") < 0) | (F.col("tax_ratio") > 1), F.lit("rate_out_of_range")),
            F.when(is_padded(F.col("item_code")), F.lit("padded_code")),
        )
    )
    return rows.select("item_code", "item_name", "tax_ratio", F.explode(issues).alias("issue"))


def repeated_order_lines(lines: DataFrame) -> DataFrame:
    """Groups of equal clean lines within a workbook (pasted twice or more)."""
    return (
        lines.groupBy("batch_id", *SHEET_COLUMN_NAMES)
        .agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select("batch_id", "first_row_no", "n_rows")
    )


def _row_hashes(raw: DataFrame) -> DataFrame:
    cols = [F.col("row_no")] + [F.col(c) for c in SHEET_COLUMN_NAMES]
    # Spark's hashes skip NULLs, so the NULL positions are hashed as well;
    # otherwise rows differing only in where a NULL sits would collide.
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    cols.append(nulls)
    # Two independent hashes of the whole row.
    return raw.select(
        "batch_id",
        F.xxhash64(*cols).cast("decimal(38,0)").alias("_h1"),
        F.hash(*cols).cast("decimal(38,0)").alias("_h2"),
    )


def _row_digest() -> Column:
    """SHA-256 of a whole row: each value's text with its length, or a mark for NULL, so that only equal rows read alike."""
    parts = [F.col("row_no").cast("string")]
    # Adding zero makes -0.0 and 0.0 one value.
    parts += [(F.col(name) + F.lit(0.0) if kind.typeName() == "double" else F.col(name)).cast("string") for name, kind in SHEET_COLUMNS]
    marked = [F.coalesce(F.concat(F.octet_length(part).cast("string"), F.lit(":"), part), F.lit("-")) for part in parts]
    return F.unhex(F.sha2(F.concat(*marked).cast("binary"), 256))


def redelivered_workbooks(raw_lines: DataFrame) -> DataFrame:
    """Workbooks whose raw rows equal, as multisets, those of another.

    Candidates share a fingerprint (row count and two sums of row hashes);
    each is then compared row by row with the smallest `batch_id` of its
    class, so only true copies are reported.  The comparison joins each
    copy's rows with its representative's and cancels equal rows by
    counting, so no workbook is gathered into a single task.  Rows are moved
    and compared as SHA-256 digests of all their values.
    """
    raw = raw_lines.select("batch_id", "row_no", *SHEET_COLUMN_NAMES)
    prints = _row_hashes(raw).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2")
    )
    classes = prints.groupBy("_n", "_s1", "_s2").agg(
        F.min("batch_id").alias("copy_of"), F.count(F.lit(1)).alias("_members")
    ).where(F.col("_members") >= 2)
    pairs = (
        prints.join(classes, ["_n", "_s1", "_s2"])
        .where(F.col("batch_id") != F.col("copy_of"))
        .select("batch_id", "copy_of")
    )
    rows = raw.select("batch_id", _row_digest().alias("_row"))
    mine = rows.join(pairs, "batch_id").select("batch_id", "_row", F.lit(1).alias("_sign"))
    theirs = rows.withColumnRenamed("batch_id", "copy_of").join(pairs, "copy_of").select("batch_id", "_row", F.lit(-1).alias("_sign"))
    differing = (
        mine.unionByName(theirs)
        .groupBy("batch_id", "_row")
        .agg(F.sum("_sign").alias("_balance"))
        .where(F.col("_balance") != 0)
        .select("batch_id")
        .distinct()
    )
    return pairs.join(differing, "batch_id", "left_anti")


def padded_keys(lines: DataFrame, discounts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored key values with surrounding Unicode white space."""
    parts = []
    for table, df, column, batch, row in (
        (T.ORDER_LINES, lines, "order_id", F.col("batch_id"), F.col("row_no").cast("long")),
        (T.ORDER_LINES, lines, "sku_id", F.col("batch_id"), F.col("row_no").cast("long")),
        (T.SELLER_DISCOUNTS, discounts, "order_id", F.col("batch_id"), F.lit(None).cast("long")),
        (T.SELLER_DISCOUNTS, discounts, "sku_id", F.col("batch_id"), F.lit(None).cast("long")),
        (T.CATALOG, catalog, "item_code", F.lit(None).cast("string"), F.lit(None).cast("long")),
    ):
        parts.append(
            df.where(is_padded(F.col(column))).select(
                F.lit(table).alias("source_table"),
                F.lit(column).alias("column"),
                batch.alias("batch_id"),
                row.alias("row_no"),
                F.col(column).cast("string").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_invoice_groups(lines: DataFrame) -> DataFrame:
    """Invoice numbers holding two or more distinct orders.

    Orders are made distinct per invoice first, so the listed IDs of one
    invoice are all that is gathered.
    """
    orders = (
        lines.where(F.col("order_id").isNotNull()).select("batch_id", "order_group", "order_id").distinct()
    )
    return (
        orders.groupBy("batch_id", "order_group")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.sort_array(F.collect_list("order_id")).alias("order_ids"))
        .where(F.col("n_orders") >= 2)
    )


def _all_sheet_columns_null() -> Column:
    cond = F.lit(True)
    for name, dtype in SHEET_COLUMNS:
        c = F.col(name)
        if dtype.typeName() == "double":
            c = nan_to_null(c)
        cond = cond & c.isNull()
    return cond


def blank_order_rows(raw_lines: DataFrame) -> DataFrame:
    """Fully blank sheet rows; `leading` when no earlier row has any value.

    A leading blank row stays blank after filling; any other becomes a copy
    of the line above.
    """
    flagged = raw_lines.select("batch_id", F.col("row_no").cast("long"), _all_sheet_columns_null().alias("_blank"))
    first = flagged.groupBy("batch_id").agg(F.min(F.when(~F.col("_blank"), F.col("row_no"))).alias("_first"))
    return (
        flagged.where("_blank")
        .join(first, "batch_id")
        .select(
            "batch_id",
            "row_no",
            (F.col("_first").isNull() | (F.col("row_no") < F.col("_first"))).alias("leading"),
        )
    )
