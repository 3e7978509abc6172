"""Orders that reached the shop's folders more than once.

Every workbook is invoiced, so an order delivered in two workbooks would be
invoiced twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatline.session import stored

MIN_SHARE = 0.5


def _orders(lines: DataFrame) -> DataFrame:
    """Each workbook's distinct orders; null and '' name no order."""
    return lines.where(F.col("order_id") != "").select("batch_id", "order_id").distinct()


def orders_in_several_workbooks(lines: DataFrame) -> DataFrame:
    """Orders of clean lines that two or more workbooks hold, with these workbooks in order."""
    return (
        _orders(lines).groupBy("order_id").agg(F.sort_array(F.collect_list("batch_id")).alias("batch_ids"))
        .where(F.size("batch_ids") > 1)
    )


def overlapping_workbooks(lines: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of workbooks that share `min_share` or more of the smaller one's orders.

    Each pair appears once, smaller `batch_id` first, with both numbers of
    orders, the number `shared` and its `share` of the smaller number.  If two
    workbooks overlap enough, the smaller one shares some of its rarest orders,
    so only those are looked up; an order id that very many workbooks hold, such
    as a test order, then leads to no comparison unless a workbook holds
    hardly anything else.
    """
    orders = stored(_orders(lines), "workbook-orders")
    sizes = orders.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_orders"))
    spread = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        orders.join(spread, "order_id").groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "order_id"))).alias("rarest"))
        .select("batch_id", F.size("rarest").cast("long").alias("n_orders"), F.explode(F.slice(
            "rarest", F.lit(1), (F.size("rarest") - F.ceil(F.size("rarest") * min_share - 1e-9) + 1).cast("int"))).alias("probe"))
        .where("probe.n > 1").select("batch_id", "n_orders", "probe.order_id")
    )
    other = orders.join(sizes, "batch_id").select(
        "order_id", F.col("batch_id").alias("other_batch_id"), F.col("n_orders").alias("other_n_orders"))
    pairs = rarest.join(other, "order_id").where(
        (F.col("batch_id") != F.col("other_batch_id")) & (F.col("n_orders") <= F.col("other_n_orders")))
    in_order = F.col("batch_id") < F.col("other_batch_id")

    def side(first: str, second: str) -> F.Column:
        return F.when(in_order, F.col(first)).otherwise(F.col(second))

    pairs = stored(pairs.select(
        side("batch_id", "other_batch_id").alias("batch_id"), side("other_batch_id", "batch_id").alias("other_batch_id"),
        side("n_orders", "other_n_orders").alias("n_orders"), side("other_n_orders", "n_orders").alias("other_n_orders"),
    ).distinct(), "workbook-pairs")
    both = orders.select(F.col("batch_id").alias("other_batch_id"), "order_id")
    return (
        pairs.join(orders, "batch_id").join(both, ["other_batch_id", "order_id"])
        .groupBy("batch_id", "other_batch_id", "n_orders", "other_n_orders").agg(F.count(F.lit(1)).alias("shared"))
        .withColumn("share", F.col("shared") / F.least("n_orders", "other_n_orders"))
        .where(F.col("share") >= min_share)
    )
