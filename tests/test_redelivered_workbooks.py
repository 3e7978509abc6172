"""Workbooks delivered twice, told apart by single values.  All order lines are made up."""

from __future__ import annotations

from vatline.operators import audits
from vatline.schemas import ORDER_LINE_SCHEMA


def lines_of(spark, books):
    names = ORDER_LINE_SCHEMA.fieldNames()
    rows = [tuple({"batch_id": book, "row_no": i, **row}.get(name) for name in names) for book, rows in books.items() for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)


def test_only_equal_rows_make_a_copy(spark):
    one = [{"order_id": "1", "sku_id": "2:3", "quantity": 0.0}, {"order_id": "", "item_price": float("nan")}]
    books = {
        "a": one, "b": [{**one[0], "quantity": -0.0}, one[1]], "c": [{**one[0], "order_id": "12", "sku_id": ":3"}, one[1]],
        "d": [one[0], {**one[1], "order_id": None}], "e": [one[0], {"order_id": "", "item_quantity": float("nan")}], "f": one[:1], "g": one,
    }
    found = audits.redelivered_workbooks(lines_of(spark, books))
    assert {(r.batch_id, r.copy_of) for r in found.collect()} == {("b", "a"), ("g", "a")}


def test_whole_rows_are_not_moved_between_tasks(spark):
    plan = audits.redelivered_workbooks(lines_of(spark, {"a": [{"order_id": "1"}]}))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("product_name" in line for line in exchanges)
