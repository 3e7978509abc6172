"""Plan checks of the flagship job: JVM-only evaluation, partitioned windows,
filters and columns pushed into the scans, and results that do not depend
on the number of shuffle partitions."""

from __future__ import annotations

import re

from tests.compare import canon
from vatline.plans import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_invoice_lines_runs_without_python(spark, sf_small):
    plan = _plan(tables.invoice_lines(spark, sf_small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_every_window_is_partitioned(spark, sf_small):
    for name in ("invoice_lines", "invoice_layout", "clean_order_lines", "voucher_lines"):
        plan = _plan(getattr(tables, name)(spark, sf_small))
        windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
        assert windows, name
        for line in windows:
            # A window node lists its partition keys after its expressions;
            # an empty list means the whole input runs in one task.
            assert not re.search(r"\], \[\], \[", line), (name, line)


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(tables.missing_products(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert schemas
    for schema in schemas:
        assert "shipping_provider_name" not in schema and "total_order_value" not in schema


def test_result_does_not_depend_on_partition_count(spark, odd_root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = canon(tuple(r) for r in tables.invoice_lines(spark, odd_root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = canon(tuple(r) for r in tables.invoice_lines(spark, odd_root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
