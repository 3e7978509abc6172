"""Readers for the engine's Parquet tables.

Each table lives at `<root>/<name>.parquet`.  Readers only declare the scan;
Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "shop_order_lines"
SELLER_DISCOUNTS = "seller_discounts"
CATALOG = "catalog_items"
PRIOR_INVOICES = "prior_invoice_lines"
WORKBOOK_CELLS = "workbook_cells"
WORKBOOK_FILES = "workbook_files"
CATALOG_FILES = "catalog_files"
INVOICE_TEMPLATES = "invoice_template_rows"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """The table's path as a glob that matches exactly that file or folder.

    A file stream source needs a folder or a glob; the one-choice brace
    pattern lets it watch a table stored as one file as well as a folder.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the data root."""
    return spark.read.parquet(table_path(root, name))


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDER_LINES)


def seller_discounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SELLER_DISCOUNTS)


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG)


def prior_invoices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRIOR_INVOICES)


def workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORKBOOK_CELLS)


def workbook_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORKBOOK_FILES)


def catalog_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATALOG_FILES)


def invoice_templates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INVOICE_TEMPLATES)
