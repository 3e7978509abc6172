"""Listings of shop data folders: finding workbooks and checking inputs.

A listing has one row per file (`path`, `folder`, `file_name`, ...), as
`spark.read.format("binaryFile")` gives it without the content, or as a
stored table.  A data folder (`data_root`) holds three sub-folders: order
workbooks, the invoice template and the product catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS_FOLDER = "ecom_processed_data"
TEMPLATE_FOLDER = "invoice_template"
CATALOG_FOLDER = "product_data"
# Editor lock files start with this prefix and must never be decoded.
LOCK_PREFIX = "~$"


@dataclass(frozen=True)
class FileRule:
    """How many files of one role a data folder must hold."""

    role: str
    folder: str
    extension: str
    min_files: int
    max_files: int | None


# Order workbooks (at least one), exactly one invoice template, at least one
# product catalog.
DEFAULT_RULES = (
    FileRule("orders", ORDERS_FOLDER, ".xlsm", 1, None),
    FileRule("template", TEMPLATE_FOLDER, ".xls", 1, 1),
    FileRule("catalog", CATALOG_FOLDER, ".xlsx", 1, None),
)


def list_files(spark: SparkSession, root_glob: str) -> DataFrame:
    """List files under a glob of folders, without reading their content.

    Returns `path`, `folder` (the parent folder's name), `file_name`,
    `length` and `modification_time`.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root_glob)
        .select("path", "length", "modificationTime")
    )
    path = F.regexp_replace(F.col("path"), r"^file:", "")
    parts = F.split(path, "/")
    return files.select(
        path.alias("path"),
        F.element_at(parts, -2).alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("length"),
        F.col("modificationTime").alias("modification_time"),
    )


def _ends_with(name: Column, extension: str) -> Column:
    return F.lower(name).endswith(extension.lower())


def is_lock_file(name: Column) -> Column:
    return name.startswith(LOCK_PREFIX)


def data_root_of(path: Column, folder: Column) -> Column:
    """The part of `path` before the first '/<folder>/'."""
    marker = F.concat(F.lit("/"), folder, F.lit("/"))
    return path.substr(F.lit(1), F.position(marker, path) - F.lit(1))


def workbook_discovery(files: DataFrame) -> DataFrame:
    """Order workbooks of each data folder, with editor lock files flagged.

    Keeps listing rows in the order-workbook folder whose name ends in
    '.xlsm' (any case).  `is_lock` marks '~$' files, which callers must
    exclude before decoding.
    """
    name = F.col("file_name")
    return files.where(
        (F.col("folder") == F.lit(ORDERS_FOLDER)) & _ends_with(name, ".xlsm")
    ).select(
        "path",
        data_root_of(F.col("path"), F.lit(ORDERS_FOLDER)).alias("data_root"),
        "file_name",
        is_lock_file(name).alias("is_lock"),
    )


def input_manifest_audit(files: DataFrame, rules: tuple[FileRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Check every data folder for its required input files.

    One row per data folder and rule: `n_files` counts distinct paths of the
    rule's folder and extension (any case, lock files excluded), and `ok`
    tells whether the count is within the rule's bounds.  A role with no
    files gets 0, and every failed rule is reported.
    """
    name = F.col("file_name")
    role = None
    for r in rules:
        cond = (F.col("folder") == F.lit(r.folder)) & _ends_with(name, r.extension)
        role = F.when(cond, F.lit(r.role)) if role is None else role.when(cond, F.lit(r.role))
    listed = files.select(
        "path",
        data_root_of(F.col("path"), F.col("folder")).alias("data_root"),
        F.when(~is_lock_file(name), role).alias("role"),
    )
    counts = (
        listed.where(F.col("role").isNotNull())
        .groupBy("data_root", "role")
        .agg(F.count_distinct("path").cast("int").alias("n_files"))
    )
    roots = listed.select("data_root").distinct()
    all_roles = roots.select("data_root", F.explode(F.array(*[F.lit(r.role) for r in rules])).alias("role"))
    joined = all_roles.join(counts, ["data_root", "role"], "left").withColumn(
        "n_files", F.coalesce(F.col("n_files"), F.lit(0)).cast("int")
    )
    ok = None
    for r in rules:
        within = F.col("n_files") >= F.lit(r.min_files)
        if r.max_files is not None:
            within = within & (F.col("n_files") <= F.lit(r.max_files))
        ok = F.when(F.col("role") == F.lit(r.role), within) if ok is None else ok.when(
            F.col("role") == F.lit(r.role), within
        )
    return joined.select("data_root", "role", "n_files", ok.alias("ok"))


def failed_roots(audit: DataFrame) -> DataFrame:
    """Data folders with at least one failed rule; a run must skip them."""
    return audit.where(~F.col("ok")).select("data_root").distinct()
