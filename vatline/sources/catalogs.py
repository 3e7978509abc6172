"""Product catalogs that shops deliver as spreadsheet files.

Each file is decoded by one task and judged by itself: a file that is damaged,
lacks a header or holds a malformed VAT rate is set aside with its fault, and
never stops the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatline.config import CATALOG_HEADERS
from vatline.functions import spreadsheet
from vatline.functions.text import cell_text
from vatline.sources.cells import cell_violates, row_has_content

ROWS_PER_BATCH = 20_000
SCANNED = "path string, row_no long, cells array<string>, damaged boolean"


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["path", "row_no", "cells", "damaged"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows: list[tuple] = []
            try:
                for row_no, cells in spreadsheet.read_first_sheet(bytes(content)):
                    rows.append((path, row_no, cells, False))
                    if len(rows) >= ROWS_PER_BATCH:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            except spreadsheet.DAMAGED:
                # Rows read before the damage are of no use.
                rows = [(path, None, None, True)]
            yield pd.DataFrame(rows, columns=names)


def scan_catalog_files(files: DataFrame) -> DataFrame:
    """Sheet rows of each file (`path`, `content`): its first sheet in workbook order.

    A damaged file has a row marked `damaged`.  Numbers become plain decimal
    text.  Store the result before using it more than once.
    """
    return files.select("path", "content").mapInPandas(_decode, SCANNED)


def _judged(scanned: DataFrame) -> DataFrame:
    """Rows below the header with their four fields and the fault of their file (NULL if sound)."""
    places = {name: F.max(F.when(F.col("row_no") == 1, F.array_position("cells", header))) for header, name in CATALOG_HEADERS.items()}
    facts = scanned.groupBy("path").agg(
        F.bool_or("damaged").alias("damaged"), F.max(F.when(row_has_content(F.col("cells")), F.col("row_no"))).alias("last_row"),
        *[F.coalesce(place, F.lit(0)).cast("int").alias(f"pos_{name}") for name, place in places.items()])

    def field(name: str) -> Column:
        at = F.col(f"pos_{name}")
        return F.when(at > 0, F.get("cells", at - 1)).alias(name)

    rows = scanned.where("row_no > 1").select("path", "row_no", "cells")
    rows = facts.join(rows, "path", "left")
    rows = rows.select("path", "damaged", "last_row", "row_no", F.least(*[f"pos_{n}" for n in places]).alias("least"), *map(field, places))
    return rows.withColumn("bad_rate", F.coalesce(cell_violates(F.col("tax_ratio"), whole=False), F.lit(False)))


def catalog_file_faults(scanned: DataFrame) -> DataFrame:
    """Files that cannot be used: `path` and `fault`, one of 'damaged', 'header' and 'rate'."""
    fault = F.when(F.col("damaged"), F.lit("damaged")).when(F.col("least") == 0, F.lit("header")).when(F.col("bad_rate"), F.lit("rate"))
    # The first fault of the three counts; their names happen to sort in that order.
    return _judged(scanned).select("path", fault.alias("fault")).where("fault IS NOT NULL").groupBy("path").agg(F.min("fault").alias("fault"))


def shop_catalogs(scanned: DataFrame) -> DataFrame:
    """Typed catalog rows of the sound files: one per sheet row up to the last one with content.

    Columns are found by their header in row 1, at any position.  Repeated and
    inner blank rows stay, texts are exact, and missing-value markers are NULL.
    """
    faulty = catalog_file_faults(scanned).select("path")
    rows = _judged(scanned).where(F.col("row_no") <= F.col("last_row")).join(faulty, "path", "left_anti")
    return rows.select(
        "path", "row_no", *[cell_text(F.col(name)).alias(name) for name in ("item_code", "item_name", "item_unit")],
        # Spark may read the rates before it drops the faulty files, whose texts must not stop the job.
        F.trim(cell_text(F.col("tax_ratio"))).try_cast("double").alias("tax_ratio"))


def shop_rate_conflicts(catalogs: DataFrame) -> DataFrame:
    """Items with two or more VAT rates in the shops' catalogs: each rate with the files that give it."""
    rated = catalogs.where(F.col("item_code").isNotNull() & F.col("tax_ratio").isNotNull())
    rates = rated.select("item_code", "tax_ratio", "path").distinct().groupBy("item_code", "tax_ratio").agg(
        F.sort_array(F.collect_list("path")).alias("paths"))
    several = rated.groupBy("item_code").agg(F.min("tax_ratio").alias("low"), F.max("tax_ratio").alias("high")).where("low < high")
    return rates.join(several.select("item_code"), "item_code", "left_semi")
