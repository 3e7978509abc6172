"""Decoded workbook cells to typed order lines and seller discounts.

Input is one row per sheet row: `batch_id` (the workbook), `sheet`,
`row_no` (1-based) and `cells` (cell texts by column, NULL when blank).
Everything here is plain column expressions plus grouping and joins on
`batch_id`.  One pass over the cells gives one row of facts per workbook
(`workbook_facts`: which sheets exist, where the discount headers are, the
last non-blank rows, how many numbers are malformed); a second pass reads the
rows that these facts point to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatline.config import CATALOG_HEADERS, DISCOUNT_HEADERS, InvoiceConfig
from vatline.functions.text import cell_text, is_missing_marker, is_number_text
from vatline.operators.cleaning import clean_order_lines
from vatline.schemas import SHEET_COLUMNS

# 1-based position of each sheet column, and the positions holding numbers.
SHEET_POSITIONS = {name: i + 1 for i, (name, _) in enumerate(SHEET_COLUMNS)}
NUMERIC_POSITIONS = [
    SHEET_POSITIONS[name] for name, dtype in SHEET_COLUMNS if not isinstance(dtype, T.StringType)
]
WHOLE_POSITIONS = [
    SHEET_POSITIONS[name] for name, dtype in SHEET_COLUMNS if isinstance(dtype, T.LongType)
]


def _cell(position: int) -> Column:
    """Cell text at a 1-based position; NULL beyond the row's end."""
    return F.get(F.col("cells"), position - 1)


def _nonblank(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def row_has_content(cells: Column) -> Column:
    """True when some cell of the row is neither NULL nor empty text."""
    return F.exists(cells, _nonblank)


def _number_value(text: Column) -> Column:
    """A checked number text as DOUBLE (surrounding spaces removed)."""
    return F.trim(text).try_cast("double")


def cell_violates(text: Column, whole: bool) -> Column:
    """True when a cell that must hold a number holds other text.

    Blank cells and missing markers are allowed; a whole-number position
    also rejects fractions ('3.0' passes, '3.5' does not).
    """
    present = text.isNotNull() & ~is_missing_marker(text)
    bad = ~is_number_text(text)
    if whole:
        value = _number_value(text)
        bad = bad | (value != F.floor(value))
    return present & bad


def required_sheet_gate(cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Accept each workbook that has both required sheets.

    One row per `batch_id`: `missing` lists the absent required sheets in
    the order (matching sheet, source sheet); names compare exactly.  Other
    sheets are ignored.
    """
    config = config or InvoiceConfig()
    required = list(config.required_sheets)
    flags = cells.groupBy("batch_id").agg(
        *[F.max((F.col("sheet") == F.lit(s)).cast("int")).alias(f"_has_{i}") for i, s in enumerate(required)]
    )
    missing = F.array_compact(
        F.array(*[F.when(F.col(f"_has_{i}") == 0, F.lit(s)) for i, s in enumerate(required)])
    )
    return flags.select("batch_id", missing.alias("missing")).withColumn(
        "accepted", F.size("missing") == 0
    )


def first_valid_batch(gate: DataFrame) -> DataFrame:
    """The accepted workbook with the smallest `batch_id`: one row or none.

    A global minimum (partial aggregation, one row per task), not a sort.
    """
    return (
        gate.where("accepted")
        .agg(F.min("batch_id").alias("batch_id"))
        .where(F.col("batch_id").isNotNull())
    )


def workbook_facts(cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """What the later steps must know of each workbook, from one pass over its cells.

    One row per `batch_id`: `missing_sheets` and `missing_headers` list what is
    absent, in fixed order (headers only where the source sheet exists);
    `lines_end` and `discounts_end` are the last rows with content of the two
    sheets, as a spreadsheet reader sees them; `bad_numbers` counts
    matching-sheet cells that hold other text than a number; `pos_<name>` is
    the 1-based column of the first cell of the source sheet's row 1 that
    equals a discount header (0 or NULL when absent).
    """
    config = config or InvoiceConfig()
    in_lines = F.col("sheet") == F.lit(config.lines_sheet)
    in_discounts = F.col("sheet") == F.lit(config.discounts_sheet)
    content_row = F.when(row_has_content(F.col("cells")), F.col("row_no")).cast("long")
    bad = sum((F.coalesce(cell_violates(_cell(pos), pos in WHOLE_POSITIONS), F.lit(False)).cast("long")
               for pos in NUMERIC_POSITIONS), F.lit(0).cast("long"))
    facts = cells.groupBy("batch_id").agg(
        F.bool_or(in_lines).alias("has_lines"),
        F.bool_or(in_discounts).alias("has_discounts"),
        F.max(F.when(in_lines, content_row)).alias("lines_end"),
        F.max(F.when(in_discounts, content_row)).alias("discounts_end"),
        F.coalesce(F.sum(F.when(in_lines & (F.col("row_no") >= config.first_data_row), bad)), F.lit(0)).alias("bad_numbers"),
        *[
            F.max(F.when(in_discounts & (F.col("row_no") == 1), F.array_position(F.col("cells"), h))).cast("int").alias(f"pos_{name}")
            for h, name in DISCOUNT_HEADERS.items()
        ],
    )
    sheets = [F.when(~F.col("has_lines"), F.lit(config.lines_sheet)), F.when(~F.col("has_discounts"), F.lit(config.discounts_sheet))]
    headers = [F.when(F.col("has_discounts") & (F.coalesce(F.col(f"pos_{name}"), F.lit(0)) == 0), F.lit(h))
               for h, name in DISCOUNT_HEADERS.items()]
    return facts.select(
        "batch_id",
        F.array_compact(F.array(*sheets)).alias("missing_sheets"),
        F.array_compact(F.array(*headers)).alias("missing_headers"),
        *[c for c in facts.columns if c != "batch_id"],
    )


def numeric_cell_violations(cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Every matching-sheet cell that should hold a number but does not.

    Covers data rows (from row 11) of every workbook; one row per bad cell
    with the column's name and the exact text.
    """
    config = config or InvoiceConfig()
    names = {pos: name for name, pos in SHEET_POSITIONS.items()}
    rows = cells.where((F.col("sheet") == F.lit(config.lines_sheet)) & (F.col("row_no") >= config.first_data_row))
    checks = F.array(
        *[
            F.when(
                cell_violates(_cell(pos), pos in WHOLE_POSITIONS),
                F.struct(F.lit(names[pos]).alias("column"), _cell(pos).alias("cell_value")),
            )
            for pos in NUMERIC_POSITIONS
        ]
    )
    return rows.select("batch_id", F.col("row_no").cast("long"), F.explode(F.array_compact(checks)).alias("_v")).select(
        "batch_id", "row_no", "_v.column", "_v.cell_value"
    )


def _typed_cell(name: str, dtype: T.DataType) -> Column:
    text = cell_text(_cell(SHEET_POSITIONS[name]))
    if isinstance(dtype, T.StringType):
        return text.alias(name)
    value = F.when(is_number_text(text), _number_value(text))
    if isinstance(dtype, T.LongType):
        value = F.when(value == F.floor(value), value.cast("long"))
    return value.cast(dtype).alias(name)


def decoded_order_lines(cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Matching-sheet rows of sound workbooks as typed order lines, not filled yet.

    Cells bind by position to the 19 sheet columns; numbers are parsed
    strictly, and a workbook with any malformed number yields no rows (see
    `numeric_cell_violations`).  Texts stay exact.  Trailing blank rows are
    dropped, blank rows inside the data stay.
    """
    config = config or InvoiceConfig()
    sound = workbook_facts(cells, config).where((F.size("missing_sheets") == 0) & (F.col("bad_numbers") == 0))
    rows = cells.where((F.col("sheet") == F.lit(config.lines_sheet)) & (F.col("row_no") >= config.first_data_row))
    return (
        rows.join(sound.select("batch_id", "lines_end"), "batch_id").where(F.col("row_no") <= F.col("lines_end"))
        .select("batch_id", F.col("row_no").cast("long"), *[_typed_cell(n, t) for n, t in SHEET_COLUMNS])
    )


def order_lines_from_cells(cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Clean order lines of accepted workbooks: `decoded_order_lines`, stripped and filled from above."""
    return clean_order_lines(decoded_order_lines(cells, config))


def discount_header_check(cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Per workbook with a source sheet: the absent discount headers.

    A source sheet without a row 1 lacks all of them.
    """
    return workbook_facts(cells, config).where("has_discounts").select(
        "batch_id", "missing_headers", (F.size("missing_headers") == 0).alias("accepted"))


def _discount_rows(cells: DataFrame, facts: DataFrame, config: InvoiceConfig) -> DataFrame:
    """Source-sheet rows below the headers of the workbooks in `facts`, with `violates` marking malformed discounts."""
    rows = cells.where((F.col("sheet") == F.lit(config.discounts_sheet)) & (F.col("row_no") >= 2))
    places = [f"pos_{name}" for name in DISCOUNT_HEADERS.values()]
    located = rows.join(facts.select("batch_id", "discounts_end", *places), "batch_id").where(
        F.col("row_no") <= F.col("discounts_end"))

    def cell(name: str) -> Column:
        at = F.coalesce(F.col(f"pos_{name}"), F.lit(0))
        return F.when(at > 0, F.get(F.col("cells"), at - 1))

    return located.select(
        "batch_id", F.col("row_no").cast("long"), *[cell(name).alias(name) for name in DISCOUNT_HEADERS.values()]
    ).withColumn("violates", F.coalesce(cell_violates(F.col("sku_seller_discount"), whole=False), F.lit(False)))


def _readable_discounts(cells: DataFrame, config: InvoiceConfig) -> DataFrame:
    facts = workbook_facts(cells, config)
    return _discount_rows(cells, facts.where((F.size("missing_sheets") == 0) & (F.size("missing_headers") == 0)), config)


def discount_cell_violations(cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Source-sheet discount cells holding text that is not a number."""
    return _readable_discounts(cells, config or InvoiceConfig()).where("violates").select(
        "batch_id", "row_no", F.lit("sku_seller_discount").alias("column"), F.col("sku_seller_discount").alias("cell_value")
    )


def sku_discounts_from_cells(cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Source-sheet cells of accepted workbooks to seller discounts.

    Columns are found by their exact header text in row 1, at any
    position.  Every later row up to the last non-blank one gives a row,
    repeats kept.  IDs stay exact; a workbook lacking a header or holding a
    malformed discount yields no rows (see `discount_header_check` and
    `discount_cell_violations`).  A window finds the latter: a workbook has no
    more rows than a sheet can hold, and the window spills.
    """
    rows = _readable_discounts(cells, config or InvoiceConfig())
    spoilt = F.bool_or("violates").over(Window.partitionBy("batch_id"))
    discount = cell_text(F.col("sku_seller_discount"))
    return rows.withColumn("spoilt", spoilt).where(~F.col("spoilt")).select(
        "batch_id",
        cell_text(F.col("order_id")).alias("order_id"),
        cell_text(F.col("sku_id")).alias("sku_id"),
        F.when(is_number_text(discount), _number_value(discount)).cast("double").alias("sku_seller_discount"),
    )


def workbook_checks(cells: DataFrame, config: InvoiceConfig | None = None) -> DataFrame:
    """Everything that can keep a workbook from being invoiced, one row each.

    `missing_sheets` and `missing_headers` list what is absent (headers only
    where the source sheet exists); `bad_numbers` and `bad_discounts` count
    cells that hold other text than a number.  `usable` is true when nothing
    is wrong.  Reads the cells twice.
    """
    config = config or InvoiceConfig()
    facts = workbook_facts(cells, config)
    bad = _discount_rows(cells, facts, config).where("violates").groupBy("batch_id").agg(F.count(F.lit(1)).alias("bad_discounts"))
    checks = facts.select("batch_id", "missing_sheets", "missing_headers", "bad_numbers").join(bad, "batch_id", "left").fillna(
        0, ["bad_discounts"])
    wrong = F.size("missing_sheets") + F.size("missing_headers") + F.col("bad_numbers") + F.col("bad_discounts")
    return checks.withColumn("usable", wrong == 0)


def workbook_sheet_counts(cells: DataFrame) -> DataFrame:
    """Per workbook and sheet: rows, largest row number, rows with content."""
    return cells.groupBy("batch_id", "sheet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("row_no").cast("long")).alias("max_row_no"),
        F.count(F.when(F.exists(F.col("cells"), lambda c: c.isNotNull()), F.lit(1))).alias("n_nonblank"),
    )


def products_from_cells(rows: DataFrame) -> DataFrame:
    """Catalog sheet rows to clean products, columns found by header text.

    `rows` hold one sheet per catalog file (`batch_id` = the file,
    `row_no`, `cells`), such as the first sheet of each file scanned by
    `vatline.sources.spreadsheets`.  Row 1 names the columns; the four
    catalog headers may sit at any position.  Every later row with some
    content gives one product, repeats kept, texts exact.  The catalog is
    required input, so a file lacking a header or holding a rate that is
    not a number stops the job with an error naming the file (and row).
    """
    header = rows.where(F.col("row_no") == 1).groupBy("batch_id").agg(
        *[
            F.max(F.array_position(F.col("cells"), h)).cast("int").alias(f"_pos_{name}")
            for h, name in CATALOG_HEADERS.items()
        ]
    )
    data = rows.where((F.col("row_no") >= 2) & row_has_content(F.col("cells"))).join(header, "batch_id", "left")
    fields = {}
    for h, name in CATALOG_HEADERS.items():
        pos = F.coalesce(F.col(f"_pos_{name}"), F.lit(0))
        missing = F.raise_error(F.concat(F.lit(f"catalog header '{h}' missing in "), F.col("batch_id")))
        fields[name] = F.when(pos == 0, missing).otherwise(cell_text(F.get(F.col("cells"), pos - 1)))
    rate_text = fields["tax_ratio"]
    bad_rate = F.raise_error(
        F.concat(F.lit("tax_ratio is not a number in "), F.col("batch_id"), F.lit(" row "),
                 F.col("row_no").cast("string"), F.lit(": "), rate_text)
    )
    rate = F.when(rate_text.isNull() | is_missing_marker(rate_text), F.lit(None).cast("double")).when(
        is_number_text(rate_text), _number_value(rate_text)
    ).otherwise(bad_rate.cast("double"))
    return data.select(
        fields["item_code"].cast("string").alias("item_code"),
        fields["item_name"].cast("string").alias("item_name"),
        fields["item_unit"].cast("string").alias("item_unit"),
        rate.cast("double").alias("tax_ratio"),
    )
