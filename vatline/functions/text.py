"""Text helpers shared by the cleaning and validation steps.

All helpers return Spark Column expressions, so they run inside the JVM
and take part in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space around an ID: the characters for which
# Python's str.isspace() is true, written as one regular-expression class that
# both Java regex and RE2 accept.  Spark's trim() only removes plain spaces.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

STRIP_PATTERN = r"\A" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z"
PADDED_PATTERN = r"\A" + WHITESPACE_CLASS + r"|" + WHITESPACE_CLASS + r"\z"

# Cell texts that spreadsheet readers treat as a missing value.
MISSING_MARKERS = ("", "NA", "N/A", "#N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "<NA>")

# A decimal number: optional surrounding spaces, optional sign, digits with at
# most one decimal point, optional exponent.
NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    A value made only of white space becomes the empty string.
    """
    return F.regexp_replace(c, STRIP_PATTERN, "")


def is_padded(c: Column) -> Column:
    """True when the text starts or ends with Unicode white space."""
    return c.rlike(PADDED_PATTERN)


def is_missing_marker(c: Column) -> Column:
    """True when the cell text is one of the missing-value markers."""
    return c.isin(*MISSING_MARKERS)


def cell_text(c: Column) -> Column:
    """Cell text with missing markers turned into NULL."""
    return F.when(is_missing_marker(c), F.lit(None).cast("string")).otherwise(c)


def is_number_text(c: Column) -> Column:
    """True when the text is a decimal number (see NUMBER_PATTERN)."""
    return c.rlike(NUMBER_PATTERN)
