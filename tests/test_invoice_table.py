"""The invoice table: rerun workbooks are replaced whole, others are kept."""

from __future__ import annotations

import datetime
import tempfile
from collections import Counter

import pytest

from tests.compare import assert_same_rows, canon
from vatline.plans import sql as S
from vatline.plans import tables
from vatline.schemas import INVOICE_TABLE_SCHEMA
from vatline.sinks import tables as sinks

FIELDS = ", ".join(INVOICE_TABLE_SCHEMA.fieldNames()[:-1])

# Every new line plus the earlier lines of workbooks without new lines.
UPSERT_FIELDS_SQL = f"""WITH new_lines AS ({S.INVOICE_LINES_SQL})
SELECT {FIELDS} FROM new_lines
UNION ALL
SELECT {FIELDS} FROM prior_invoice_lines
WHERE batch_id NOT IN (SELECT DISTINCT batch_id FROM new_lines)"""

KEPT_PRIOR_SQL = f"""WITH new_lines AS ({S.INVOICE_LINES_SQL})
SELECT * FROM prior_invoice_lines
WHERE batch_id NOT IN (SELECT DISTINCT batch_id FROM new_lines)"""


@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_upsert_replaces_rerun_workbooks_whole(request, spark, which):
    root = request.getfixturevalue(which)
    merged = tables.invoice_upsert(spark, root).cache()
    try:
        assert_same_rows(merged.drop("written_at"), root, UPSERT_FIELDS_SQL)
        new_batches = tables.invoice_lines(spark, root).select("batch_id").distinct()
        stamped = merged.join(new_batches, "batch_id", "left_semi")
        # One run time for every new line.
        assert stamped.select("written_at").distinct().count() == 1
        # Earlier lines that survive keep every value, their time included.
        kept = merged.join(new_batches, "batch_id", "left_anti")
        assert_same_rows(kept, root, KEPT_PRIOR_SQL)
    finally:
        merged.unpersist()


def _line(batch: str, group: int, item: str, when: datetime.datetime) -> tuple:
    return (batch, 1, group, 1, "B", "Buyer", "TM/CK", 2, "VND", 1, item, item, "Cai", 1.0, 10.0, 10.0, 8, 1.0, when)


def test_write_batches_keeps_other_workbooks(spark):
    folder = f"{tempfile.mkdtemp(prefix='invoice-table-')}/table"
    old = datetime.datetime(2024, 1, 2, 3, 4, 5)
    new = datetime.datetime(2025, 6, 7, 8, 9, 10)
    # Made-up lines of three workbooks, one of them with a repeated line.
    first = [_line("a.xlsm", 1, "X", old), _line("b.xlsm", 1, "Y", old), _line("b.xlsm", 1, "Y", old),
             _line("c.xlsm", 2, "Z", old)]
    sinks.write_batches(spark.createDataFrame(first, INVOICE_TABLE_SCHEMA), folder)

    # A rerun of b with fewer lines replaces b whole; a and c stay.
    sinks.write_batches(spark.createDataFrame([_line("b.xlsm", 5, "W", new)], INVOICE_TABLE_SCHEMA), folder)
    after = [tuple(r) for r in sinks.read_invoice_table(spark, folder).collect()]
    expected = [first[0], first[3], _line("b.xlsm", 5, "W", new)]
    assert canon(after) == canon(expected)

    # A run with no lines changes nothing.
    sinks.write_batches(spark.createDataFrame([], INVOICE_TABLE_SCHEMA), folder)
    again = [tuple(r) for r in sinks.read_invoice_table(spark, folder).collect()]
    assert Counter(again) == Counter(after)


def test_merged_table_keeps_repeated_earlier_rows(spark):
    old = datetime.datetime(2024, 1, 2, 3, 4, 5)
    new = datetime.datetime(2025, 6, 7, 8, 9, 10)
    prior = spark.createDataFrame(
        [_line("a.xlsm", 1, "X", old), _line("a.xlsm", 1, "X", old), _line("b.xlsm", 1, "Y", old)],
        INVOICE_TABLE_SCHEMA,
    )
    new_lines = spark.createDataFrame([_line("b.xlsm", 3, "V", new), _line("d.xlsm", 1, "U", new)],
                                      INVOICE_TABLE_SCHEMA)
    merged = [tuple(r) for r in sinks.merged_invoice_table(prior, new_lines).collect()]
    expected = [_line("a.xlsm", 1, "X", old)] * 2 + [_line("b.xlsm", 3, "V", new), _line("d.xlsm", 1, "U", new)]
    assert Counter(merged) == Counter(expected)
