"""Catalog files of several shops, sound and faulty ones together.  All files are made up."""

from __future__ import annotations

import pytest

from vatline.functions import spreadsheet
from vatline.plans import tables
from vatline.sources import catalogs

HEADER = ["note", "tax_ratio", "item_code", "item_name", "item_unit", "item_code"]


def file(*rows, header=HEADER, more=()):
    return spreadsheet.write_workbook([("Sheet", [(1, header), *((n, row) for n, row in rows)]), *more])


def scan(spark, files):
    return catalogs.scan_catalog_files(spark.createDataFrame(list(files.items()), "path string, content binary"))


def test_sound_files_load_and_faulty_ones_are_named(spark):
    good = file((2, ["x", 0.08, 81153, " Tea ", "N/A", "no"]), (4, [None, "0.050", "081153", "1E5", "pc"]), (5, [None, None, " "]), (6, [None]),
                more=[("Second", [(1, ["other"])])])
    files = {"a": good, "b": file((2, [None, "8%", "X"])), "c": file((2, [None, 0.1, "X"]), header=["item_code", "item_name", "tax_ratio"]),
             "d": good[:len(good) // 2], "e": b"", "f": file(), "g": file((2, [None, "0,08", "X"]), header=["tax_ratio"])}
    scanned = scan(spark, files)
    rows = [tuple(r) for r in catalogs.shop_catalogs(scanned).orderBy("path", "row_no").collect()]
    assert rows == [("a", 2, "81153", " Tea ", None, 0.08), ("a", 3, None, None, None, None),
                    ("a", 4, "081153", "1E5", "pc", 0.05), ("a", 5, " ", None, None, None)]
    faults = {r.path: r.fault for r in catalogs.catalog_file_faults(scanned).collect()}
    assert faults == {"b": "rate", "c": "header", "d": "damaged", "e": "damaged", "g": "header"}


def test_conflicting_rates_name_their_files(spark):
    one, other = file((2, [None, 0.08, "A"]), (3, [None, 0.1, "B"])), file((2, [None, "0.080", "A"]), (3, [None, 0.05, "B"]), (4, [None, 0.05, "B"]))
    found = catalogs.shop_rate_conflicts(catalogs.shop_catalogs(scan(spark, {"2": one, "1": other, "3": other})))
    assert {(r.item_code, r.tax_ratio): r.paths for r in found.collect()} == {("B", 0.1): ["2"], ("B", 0.05): ["1", "3"]}


def test_a_malformed_rate_does_not_stop_the_search_for_conflicts(spark):
    files = {"1": file((2, [None, 0.08, "A"])), "2": file((2, [None, 0.1, "A"])), "3": file((2, [None, 0.05, "A"]), (3, [None, "0,08", "A"]))}
    found = catalogs.shop_rate_conflicts(catalogs.shop_catalogs(scan(spark, files)))
    assert {(r.item_code, r.tax_ratio): r.paths for r in found.collect()} == {("A", 0.08): ["1"], ("A", 0.1): ["2"]}


@pytest.mark.parametrize(("stored", "plain"), [("81153", "81153"), ("8.1153E4", "81153"), ("8.0000000000000002E-2", "0.08"), ("-1.50", "-1.5"), ("100", "100")])
def test_numbers_become_plain_text(stored, plain):
    assert spreadsheet.plain_number(stored) == plain


def test_every_delivered_file_is_loaded_or_named(spark, sf_small):
    files = {r.path for r in tables.tables.catalog_files(spark, sf_small).select("path").collect()}
    loaded = {r.path for r in tables.shop_catalogs(spark, sf_small).select("path").distinct().collect()}
    faulty = {r.path for r in tables.catalog_file_faults(spark, sf_small).collect()}
    assert loaded and faulty and not loaded & faulty and loaded | faulty == files


def test_delivered_catalogs_conflict_where_their_sound_rows_do(spark, sf_medium):
    rates = {}
    for r in tables.shop_catalogs(spark, sf_medium).collect():
        if r.item_code is not None and r.tax_ratio is not None:
            rates.setdefault(r.item_code, {}).setdefault(r.tax_ratio, set()).add(r.path)
    expected = {(code, rate): sorted(paths) for code, found in rates.items() if len(found) > 1 for rate, paths in found.items()}
    assert {(r.item_code, r.tax_ratio): r.paths for r in tables.shop_rate_conflicts(spark, sf_medium).collect()} == expected
