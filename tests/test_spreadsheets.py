"""Spreadsheet files: the codec round-trips, the parallel scan decodes what
was written, and each workbook's exported invoice holds its laid-out lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vatline.config import InvoiceConfig
from vatline.functions import spreadsheet
from vatline.plans import tables
from vatline.sinks import spreadsheets as sinks
from vatline.sources import spreadsheets as sources

_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)
_row = st.lists(st.one_of(st.none(), _text), min_size=1, max_size=8)


@settings(max_examples=60, deadline=None)
@given(st.lists(_row, max_size=12))
def test_text_cells_round_trip(rows):
    numbered = [(i, cells) for i, cells in enumerate(rows, start=1)]
    data = spreadsheet.write_workbook([("S", numbered)])
    back = [(r, c) for _, _, r, c in spreadsheet.read_workbook(data)]
    width = max((len(c) for c in rows), default=0)
    expected = [(i, list(c) + [None] * (width - len(c))) for i, c in numbered]
    # An empty sheet reads back as one blank row 1.
    assert back == (expected or [(1, [None])])


def test_sheets_numbers_and_gaps():
    # Made-up sheet content: a banner, a gap, numbers and padded text.
    data = spreadsheet.write_workbook(
        [("GHEPSP", [(1, ["Banner"]), (4, [None, 1.5, 2, " x\t"])]), ("NGUON", []), ("Other", [(1, [True])])]
    )
    assert spreadsheet.list_sheets(data) == ["GHEPSP", "NGUON", "Other"]
    rows = list(spreadsheet.read_workbook(data))
    assert rows == [
        (1, "GHEPSP", 1, ["Banner", None, None, None]),
        (1, "GHEPSP", 2, [None, None, None, None]),
        (1, "GHEPSP", 3, [None, None, None, None]),
        (1, "GHEPSP", 4, [None, "1.5", "2", " x\t"]),
        (2, "NGUON", 1, [None]),
        (3, "Other", 1, ["TRUE"]),
    ]
    assert spreadsheet.column_letters(40) == "AN" and spreadsheet.column_number("AN") == 40


def test_scan_decodes_files_in_parallel_and_skips_lock_files(spark):
    folder = tempfile.mkdtemp(prefix="scan-")
    os.makedirs(f"{folder}/shop/data", exist_ok=True)
    # Made-up workbooks: two sheets, an empty sheet and a lock file.
    with open(f"{folder}/shop/data/a.xlsm", "wb") as f:
        f.write(spreadsheet.write_workbook([("GHEPSP", [(1, ["h1", "h2"]), (2, ["1", None])]), ("NGUON", [])]))
    with open(f"{folder}/shop/data/b.xlsm", "wb") as f:
        f.write(spreadsheet.write_workbook([("NGUON", [(1, ["Order ID"]), (3, ["A1 "])])]))
    with open(f"{folder}/shop/data/~$a.xlsm", "wb") as f:
        f.write(b"made-up lock file")
    files = sources.read_spreadsheet_files(spark, folder, "*.xlsm")
    rows = sorted(
        (r.batch_id.rsplit("/", 1)[-1], r.sheet_index, r.sheet, r.row_no, tuple(r.cells))
        for r in sources.workbook_sheet_scan(files).collect()
    )
    assert rows == [
        ("a.xlsm", 1, "GHEPSP", 1, ("h1", "h2")),
        ("a.xlsm", 1, "GHEPSP", 2, ("1", None)),
        ("a.xlsm", 2, "NGUON", 1, (None,)),
        ("b.xlsm", 1, "NGUON", 1, ("Order ID",)),
        ("b.xlsm", 1, "NGUON", 2, (None,)),
        ("b.xlsm", 1, "NGUON", 3, ("A1 ",)),
    ]
    sheets = sorted((r.batch_id.rsplit("/", 1)[-1], r.sheet_index, r.sheet)
                    for r in sources.workbook_sheets(files).collect())
    assert sheets == [("a.xlsm", 1, "GHEPSP"), ("a.xlsm", 2, "NGUON"), ("b.xlsm", 1, "NGUON")]


def test_export_holds_each_workbooks_layout(spark, odd_root):
    config = InvoiceConfig()
    exported = tables.invoice_workbook_export(spark, odd_root).collect()
    layout = tables.invoice_layout(spark, odd_root)
    assert len(exported) == layout.select("batch_id").distinct().count()
    assert len({r.file_name for r in exported}) == len(exported)

    fields = list(config.grid_positions)
    decoded = []
    for r in exported:
        for _, _, row_no, cells in spreadsheet.read_workbook(bytes(r.content)):
            if row_no < 11:
                assert all(c is None for c in cells)
                continue
            decoded.append((r.batch_id, row_no, *[cells[config.grid_positions[f] - 1] for f in fields]))
        assert r.n_lines == sum(1 for d in decoded if d[0] == r.batch_id)

    def text(v):
        # Numbers are stored as their shortest text and read back as it.
        if v is None:
            return None
        return repr(v) if isinstance(v, float) else str(v)

    expected = sorted(
        ((r.batch_id, r.sheet_row, *[text(getattr(r, f)) for f in fields]) for r in layout.collect()),
        key=lambda t: (t[0], t[1]),
    )
    assert sorted(decoded, key=lambda t: (t[0], t[1])) == expected


def test_written_files_replace_whole(spark, odd_root):
    folder = tempfile.mkdtemp(prefix="export-")
    rendered = tables.invoice_workbook_export(spark, odd_root).where(F.col("n_lines") > 0)
    written = sinks.write_workbook_files(rendered, folder).collect()
    again = sinks.write_workbook_files(rendered, f"file:{folder}").collect()
    assert sorted(r.path for r in written) == sorted(r.path for r in again)
    names = sorted(os.listdir(folder))
    assert names == sorted(os.path.basename(r.path) for r in written)
    for r in written:
        assert os.path.getsize(r.path) == r.length


def _write_catalog_file(path, header, records):
    rows = [(1, header)] + [(i, list(r)) for i, r in enumerate(records, start=2)]
    with open(path, "wb") as f:
        f.write(spreadsheet.write_workbook([("Sheet1", rows), ("Notes", [(1, ["other sheet"])])]))


def test_catalog_file_reads_back_as_clean_products(spark, odd_root):
    from vatline.sources import cells as cell_source

    catalog = tables.clean_products(spark, odd_root)
    records = [(r.item_code, r.item_name, r.item_unit, r.tax_ratio) for r in catalog.collect()]
    folder = tempfile.mkdtemp(prefix="catalog-")
    # Headers in another order than the table, with an extra column.
    header = ["item_name", "barcode", "tax_ratio", "item_code", "item_unit"]
    _write_catalog_file(
        f"{folder}/catalog.xlsx", header, [(n, None, t, c, u) for c, n, u, t in records]
    )
    scanned = sources.workbook_sheet_scan(sources.read_spreadsheet_files(spark, folder, "*.xlsx"))
    products = cell_source.products_from_cells(scanned.where(F.col("sheet_index") == 1))
    assert products.columns == catalog.columns
    assert products.exceptAll(catalog).count() == 0 and catalog.exceptAll(products).count() == 0


def test_catalog_file_without_a_header_fails(spark):
    from vatline.sources import cells as cell_source

    folder = tempfile.mkdtemp(prefix="catalog-")
    _write_catalog_file(f"{folder}/c.xlsx", ["item_code", "item_name", "item_unit"], [("MH1", "A", "Cai")])
    scanned = sources.workbook_sheet_scan(sources.read_spreadsheet_files(spark, folder, "*.xlsx"))
    with pytest.raises(Exception, match="tax_ratio"):
        cell_source.products_from_cells(scanned.where(F.col("sheet_index") == 1)).collect()


_HAND_WRITTEN = {
    "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/'
    'content-types"/>',
    "xl/workbook.xml": '<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/'
    '2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
    '<sheet name="NGUON" sheetId="7" r:id="rId9"/><sheet name="GHEPSP" sheetId="2" r:id="rId3"/>'
    '</sheets></workbook>',
    "xl/_rels/workbook.xml.rels": '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/'
    'package/2006/relationships"><Relationship Id="rId3" Type="x" Target="/xl/worksheets/data.xml"/>'
    '<Relationship Id="rId9" Type="x" Target="worksheets/src.xml"/><Relationship Id="rId1" Type="x" '
    'Target="styles.xml"/></Relationships>',
    "xl/sharedStrings.xml": '<?xml version="1.0"?><sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/'
    '2006/main"><si><t>Order ID</t></si><si><r><t>SKU </t></r><r><rPr/><t>ID</t></r><rPh><t>ignored</t></rPh>'
    '</si><si><t xml:space="preserve">  A1_x000D_</t></si></sst>',
    # Sparse cells, a formula with its cached text, a boolean, an error and a
    # row without a reference.
    "xl/worksheets/src.xml": '<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/'
    'spreadsheetml/2006/main"><dimension ref="A1:D4"/><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c>'
    '<c r="C1" t="s"><v>1</v></c></row><row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3" t="str"><f>A3</f>'
    '<v>x</v></c><c r="C3" t="b"><v>1</v></c><c r="D3" t="e"><v>#N/A</v></c></row><row><c t="inlineStr">'
    '<is><t>inline</t></is></c><c><v>1.5E-3</v></c></row></sheetData></worksheet>',
    "xl/worksheets/data.xml": '<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/'
    'spreadsheetml/2006/main"><sheetData/></worksheet>',
}


def test_reads_hand_written_sheet_xml():
    import io
    import zipfile

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in _HAND_WRITTEN.items():
            archive.writestr(name, text)
    rows = list(spreadsheet.read_workbook(buffer.getvalue()))
    assert rows == [
        (1, "NGUON", 1, ["Order ID", None, "SKU ID", None]),
        (1, "NGUON", 2, [None, None, None, None]),
        (1, "NGUON", 3, ["  A1\r", "x", "TRUE", "#N/A"]),
        (1, "NGUON", 4, ["inline", "1.5E-3", None, None]),
        (2, "GHEPSP", 1, [None]),
    ]


def test_rows_beyond_the_sheet_limit_fail_instead_of_being_dropped():
    with pytest.raises(ValueError, match="sheet limit"):
        spreadsheet.write_workbook([("S", [(1, ["a"]), (spreadsheet.MAX_SHEET_ROWS + 1, ["b"])])])


def test_export_folder_must_be_a_mounted_path():
    assert sinks.mounted_path("file:///data/out") == "/data/out"
    assert sinks.mounted_path("file:/data/out") == "/data/out"
    assert sinks.mounted_path("/data/out") == "/data/out"
    with pytest.raises(ValueError):
        sinks.mounted_path("hdfs://namenode/data/out")


def test_rows_rendered_together_equal_rows_rendered_singly():
    import pyarrow as pa

    columns = {
        2: pa.array([1, None, 2**60 + 1, None]), 28: pa.array(["a & <b>", "", "_x000D_\r", None]),
        3: pa.array([0.08, float("nan"), 1e16, None]), 30: pa.array([-0.0, 10000.0, float("inf"), None]),
    }
    rows = spreadsheet.rows_xml(pa.array([11, 12, 13, 14]), columns)
    grid = [[columns[c][i].as_py() if c in columns else None for c in range(1, 31)] for i in range(4)]
    assert rows.to_pylist() == [spreadsheet._row_xml(11 + i, cells) for i, cells in enumerate(grid)]
    files = [spreadsheet.SheetWriter("S", 30, 14) for _ in range(2)]
    files[0].add_xml(rows.slice(0, 1))
    files[0].add_xml(rows.slice(1, 3))
    for i, cells in enumerate(grid):
        files[1].add(11 + i, cells)
    assert list(spreadsheet.read_workbook(files[0].finish())) == list(spreadsheet.read_workbook(files[1].finish()))


def test_an_invoice_longer_than_a_sheet_gets_no_file(spark):
    config = InvoiceConfig(last_sheet_row=12)
    lines = [("long", 11), ("long", 12), ("long", 13), ("short", 11), ("short", 12)]
    fields = [f"cast(null as string) AS {name}" for name in config.grid_positions if name != "item_name"]
    layout = spark.createDataFrame(lines, "batch_id string, sheet_row long").selectExpr("*", "'x' AS item_name", *fields)
    files = {r.batch_id: (r.n_lines, r.content is None) for r in sinks.render_invoice_workbooks(layout, config).collect()}
    assert files == {"long": (3, True), "short": (2, False)}
    written = sinks.deliver_invoice_workbooks(layout, tempfile.mkdtemp(prefix="export-"), config).collect()
    assert [r.batch_id for r in written] == ["short"] and os.path.getsize(written[0].path) == written[0].length
