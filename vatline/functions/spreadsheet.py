"""Reading and writing spreadsheet files (.xlsx / .xlsm) in plain Python.

A workbook file is a zip archive of XML parts (Office Open XML
SpreadsheetML): `xl/workbook.xml` names the sheets in order,
`xl/_rels/workbook.xml.rels` points each sheet to its part, and each sheet
part holds `<row>` elements of `<c>` cells.  Text cells either index the
shared-string table or carry their text inline.

These helpers decode or encode one file in memory; Spark runs them inside
tasks (see `vatline.sources.spreadsheets` and `vatline.sinks.spreadsheets`),
one file per call, so many files are handled in parallel.
"""

from __future__ import annotations

import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOC_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Largest row number a sheet can hold.
MAX_SHEET_ROWS = 1_048_576

_M = f"{{{MAIN_NS}}}"
_REF = re.compile(r"([A-Za-z]+)(\d+)")
# Characters XML cannot carry are stored as _xHHHH_ escapes; a literal
# "_xHHHH_" in the text is protected by escaping its underscore.
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_UNSAFE = re.compile("[\x00-\x08\x0b-\x0d\x0e-\x1f\ufffe\uffff]")


def column_number(letters: str) -> int:
    """1-based column number of column letters: A is 1, Z 26, AA 27."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n


def column_letters(number: int) -> str:
    """Column letters of a 1-based column number."""
    out = ""
    while number:
        number, rest = divmod(number - 1, 26)
        out = chr(65 + rest) + out
    return out


def _split_ref(ref: str) -> tuple[int, int]:
    m = _REF.fullmatch(ref)
    if not m:
        raise ValueError(f"bad cell reference {ref!r}")
    return column_number(m.group(1)), int(m.group(2))


def _unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _escape_text(text: str) -> str:
    text = _ESCAPED.sub(lambda m: "_x005F" + m.group(0), text)
    return _UNSAFE.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)


# Reading.


def _part_path(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(posixpath.dirname(base), target))


def sheet_parts(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) of every worksheet, in workbook order."""
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    out = []
    for sheet in workbook.iter(f"{_M}sheet"):
        target = targets.get(sheet.get(f"{{{DOC_REL_NS}}}id"))
        if target is not None:
            out.append((sheet.get("name"), _part_path("xl/workbook.xml", target)))
    return out


def _item_text(item: ET.Element) -> str:
    """Text of a string item: its `t`, or its runs' `t`s, without phonetic hints."""
    parts = []
    for child in item:
        if child.tag == f"{_M}t":
            parts.append(child.text or "")
        elif child.tag == f"{_M}r":
            parts.extend(t.text or "" for t in child.iter(f"{_M}t"))
    return _unescape("".join(parts))


def shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    with archive.open("xl/sharedStrings.xml") as f:
        for _, elem in ET.iterparse(f):
            if elem.tag == f"{_M}si":
                out.append(_item_text(elem))
                elem.clear()
    return out


def plain_number(text: str) -> str:
    """A stored number as plain decimal text, without an exponent or a needless point: '8.1153E4' is '81153'."""
    plain = format(Decimal(repr(float(text))), "f")
    return plain.rstrip("0").rstrip(".") if "." in plain else plain


def _cell_text(cell: ET.Element, strings: list[str], plain_numbers: bool = False) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        item = cell.find(f"{_M}is")
        return None if item is None else _item_text(item)
    value = cell.find(f"{_M}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return strings[int(value.text)]
    if kind == "b":
        return "TRUE" if value.text.strip() == "1" else "FALSE"
    if kind == "str":
        return _unescape(value.text)
    return plain_number(value.text) if plain_numbers and kind == "n" else value.text


def iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, strings: list[str], plain_numbers: bool = False
) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cell texts) of every row of a sheet, blank rows included.

    Rows run from 1 to the last row of the sheet's used range and are padded
    with None to its width, so the sheet reads back as a full grid.  A row
    wider than the declared range keeps all its cells.  An empty sheet gives
    one blank row 1, so that the sheet is still seen to exist.
    """
    width, last_row = 0, 0
    next_row = 1
    with archive.open(part) as f:
        for _, elem in ET.iterparse(f):
            if elem.tag == f"{_M}dimension":
                ref = elem.get("ref", "A1").split(":")[-1]
                width, last_row = _split_ref(ref)
            elif elem.tag == f"{_M}row":
                row_no = int(elem.get("r", next_row))
                while next_row < row_no:
                    yield next_row, [None] * width
                    next_row += 1
                cells: list[str | None] = [None] * width
                col = 0
                for cell in elem.iter(f"{_M}c"):
                    ref = cell.get("r")
                    col = _split_ref(ref)[0] if ref else col + 1
                    if col > len(cells):
                        cells.extend([None] * (col - len(cells)))
                    cells[col - 1] = _cell_text(cell, strings, plain_numbers)
                yield row_no, cells
                next_row = row_no + 1
                elem.clear()
    while next_row <= max(last_row, 1):
        yield next_row, [None] * max(width, 1)
        next_row += 1


def read_workbook(data: bytes) -> Iterator[tuple[int, str, int, list[str | None]]]:
    """(sheet index, sheet name, row number, cell texts) of every sheet row."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        strings = shared_strings(archive)
        for index, (name, part) in enumerate(sheet_parts(archive), start=1):
            for row_no, cells in iter_sheet_rows(archive, part, strings):
                yield index, name, row_no, cells


def read_first_sheet(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cell texts) of the first sheet in workbook order, numbers as plain decimal text.

    Raises one of DAMAGED for bytes that are no whole workbook file, possibly
    after some rows.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        _, part = sheet_parts(archive)[0]
        yield from iter_sheet_rows(archive, part, shared_strings(archive), plain_numbers=True)


# What reading a cut-off or otherwise damaged file can raise.
DAMAGED = (zipfile.BadZipFile, zlib.error, ET.ParseError, KeyError, IndexError, ValueError, TypeError, EOFError,
           NotImplementedError, struct.error)


def list_sheets(data: bytes) -> list[str]:
    """Sheet names of a workbook, in order."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        return [name for name, _ in sheet_parts(archive)]


# Writing.

_XLSX_MAIN = "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"
_XLSM_MAIN = "application/vnd.ms-excel.sheet.macroEnabled.main+xml"
_SHEET_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"
_DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"
_SHEET_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"


def _value_xml(value) -> str | None:
    """What follows the reference in a cell's element; None for a blank cell."""
    if value is None:
        return None
    if isinstance(value, bool):
        return f'" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        if value != value or value in (float("inf"), float("-inf")):
            return None
        return f'"><v>{value!r}</v></c>'
    text = escape(_escape_text(str(value)))
    return f'" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _cell_xml(ref: str, value) -> str:
    rest = _value_xml(value)
    return "" if rest is None else f'<c r="{ref}{rest}'


def _sheet_start(width: int, last_row: int) -> str:
    used = f'<dimension ref="A1:{column_letters(width)}{last_row}"/>' if width and last_row else ""
    return f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{MAIN_NS}">{used}<sheetData>'


def _row_xml(row_no: int, values: Sequence) -> str:
    cells = "".join(_cell_xml(f"{column_letters(i)}{row_no}", v) for i, v in enumerate(values, start=1) if v is not None)
    return f'<row r="{row_no}">{cells}</row>' if cells else ""


def rows_xml(row_nos: pa.Array, columns: dict[int, pa.Array]) -> pa.Array:
    """The XML of many rows at once, from the values of each 1-based column.

    Every distinct value of a column is converted once.
    """
    numbers = row_nos.cast(pa.string())
    cells = []
    for column, values in sorted(columns.items()):
        coded = values.dictionary_encode()
        rests = pa.array([_value_xml(value) for value in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)
        cells.append(pc.binary_join_element_wise(f'<c r="{column_letters(column)}', numbers, rests, ""))
    row = pc.binary_join_element_wise(*cells, "", null_handling="replace")
    return pc.if_else(pc.equal(row, ""), "", pc.binary_join_element_wise('<row r="', numbers, '">', row, "</row>", ""))


_SHEET_END = "</sheetData></worksheet>"


def _write_package(archive: zipfile.ZipFile, names: Sequence[str], macro_enabled: bool) -> None:
    """The parts of a workbook file that name its sheets and point to them."""
    numbered = list(enumerate(names, start=1))
    overrides = "".join(
        f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{_SHEET_TYPE}"/>' for i, _ in numbered)
    entries = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, name in numbered)
    links = "".join(
        f'<Relationship Id="rId{i}" Type="{_SHEET_REL}" Target="worksheets/sheet{i}.xml"/>' for i, _ in numbered)
    head = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    archive.writestr(
        "[Content_Types].xml",
        f'{head}<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_XLSM_MAIN if macro_enabled else _XLSX_MAIN}"/>{overrides}</Types>')
    archive.writestr(
        "_rels/.rels",
        f'{head}<Relationships xmlns="{PKG_REL_NS}">'
        f'<Relationship Id="rId1" Type="{_DOC_REL}" Target="xl/workbook.xml"/></Relationships>')
    archive.writestr(
        "xl/workbook.xml",
        f'{head}<workbook xmlns="{MAIN_NS}" xmlns:r="{DOC_REL_NS}"><sheets>{entries}</sheets></workbook>')
    archive.writestr("xl/_rels/workbook.xml.rels", f'{head}<Relationships xmlns="{PKG_REL_NS}">{links}</Relationships>')


class SheetWriter:
    """A workbook file of one sheet that is written row by row, so that its rows need not be held together.

    `width` and `last_row` give the used range.  Row numbers must rise.
    """

    def __init__(self, name: str, width: int, last_row: int):
        self._buffer = io.BytesIO()
        # Half the time of the default level for files about an eighth larger.
        self._archive = zipfile.ZipFile(self._buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=3)
        _write_package(self._archive, [name], macro_enabled=False)
        self._part = self._archive.open("xl/worksheets/sheet1.xml", "w")
        self._part.write(_sheet_start(width, last_row).encode())

    def add(self, row_no: int, values: Sequence) -> None:
        self._part.write(_row_xml(row_no, values).encode())

    def add_xml(self, rows: pa.Array) -> None:
        """Add rows made by `rows_xml`."""
        # The texts of a string array lie one after the other.
        _, ends, texts = rows.buffers()
        ends = memoryview(ends).cast("i")
        self._part.write(memoryview(texts)[ends[rows.offset]:ends[rows.offset + len(rows)]])

    def finish(self) -> bytes:
        self._part.write(_SHEET_END.encode())
        self._part.close()
        self._archive.close()
        return self._buffer.getvalue()


def write_workbook(sheets: Sequence[tuple[str, Sequence[tuple[int, Sequence]]]], macro_enabled: bool = False) -> bytes:
    """A workbook file holding the given sheets, in order.

    Each sheet is (name, rows) with rows as (row number, values); values are
    text, numbers, booleans or None for a blank cell.  Row numbers must rise
    and stay within the sheet's row limit.  The used range spans the widest
    row and the last row given, so blank trailing rows and cells read back.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _write_package(archive, [name for name, _ in sheets], macro_enabled)
        for i, (_, rows) in enumerate(sheets, start=1):
            width = max((len(values) for _, values in rows), default=0)
            last_row = max((row_no for row_no, _ in rows), default=0)
            if last_row > MAX_SHEET_ROWS:
                raise ValueError(f"sheet {i} has row {last_row}, beyond the sheet limit of {MAX_SHEET_ROWS}")
            with archive.open(f"xl/worksheets/sheet{i}.xml", "w") as part:
                part.write(_sheet_start(width, last_row).encode())
                for row_no, values in rows:
                    part.write(_row_xml(row_no, values).encode())
                part.write(_SHEET_END.encode())
    return buffer.getvalue()
