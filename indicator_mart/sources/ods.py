"""Parse OpenDocument spreadsheets into rows of text, since Spark has no reader for this format.

Runs on the executors. Headers and missing values are handled downstream in Spark.
"""

import io
import zipfile
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from xml.etree.ElementTree import Element, iterparse

# XML namespaces of the OpenDocument standard.
_OFFICE = "{urn:oasis:names:tc:opendocument:xmlns:office:1.0}"
_TABLE = "{urn:oasis:names:tc:opendocument:xmlns:table:1.0}"
_TEXT = "{urn:oasis:names:tc:opendocument:xmlns:text:1.0}"

_SPREADSHEET = _OFFICE + "spreadsheet"
_SHEET = _TABLE + "table"
_ROW = _TABLE + "table-row"
_CELL = _TABLE + "table-cell"
_PARAGRAPH = _TEXT + "p"
_ROW_REPEATS = _TABLE + "number-rows-repeated"
_CELL_REPEATS = _TABLE + "number-columns-repeated"
_ROW_SPAN = _TABLE + "number-rows-spanned"
_COLUMN_SPAN = _TABLE + "number-columns-spanned"
_VALUE_TYPE = _OFFICE + "value-type"
_NUMBER = _OFFICE + "value"
_VALUE_ATTRIBUTES = {
    "float": _NUMBER,
    "percentage": _NUMBER,
    "currency": _NUMBER,
    "date": _OFFICE + "date-value",
    "boolean": _OFFICE + "boolean-value",
}
_WHITESPACE_ELEMENTS = {
    _TEXT + "s": " ",
    _TEXT + "tab": "\t",
    _TEXT + "line-break": "\n",
}

# Indexes are 32-bit. Rows are serialized as dense lists, so their width is capped at 64 times the column limit
# of spreadsheet applications. Blanks never trigger these limits, regardless of their repeat count.
_MAX_ROWS = 2**31
_MAX_COLUMNS = 2**20
_MAX_SPACES = 2**24


class MergedCell(NamedTuple):
    """A merged cell's ``text`` and its inclusive row and column bounds."""

    top: int
    bottom: int
    left: int
    right: int
    text: str


class SheetRow(NamedTuple):
    """``repeats`` identical rows starting at 0-based ``row_idx``. Blank cells are None; trailing blanks are omitted."""

    row_idx: int
    repeats: int
    cells: list[str | None]


class Workbook(NamedTuple):
    """The non-blank rows of a workbook's first sheet, or an ``error`` if parsing failed."""

    rows: list[SheetRow]
    sheet_count: int | None = None
    error: str | None = None
    merges: tuple[MergedCell, ...] = ()

    def full_row(self, row_idx: int) -> list[str | None]:
        """Return a row's cells, padded with None to the width of the widest row."""
        cells = next(
            (
                row.cells
                for row in self.rows
                if 0 <= row_idx - row.row_idx < row.repeats
            ),
            [],
        )
        return cells + [None] * (
            max((len(row.cells) for row in self.rows), default=0) - len(cells)
        )

    def chunks(self, size: int) -> Iterator[list[tuple[int, list[str | None]]]]:
        """Yield chunks of up to ``size`` (row_idx, cells) rows, expanding repeats. Always yields at least one chunk."""
        rows = (
            (row.row_idx + offset, row.cells)
            for row in self.rows
            for offset in range(row.repeats)
        )
        yield list(islice(rows, size))
        while chunk := list(islice(rows, size)):
            yield chunk


def read_workbook(content: bytes | None) -> Workbook:
    """Parse an entire ODS file. If any part is corrupt, return a workbook with an error and no rows."""
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive, archive.open(
            "content.xml"
        ) as document:
            return _read_document(document)
    except Exception as exc:
        # The input is in memory, so any failure means corrupt data, and each decompressor has its own exception types.
        return Workbook([], error=f"{type(exc).__name__}: {exc}")


def _read_document(document: io.BufferedIOBase) -> Workbook:
    rows = []
    merges = []
    row_idx = 0
    sheet_count = 0
    is_spreadsheet = False
    for _, element in iterparse(document):
        tag = element.tag
        if tag == _ROW:
            if sheet_count == 0:
                repeats = _count(element, _ROW_REPEATS)
                if cells := _row_cells(
                    element, range(row_idx, row_idx + repeats), merges
                ):
                    if row_idx + repeats > _MAX_ROWS:
                        raise ValueError("values beyond the last row")
                    rows.append(SheetRow(row_idx, repeats, cells))
                row_idx += repeats
            element.clear()
        elif tag == _SHEET:
            sheet_count += 1
        elif tag == _SPREADSHEET:
            is_spreadsheet = True
    if not (is_spreadsheet and sheet_count):
        raise ValueError("the document holds no sheet")
    return Workbook(rows, sheet_count, merges=tuple(merges))


def _row_cells(
    row: Element, row_indexes: range, merges: list[MergedCell]
) -> list[str | None]:
    """Return the cells of the row at ``row_indexes``, appending any merged cells to ``merges``."""
    cells, column_idx = [], 0
    for cell in row:
        # Fast path: most cells follow a non-blank cell and have only a type and a number, so no repeats or spans.
        attributes = cell.attrib
        if (
            len(attributes) == 2
            and (number := attributes.get(_NUMBER))
            and _VALUE_ATTRIBUTES.get(attributes.get(_VALUE_TYPE)) == _NUMBER
            and cell.tag == _CELL
            and len(cells) == column_idx < _MAX_COLUMNS
        ):
            cells.append(number)
            column_idx += 1
            continue
        repeats = _count(cell, _CELL_REPEATS)
        if cell.tag == _CELL and (text := _cell_text(cell)):
            if column_idx + repeats > _MAX_COLUMNS:
                raise ValueError("values beyond the last column")
            cells += [None] * (column_idx - len(cells)) + [text] * repeats
            if _ROW_SPAN in cell.attrib or _COLUMN_SPAN in cell.attrib:
                bottom = min(row_indexes[-1] + _count(cell, _ROW_SPAN), _MAX_ROWS) - 1
                right = (
                    min(
                        column_idx + repeats - 1 + _count(cell, _COLUMN_SPAN),
                        _MAX_COLUMNS,
                    )
                    - 1
                )
                merges.append(
                    MergedCell(row_indexes[0], bottom, column_idx, right, text)
                )
        column_idx += repeats
    return cells


def _cell_text(cell: Element) -> str:
    value_type = cell.get(_VALUE_TYPE)
    raw_value = (
        cell.get(_VALUE_ATTRIBUTES[value_type])
        if value_type in _VALUE_ATTRIBUTES
        else None
    )
    if raw_value is None:
        if (
            len(cell) == 1
            and (only_child := cell[0]).tag == _PARAGRAPH
            and len(only_child) == 0
        ):
            return only_child.text or ""
        return "\n".join(
            _inline_text(child) for child in cell if child.tag == _PARAGRAPH
        )
    if value_type == "date":
        date, _, time = raw_value.partition("T")
        return f"{date} {time[:8] or '00:00:00'}"
    return raw_value


def _inline_text(element: Element) -> str:
    if element.tag in _WHITESPACE_ELEMENTS:
        if (space_count := _count(element, _TEXT + "c")) > _MAX_SPACES:
            raise ValueError(f"a run of {space_count} spaces")
        return _WHITESPACE_ELEMENTS[element.tag] * space_count
    if element.tag == _OFFICE + "annotation":
        return ""
    return (element.text or "") + "".join(
        _inline_text(child) + (child.tail or "") for child in element
    )


def _count(element: Element, attribute: str) -> int:
    count = int(element.get(attribute, 1))
    if count < 1:
        raise ValueError(f"a repeat count of {count}")
    return count
