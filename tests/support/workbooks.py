"""Helpers for building small OpenDocument spreadsheets."""

import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

from indicator_mart.model import RESOLUTION_RATE as RATE

ID_HEADERS = ["GRUPO ECONÔMICO", "VARIÁVEL"]
_NAMESPACES = " ".join(
    f'xmlns:{name}="urn:oasis:names:tc:opendocument:xmlns:{name}:1.0"'
    for name in ("office", "table", "text")
)


class RawXml(str):
    """XML markup that is inserted into a sheet without escaping."""


COVERED_CELL = RawXml(
    "<table:covered-table-cell><text:p>hidden</text:p></table:covered-table-cell>"
)


def text_cell(markup: str) -> RawXml:
    return RawXml(
        f'<table:table-cell office:value-type="string">{markup}</table:table-cell>'
    )


def typed_cell(value_type: str, raw_value: str, repeats: int = 1) -> RawXml:
    attribute = {"date": "date-value", "boolean": "boolean-value"}.get(
        value_type, "value"
    )
    return RawXml(
        f'<table:table-cell office:value-type="{value_type}" office:{attribute}="{raw_value}" '
        f'table:number-columns-repeated="{repeats}"><text:p>as displayed</text:p></table:table-cell>'
    )


def merged_cell(text: str, row_span: int) -> RawXml:
    return RawXml(
        f'<table:table-cell table:number-rows-spanned="{row_span}"><text:p>{text}</text:p></table:table-cell>'
    )


def blank_cells(repeats: int) -> RawXml:
    return RawXml(f'<table:table-cell table:number-columns-repeated="{repeats}"/>')


def _cell(value) -> str:
    if isinstance(value, RawXml):
        return value
    if value is None:
        return blank_cells(1)
    return (
        text_cell(f"<text:p>{escape(value)}</text:p>")
        if isinstance(value, str)
        else typed_cell("float", value)
    )


def row(cells: Sequence, repeats: int = 1) -> RawXml:
    markup = "".join(map(_cell, cells))
    return RawXml(
        f'<table:table-row table:number-rows-repeated="{repeats}">{markup}</table:table-row>'
    )


def build_workbook(*sheets: Sequence, body: str = "spreadsheet") -> bytes:
    tables = "".join(
        f"<table:table>{''.join(r if isinstance(r, RawXml) else row(r) for r in rows)}</table:table>"
        for rows in sheets
    )
    return build_archive(
        f"<office:document-content {_NAMESPACES}><office:body><office:{body}>{tables}"
        f"</office:{body}></office:body></office:document-content>"
    )


def build_archive(
    content: str, entry_name: str = "content.xml", method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(zipfile.ZipInfo(entry_name), content, method)
    return buffer.getvalue()


def build_published_workbook(*rows: Sequence, preamble: int = 8) -> bytes:
    """Build a workbook with the standard preamble, followed by ``rows`` and a million trailing blank rows."""
    return build_workbook(
        [
            ["Title"],
            row([None], preamble - 1),
            *rows,
            row([blank_cells(1024)], 1_000_000),
        ]
    )


# 15 values: 14 are in month columns, and 12 of those are rates.
SMALL_SHEET = build_published_workbook(
    [
        "\t GRUPO ECONÔMICO",
        "VARIÁVEL",
        "2015-01",
        typed_cell("date", "2015-02-01"),
        "2015-03",
        "2015-04",
        "Notes",
    ],
    ["ALVURA", RATE, 80, 88, typed_cell("float", "66", repeats=2)],
    ["BRELIXO", RATE, 50, 0, 40, 50, "revised"],
    ["OLVUNA", RATE, 90, None, 99, "N/A"],
    ["TEZUVA", RATE, None, None, 60, 75],
    ["ALVURA", "Complaints", 1200, 1100],
)
