"""Pure-Python reference implementation of the workbook-to-report pipeline, processing files and cells sequentially."""

import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support.compare import read_table_rows
from tests.support.workbooks import ID_HEADERS

BASE_URL = "https://portal.example/indicadores/"
NULL_MARKERS = {"NA", "N/A", "#N/A", "NaN", "null"}
MONTHS = "jan fev mar abr mai jun jul ago set out nov dez".split()


def read_sheet_grid(
    content: bytes | None, merged: bool = False
) -> tuple[int, dict[int, dict[int, str]]] | None:
    """Return the sheet count and the first sheet's text by row and column, or None if the file is unreadable.

    With ``merged``, a merged cell's text is copied to every cell it spans.
    """
    try:
        document = minidom.parseString(
            zipfile.ZipFile(io.BytesIO(content or b"")).read("content.xml")
        )
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None
    sheets = document.getElementsByTagName("table:table")
    grid = defaultdict(dict)
    row_offset = 0
    for row in sheets[0].getElementsByTagName("table:table-row"):
        row_repeats = int(row.getAttribute("table:number-rows-repeated") or 1)
        col_offset = 0
        for cell in row.childNodes:
            col_repeats = int(cell.getAttribute("table:number-columns-repeated") or 1)
            if text := _cell_text(cell):
                spans = [
                    cell.getAttribute(f"table:number-{axis}-spanned")
                    for axis in ("rows", "columns")
                ]
                extra_rows, extra_cols = (
                    int(span) - 1 if span and merged else 0 for span in spans
                )
                for row_idx in range(row_offset, row_offset + row_repeats + extra_rows):
                    grid[row_idx].update(
                        dict.fromkeys(
                            range(col_offset, col_offset + col_repeats + extra_cols),
                            text,
                        )
                    )
            col_offset += col_repeats
        row_offset += row_repeats
    return len(sheets), dict(grid)


def resolve_header(headers: dict[int, str], col_idx: int) -> str:
    *preceding, header = [
        headers.get(position, f"Unnamed: {position}") for position in range(col_idx + 1)
    ]
    return (
        f"{header}.{preceding.count(header)}" if header in preceding else header
    ).strip()


def scan_cells(content: bytes | None) -> list[tuple[int, int, str, str]]:
    _, rows = read_sheet_grid(content) or (0, {})
    return [
        (row_idx, col_idx, resolve_header(rows.get(8, {}), col_idx), cell)
        for row_idx, row_cells in rows.items()
        for col_idx, cell in row_cells.items()
        if row_idx > 8 and cell not in NULL_MARKERS
    ]


def long_rows(content: bytes | None) -> list[tuple] | None:
    """Unpivot a workbook into (group, indicator, label, text) rows, or return None if the file is unusable."""
    headers = (read_sheet_grid(content) or (0, {}))[1].get(8, {})
    names = [
        resolve_header(headers, col_idx)
        for col_idx in range(max(headers, default=-1) + 1)
    ]
    if not set(ID_HEADERS) <= set(names):
        return None
    id_cols = [names.index(name) for name in ID_HEADERS]
    data_cells = scan_cells(content)
    grid = {(row_idx, col_idx): cell for row_idx, col_idx, _, cell in data_cells}
    return [
        (*[grid.get((r, i)) for i in id_cols], label, cell)
        for r, c, label, cell in data_cells
        if c not in id_cols
    ]


def repaired_rows(content: bytes | None) -> list[tuple] | None:
    """Unpivot a workbook like ``long_rows``, applying the salvage repairs."""
    rows = (read_sheet_grid(content) or (0, {}))[1]
    required_headers = [fold(name) for name in ID_HEADERS]
    for header_row, raw_headers in sorted(rows.items()):
        names = [
            resolve_header(raw_headers, col_idx)
            for col_idx in range(max(raw_headers) + 1)
        ]
        if set(required_headers) <= set(map(fold, names)):
            break
    else:
        return None
    group_idx, indicator_idx = (
        list(map(fold, names)).index(name) for name in required_headers
    )
    merged_grid = read_sheet_grid(content, merged=True)[1]
    records = []
    for row_idx in (row_idx for row_idx in rows if row_idx > header_row):
        ids = [merged_grid[row_idx].get(group_idx), rows[row_idx].get(indicator_idx)]
        for col_idx, label in enumerate(names):
            text = rows[row_idx].get(col_idx, "-")
            if label[:3] in MONTHS and re.fullmatch("/[0-9][0-9]", label[3:]):
                label = f"20{label[4:]}-{MONTHS.index(label[:3]) + 1:02}"
            if re.fullmatch(r" *[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+ *", text):
                text = text.replace(".", "").replace(",", ".")
            if text not in {*NULL_MARKERS, "-"}:
                records.append(
                    (
                        *[None if name in NULL_MARKERS else name for name in ids],
                        label,
                        text,
                    )
                )
    return records


def fold(name: str) -> str:
    base_chars = [
        c
        for c in unicodedata.normalize("NFD", name)
        if not unicodedata.category(c).startswith("M")
    ]
    return " ".join("".join(base_chars).upper().split())


def parse_period(label: str) -> date | None:
    for pattern in ("%Y-%m", "%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            parsed = datetime.strptime(label, pattern)
        except ValueError:
            continue
        if parsed.strftime(pattern) == label:
            return parsed.date()
    return None


def value(text: str) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    number = Decimal(text)
    in_range = number.copy_abs() < Decimal("99999999999999999.9995")
    return number.quantize(Decimal("0.001"), ROUND_HALF_UP) if in_range else None


def load(
    service: str, year: int, content: bytes, reader=long_rows
) -> tuple[str, int, list[tuple]]:
    """Return the load status, long-format row count and facts for one file."""
    rows = reader(content)
    if rows is None:
        return "rejected", 0, []
    facts = [
        (service, year, g, i, parse_period(label), value(text))
        for g, i, label, text in rows
        if parse_period(label)
    ]
    if not facts:
        return "empty", len(rows), []
    for _, _, group, indicator, _, number in facts:
        length_limits = ((service, 50), (group, 100), (indicator, 200))
        if number is None or not all(
            name and len(name) <= limit for name, limit in length_limits
        ):
            return "rejected", len(rows), []
    return "loaded", len(rows), facts


def run_reference_pipeline(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Return the status of each requested source and all loaded facts."""
    landed = {
        name: content for name, _, content in read_table_rows(data_dir, "landed_files")
    }
    responses = {
        url: body or b""
        for url, code, body in read_table_rows(data_dir, "portal_files")
        if code and code < 400
    }
    statuses, facts = [], []
    for (service,) in set(read_table_rows(data_dir, "wanted_services")):
        for year in range(2015, 2020):
            name = f"{service}{year}.ods"
            content = landed.get(name, responses.get(BASE_URL + name))
            fetch_status = (
                "cached"
                if name in landed
                else "failed" if content is None else "fetched"
            )
            status, long_count, batch_facts = (
                ("skipped", 0, []) if content is None else load(service, year, content)
            )
            statuses.append(
                (service, year, fetch_status, status, long_count, len(batch_facts))
            )
            facts += batch_facts
    return statuses, facts


def cells(facts: list[tuple]) -> dict[tuple, tuple]:
    """Return (mean change, deviation, count) keyed by (period, group).

    ``facts`` holds (service, year, group, indicator, period, value) rows.
    """
    matching = [
        (p, s, i, v, g)
        for s, _, g, i, p, v in facts
        if "resolvidas em 5 dias úteis" in i.lower()
    ]
    previous = {}
    period_changes = defaultdict(list)
    group_changes = defaultdict(list)
    for period, _, _, number, group in sorted(matching):
        base, previous[group] = previous.get(group), Fraction(number)
        group_changes[period, group].append(
            100 * (Fraction(number) - base) / base if base else Fraction(0)
        )
        period_changes[period].append(group_changes[period, group][-1])
    means = {
        period: sum(values) / len(values) for period, values in period_changes.items()
    }
    return {
        key: (
            _round_to_hundredths(means[key[0]]),
            _round_to_hundredths(changes[-1] - means[key[0]]),
            len(changes),
        )
        for key, changes in group_changes.items()
    }


def compute_variation_report(facts: list[tuple], groups) -> list[tuple]:
    """Compute the variation report using exact fractions. Takes the same fact rows as ``cells``."""
    report_cells = cells(facts)
    means = {period: mean for (period, _), (mean, _, _) in report_cells.items()}
    return [
        (
            period,
            mean,
            *[report_cells.get((period, group), (None, None))[1] for group in groups],
        )
        for period, mean in means.items()
    ]


def _round_to_hundredths(number: Fraction) -> Decimal:
    hundredths = int(abs(number) * 100 + Fraction(1, 2))
    return Decimal(hundredths if number >= 0 else -hundredths) / 100


def _cell_text(cell) -> str:
    if cell.tagName != "table:table-cell":
        return ""
    if cell.hasAttribute("office:date-value"):
        return str(datetime.fromisoformat(cell.getAttribute("office:date-value")))
    paragraphs = [
        _text(child) for child in cell.childNodes if child.nodeName == "text:p"
    ]
    return cell.getAttribute("office:value") or "\n".join(paragraphs)


def _text(node) -> str:
    if node.nodeName == "text:s":
        return " " * int(node.getAttribute("text:c") or 1)
    return (
        "\t"
        if node.nodeName == "text:tab"
        else node.nodeValue or "".join(map(_text, node.childNodes))
    )
