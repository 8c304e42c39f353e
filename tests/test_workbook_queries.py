"""Test workbook queries against a pure-Python reference implementation on the same files."""

import re
from collections import Counter

from indicator_mart.model import NATIONAL_GROUP_NAMES
from indicator_mart.plans import runs, sheets, streams
from tests.support import plain
from tests.support.cases import parametrize_query
from tests.support.compare import assert_same_rows, read_table_rows, collect_tuples
from tests.support.workbooks import ID_HEADERS


def read_workbooks(data_dir):
    return {
        name: content
        for name, _, content in read_table_rows(data_dir, "landed_files")
        if name.endswith(".ods")
    }


def reference_audit(content):
    if not (decoded := plain.read_sheet_grid(content)):
        return "unreadable", None, None, None, None
    sheet_count, rows = decoded
    labels = {
        row_idx: [cell.strip() for cell in cells.values()]
        for row_idx, cells in rows.items()
    }
    header_row = min(
        (row_idx for row_idx in rows if set(ID_HEADERS) <= set(labels[row_idx])),
        default=None,
    )
    if header_row is None:
        return "no_header", sheet_count, None, None, None
    period_count = sum(
        plain.parse_period(label) is not None for label in labels[header_row]
    )
    data_row_count = sum(
        row_idx > header_row and not set(cells.values()) <= plain.NULL_MARKERS
        for row_idx, cells in rows.items()
    )
    return (
        "ok" if header_row == 8 else "moved",
        sheet_count,
        header_row,
        period_count,
        data_row_count,
    )


@parametrize_query(sheets.sheet_scan)
def test_sheet_scan(result, data_dir):
    expected = [
        (name, *cell)
        for name, content in read_workbooks(data_dir).items()
        for cell in plain.scan_cells(content)
    ]
    assert_same_rows(collect_tuples(result), expected)


@parametrize_query(sheets.wide_to_long)
def test_wide_to_long(result, data_dir):
    files = read_workbooks(data_dir).items()
    expected = [
        (name.removesuffix(".ods"), *row)
        for name, content in files
        for row in plain.long_rows(content) or []
    ]
    assert_same_rows(collect_tuples(result), expected)


@parametrize_query(sheets.workbook_layout_audit, "larger", "odd", "empty")
def test_layout_audit(result, data_dir):
    assert_same_rows(
        collect_tuples(result),
        [
            (name, *reference_audit(content))
            for name, content in read_workbooks(data_dir).items()
        ],
    )


@parametrize_query(sheets.republished_file_diff)
def test_republished_file_diff(result, data_dir):
    content_by_url = {
        url: body
        for url, status_code, body in read_table_rows(data_dir, "portal_files")
        if status_code and status_code < 400
    }
    expected = []
    for name, content in read_workbooks(data_dir).items():
        if plain.BASE_URL + name in content_by_url:
            old_counts, new_counts = Counter(plain.long_rows(content)), Counter(
                plain.long_rows(content_by_url[plain.BASE_URL + name])
            )
            expected += [
                (name, *row, old_counts[row], new_counts[row])
                for row in old_counts | new_counts
                if old_counts[row] != new_counts[row]
            ]
    assert_same_rows(collect_tuples(result), expected)


@parametrize_query(runs.run_status_report, "given", "odd")
def test_run_status_report(result, data_dir):
    assert_same_rows(collect_tuples(result), plain.run_reference_pipeline(data_dir)[0])


@parametrize_query(runs.portal_to_report)
def test_portal_to_report(result, data_dir):
    assert collect_tuples(result) == plain.compute_variation_report(
        plain.run_reference_pipeline(data_dir)[1], NATIONAL_GROUP_NAMES
    )


@parametrize_query(streams.stream_workbook_load)
def test_stream_workbook_load(result, data_dir):
    expected = []
    for name, content in read_workbooks(data_dir).items():
        if name_match := re.fullmatch(r"(.+)([0-9]{4})\.ods", name):
            expected += plain.load(name_match[1], int(name_match[2]), content)[2]
    assert_same_rows(collect_tuples(result.drop_columns("fact_id")), expected)
    assert len(set(result["fact_id"].drop_null().to_pylist())) == len(expected)
