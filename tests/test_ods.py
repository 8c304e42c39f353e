"""Tests for parsing a single ODS workbook. The corrupt files are synthetic."""

import io
import random
import zipfile

import pytest

from indicator_mart.sources.ods import read_workbook
from tests.support.workbooks import (
    COVERED_CELL,
    SMALL_SHEET,
    RawXml,
    build_archive,
    blank_cells,
    merged_cell,
    row,
    text_cell,
    typed_cell,
    build_workbook,
)

CORRUPT_FILES = {
    "nothing": None,
    "zero bytes": b"",
    "error page": b"<html>busy</html>",
    "cut off": SMALL_SHEET[:-40],
    "garbled": SMALL_SHEET[:100] + bytes(50) + SMALL_SHEET[150:],
    "another archive": build_archive("<a/>", "other.xml"),
    "broken markup": build_archive("<a><b></a>"),
    "no sheet": build_workbook(),
    "text document": build_workbook([["a table"]], body="text"),
    "endless rows": build_workbook([row(["x"], 10**12)]),
    "endless cells": build_workbook([[typed_cell("float", "1", 10**12)]]),
}


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (typed_cell("float", "80.50"), "80.50"),
        (typed_cell("percentage", "0.0416"), "0.0416"),
        (typed_cell("boolean", "true"), "true"),
        (typed_cell("date", "2015-01-01"), "2015-01-01 00:00:00"),
        (typed_cell("date", "2015-01-01T10:30:05.25"), "2015-01-01 10:30:05"),
        (
            text_cell('<text:p> a<text:s text:c="3"/>b<text:tab/><text:s/></text:p>'),
            " a   b\t ",
        ),
        (
            text_cell(
                "<text:p>a <text:span>b<text:line-break/></text:span>c</text:p><text:p>d</text:p>"
            ),
            "a b\nc\nd",
        ),
        (
            text_cell(
                "<office:annotation><text:p>note</text:p></office:annotation><text:p>a</text:p>"
            ),
            "a",
        ),
    ],
)
def test_cell_parses_to_stored_value_or_full_text(cell, expected):
    assert read_workbook(build_workbook([[cell]])).rows == [(0, 1, [expected])]


def test_preserves_blank_and_merged_cell_positions_and_trims_trailing_blanks():
    cells = [
        blank_cells(2),
        COVERED_CELL,
        typed_cell("float", "6", 2),
        blank_cells(16_000),
    ]
    sheet = [
        row([None], 3),
        row(cells, 4),
        row([blank_cells(1024)], 1_000_000),
        ["last"],
    ]
    assert read_workbook(build_workbook(sheet)).rows == [
        (3, 4, [None, None, None, "6", "6"]),
        (1_000_007, 1, ["last"]),
    ]


def test_preserves_numeric_cell_positions_among_blank_covered_and_repeated_cells():
    attributes = 'office:value-type="float" office:value="7"'
    numeric = RawXml(f"<table:table-cell {attributes}/>")
    covered = RawXml(f"<table:covered-table-cell {attributes}/>")
    cells = [
        numeric,
        numeric,
        blank_cells(2),
        numeric,
        covered,
        numeric,
        typed_cell("float", "6", 2),
        numeric,
    ]
    assert read_workbook(build_workbook([cells])).rows == [
        (0, 1, ["7", "7", None, None, "7", None, "7", "6", "6", "7"])
    ]


def test_reads_grouped_rows_and_only_counts_additional_sheets():
    grouped = RawXml(f"<table:table-header-rows>{row(['b'])}</table:table-header-rows>")
    assert read_workbook(build_workbook([["a"], grouped], [["other"]])) == (
        [(0, 1, ["a"]), (1, 1, ["b"])],
        2,
        None,
        (),
    )


@pytest.mark.parametrize("damage", CORRUPT_FILES)
def test_corrupt_file_returns_error_and_no_rows(damage):
    rows, sheet_count, error, _ = read_workbook(CORRUPT_FILES[damage])
    assert (rows, sheet_count) == ([], None)
    assert error


@pytest.mark.parametrize(
    "method",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_fuzzed_archive_returns_original_rows_or_error_without_raising(method):
    intact = build_archive(
        zipfile.ZipFile(io.BytesIO(SMALL_SHEET)).read("content.xml").decode(),
        method=method,
    )
    rng = random.Random(method)
    expected = read_workbook(SMALL_SHEET).rows
    for _ in range(2000):
        corrupted = bytearray(intact)
        for offset in rng.sample(range(len(corrupted)), rng.randint(1, 3)):
            corrupted[offset] = rng.randrange(256)
        result = read_workbook(bytes(corrupted))
        assert result.rows == ([] if result.error else expected)


def test_blank_cells_and_rows_have_no_repeat_limit():
    sheet = [
        ["first", blank_cells(10**12)],
        row([None], 2**30),
        ["far down"],
        row([blank_cells(2**40)], 10**15),
    ]
    assert read_workbook(build_workbook(sheet)).rows == [
        (0, 1, ["first"]),
        (2**30 + 1, 1, ["far down"]),
    ]


def test_reports_merged_cell_range_and_value():
    assert read_workbook(
        build_workbook([["a"], [None, merged_cell("b", 3)]])
    ).merges == (
        (1, 3, 1, 1, "b"),
    )
