"""Tests for unpivoting wide sheets to long format."""

from datetime import date

from indicator_mart.model import SheetLayout
from indicator_mart.operators.prepare import find_month_label_repairs
from indicator_mart.operators.reshape import LONG_ROW_COLUMNS, as_sheet_rows, unpivot
from indicator_mart.sources.raw_files import read_workbook_files
from indicator_mart.sources.workbooks import (
    extract_data_rows,
    decode_workbooks,
    find_file_problems,
)
from tests.support.compare import make_dataframe, collect_tuples
from tests.support.workbooks import SMALL_SHEET, build_workbook


def test_unpivots_wide_dataframe_with_mixed_column_types(spark):
    wide_df = make_dataframe(
        spark,
        "a string, b string, c string, d double, e string, f int",
        [("S", "G", "I", 1.5, "NA", 0)],
    )
    renamed_df = wide_df.toDF(
        "service", " GRUPO ECONÔMICO", "VARIÁVEL", "2015-01", "2015-02", "2015-01"
    )
    long_rows = collect_tuples(
        unpivot(as_sheet_rows(renamed_df, ["service"])), "service", *LONG_ROW_COLUMNS
    )
    assert long_rows == [
        ("S", "G", "I", "2015-01", "1.5"),
        ("S", "G", "I", "2015-01.1", "0"),
    ]


def test_reads_custom_sheet_layout(spark):
    layout = SheetLayout(
        header_row=0,
        group_header="Firm",
        indicator_header="Measure",
        missing_markers=("-",),
    )
    content = build_workbook(
        [["Measure", "Firm", "Jan", "Feb"], ["Calls", "NA", "-", 4]]
    )
    decoded_df = decode_workbooks(
        make_dataframe(spark, "file_name string, content binary", [("a.ods", content)]),
        layout,
    )
    assert collect_tuples(
        unpivot(extract_data_rows(decoded_df, layout), layout), *LONG_ROW_COLUMNS
    ) == [("NA", "Calls", "Feb", "4")]


def test_reports_every_invalid_workbook_in_directory(spark, tmp_path):
    files = {
        "_good.ods": SMALL_SHEET,
        "zero.ods": b"",
        "bare.ods": build_workbook([["x"]]),
        "zero.ods.tmp": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    problems = dict(
        collect_tuples(
            find_file_problems(
                decode_workbooks(read_workbook_files(spark, str(tmp_path)))
            )
        )
    )
    assert {name: problem and problem[:11] for name, problem in problems.items()} == {
        "_good.ods": None,
        "zero.ods": "not a reada",
        "bare.ods": "row 9 lacks",
    }


def test_month_label_repairs_parse_period_and_flag_existing_months(spark):
    cells = [
        ("jan/15", "1"),
        ("jan/15", "2"),
        ("jan/15", None),
        ("2015-01", None),
        ("Total", "5"),
    ]
    cells += [("Março-2015", "3"), ("2015-03-15", "4")]
    rows = [("S", 2015, *cell) for cell in cells] + [("OTHER", 2015, "2015-01", "6")]
    schema = "service string, source_year int, period_label string, raw_value string"
    repairs_df = find_month_label_repairs(make_dataframe(spark, schema, rows))
    assert sorted(row[2:] for row in collect_tuples(repairs_df)) == [
        ("Março-2015", date(2015, 3, 1), 1, True),
        ("jan/15", date(2015, 1, 1), 2, False),
    ]
