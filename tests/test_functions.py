"""Tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from indicator_mart.functions import headers, numbers, periods, text
from tests.support import plain
from tests.support.compare import make_dataframe, collect_tuples

HYPOTHESIS_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, inputs, data_type="string"):
    df = make_dataframe(spark, f"given {data_type}", [(value,) for value in inputs])
    return [
        output for (output,) in collect_tuples(df.select(column_fn(F.col("given"))))
    ]


def assert_outputs(spark, column_fn, expected):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected), strict=True))
        == expected
    )


def test_parse_period_accepts_only_strict_iso_labels(spark):
    valid = {
        "2015-01": date(2015, 1, 1),
        "2015-02-01 00:00:00": date(2015, 2, 1),
        "2015-03-15": date(2015, 3, 15),
    }
    invalid = ["2015", "2015-13", "2015-02-29", "2015-01.1", "2015-1", "2015-01\n"]
    invalid += ["2015-01-01 24:00:00", "0000-01", None]
    assert_outputs(spark, periods.parse_period, valid | dict.fromkeys(invalid))


def test_custom_label_format_overrides_iso_formats(spark):
    expected = {
        "03/2015": date(2015, 3, 1),
        "2015-03": None,
        "03/2015.1": None,
        "13/2015": None,
    }
    assert_outputs(
        spark, lambda label: periods.parse_period(label, "MM/yyyy"), expected
    )


def test_month_number_increments_across_year_boundary(spark):
    def next_month_start(date_col):
        return periods.first_day(periods.month_number(date_col) + 1)

    assert evaluate(spark, next_month_start, [date(2015, 12, 15)], "date") == [
        date(2016, 1, 1)
    ]


def test_parse_value_rounds_half_away_from_zero_and_returns_null_if_invalid(spark):
    valid = {
        "1.0005": "1.001",
        "-0.0005": "-0.001",
        "1e2": "100",
        " 12.5 ": "12.5",
        "5.e1": "50",
        "5e-4": "0.001",
    }
    valid |= {
        "0e99": "0",
        "1e-99999999999": "0",
        "99999999999999999.9994": "99999999999999999.999",
    }
    invalid = [
        "-",
        "85,5",
        "Infinity",
        "NaN",
        "1f",
        "",
        "1\n",
        "1e17",
        "99999999999999999.9995",
        "1e99999999999",
        None,
    ]
    assert_outputs(
        spark,
        numbers.parse_value,
        {key: Decimal(value) for key, value in valid.items()} | dict.fromkeys(invalid),
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.from_regex(
            r" ?[-+]?[0-9]{0,19}[.,]?[0459]{0,5}(e[-+]?[0-9]{0,2})?", fullmatch=True
        ),
        min_size=30,
    )
)
def test_parse_value_matches_python_decimal(spark, raw_values):
    assert evaluate(spark, numbers.parse_value, raw_values) == [
        plain.value(value) for value in raw_values
    ]


def test_parse_comma_value(spark):
    valid = {
        "85,5": Decimal("85.5"),
        " -1.234,5675 ": Decimal("-1234.568"),
        "1234,5": Decimal("1234.5"),
    }
    assert_outputs(
        spark,
        numbers.parse_comma_value,
        valid | dict.fromkeys(["12.34,5", ",5", "5,", "1,2,3", "1" * 18 + ",0"]),
    )


def test_round_for_report_raises_on_overflow(spark):
    with pytest.raises(ArithmeticException):
        spark.range(1).select(
            numbers.round_for_report(F.lit(Decimal(10**18)))
        ).collect()


def test_contains_phrase_ignores_case_but_not_accents(spark):
    expected = {
        "Taxa de Resolvidas em 5 dias úteis": True,
        "TAXA DE RESOLVIDAS EM 5 DIAS ÚTEIS": True,
        "Total\nde Resolvidas em 5 dias úteis (abs)": True,
        "Taxa de Resolvidas em 5 dias uteis": False,
        "Taxa de Resolvidas em 5 dias u\u0301teis": False,
        "Taxa de Resolvidas em 15 dias úteis": False,
    }
    assert_outputs(
        spark,
        lambda name: text.contains_phrase(name, "Resolvidas em 5 dias úteis"),
        expected,
    )


def test_contains_phrase_matches_special_characters_literally(spark):
    assert_outputs(
        spark,
        lambda name: text.contains_phrase(name, "2% (a.b)\\E"),
        {"x 2% (A.B)\\e": True, "2% (axb)\\E": False},
    )


def test_fold_name_normalizes_only_case_accents_and_whitespace(spark):
    assert_outputs(
        spark,
        text.fold_name,
        {"\xa0Rádio \t &  Co\u0301. ": "RADIO & CO.", "📡": "📡", "": ""},
    )


def test_sql_quoting_preserves_special_characters(spark):
    literal = "it's a \\ `name` ${spark.app.name}"
    df = spark.sql(
        f"SELECT {text.quote_literal(literal)} AS {text.quote_identifier('a`b.c')}"
    )
    assert df.first().asDict() == {"a`b.c": literal}


def test_clean_headers_fills_blanks_then_suffixes_duplicates_then_trims(spark):
    raw = ["\t a\xa0", None, "m", "", "m", "m ", "m", "m ", "Unnamed: 1"]
    cleaned = [
        "a",
        "Unnamed: 1",
        "m",
        "Unnamed: 3",
        "m.1",
        "m",
        "m.2",
        "m .1",
        "Unnamed: 1.1",
    ]
    assert evaluate(spark, headers.clean_headers, [raw, []], "array<string>") == [
        cleaned,
        [],
    ]
