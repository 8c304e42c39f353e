"""Tests for the variation report, using inputs small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from indicator_mart.mart.catalog import REPORT_VIEW, publish_report, read_report
from indicator_mart.mart.store import Mart
from indicator_mart.operators import variation
from indicator_mart.operators.checks import validate_rows
from indicator_mart.plans import reports, reports_sql
from indicator_mart.sources.tables import read_star
from tests.support.cases import parametrize_query
from tests.support.compare import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    collect_tuples,
)
from tests.support.marts import (
    GROUP_IDS,
    SMALL_RATES,
    SMALL_REPORT,
    long_rows,
    parse_report_rows,
    make_star_schema,
)

TWO_SERVICES = [
    *[
        (1, "OLVUNA", 1, 80),
        (1, "OLVUNA", 2, 88),
        (2, "OLVUNA", 1, 40),
        (2, "OLVUNA", 2, 50),
    ],
    *[(1, "TEZUVA", 1, 50), (1, "TEZUVA", 2, 60)],
]


def collect_report(spark, rates, groups, series_keys=variation.PER_GROUP):
    return collect_tuples(
        variation.build_wide_report(
            variation.build_report_cells(make_star_schema(spark, rates), series_keys),
            groups,
        )
    )


def test_first_values_and_zero_divisors_yield_zero_change_and_missing_periods_are_skipped(
    spark,
):
    assert (
        collect_report(spark, [*SMALL_RATES, (1, "NO MEMBER", 2, 5)], list(GROUP_IDS))
        == SMALL_REPORT
    )


def test_mean_includes_groups_excluded_from_pivot(spark):
    assert collect_report(spark, SMALL_RATES, ["ALVURA", "ABSENT"]) == [
        (*row[:3], None) for row in SMALL_REPORT
    ]


def test_deviations_use_unrounded_mean_and_round_half_away_from_zero(spark):
    rates = [
        (1, "ALVURA", 1, 100),
        (1, "ALVURA", 2, "100.010"),
        (1, "BRELIXO", 1, 100),
        (1, "BRELIXO", 2, 100),
    ]
    assert collect_report(spark, rates, ["ALVURA", "BRELIXO"]) == parse_report_rows(
        "0 0 0", "0.01 0.01 -0.01"
    )


def test_mean_of_repeating_decimals_rounds_half_up_in_report_and_view(spark, tmp_path):
    february_rates = zip(GROUP_IDS, ["3.001", "3.001", "3.001", "3"], strict=True)
    rates = [
        (1, group, *cell)
        for group, value in february_rates
        for cell in [(1, 3), (2, value)]
    ]
    mart = (
        Mart(spark, str(tmp_path), "thirds")
        .create()
        .fill(make_star_schema(spark, rates))
    )
    publish_report(mart, ["TEZUVA"])
    assert (
        collect_report(spark, rates, ["TEZUVA"])
        == collect_tuples(read_report(mart))
        == parse_report_rows("0 0", "0.03 -0.03")
    )


@pytest.mark.parametrize(
    ("series", "expected"),
    [
        (
            variation.PER_GROUP,
            parse_report_rows("-16.67 -33.33 16.67", "32.27 -75.45 -12.27"),
        ),
        (
            variation.PER_GROUP_AND_SERVICE,
            parse_report_rows("0 0 0", "18.33 6.67 1.67"),
        ),
    ],
)
def test_cell_uses_change_from_last_service(spark, series, expected):
    assert collect_report(spark, TWO_SERVICES, ["OLVUNA", "TEZUVA"], series) == expected


def test_last_service_takes_precedence_over_service_with_longer_history(spark):
    rates = [(1, "OLVUNA", 1, 10), (1, "OLVUNA", 2, 20), (2, "OLVUNA", 2, 50)]
    february_row = collect_report(
        spark, rates, ["OLVUNA"], variation.PER_GROUP_AND_SERVICE
    )[1]
    assert february_row == (date(2015, 2, 1), Decimal(50), Decimal(-50))


def test_linking_preaggregated_cells_matches_full_series_period_means(spark, data_dirs):
    star = read_star(spark, data_dirs["odd"])
    linked_df = variation.link_cells(
        variation.build_report_cells(star, variation.CELL_KEYS)
    )
    assert_same_rows(
        collect_tuples(variation.compute_period_means(linked_df)),
        collect_tuples(run_sql(data_dirs["odd"], reports_sql.PERIOD_MEAN)),
    )


def test_report_column_names_are_unique_ignoring_case():
    columns = variation.report_columns(["AB", "Ab", "ab", "Period", "AB"])
    assert columns == {
        "AB": "ab",
        "Ab": "ab (2)",
        "ab": "ab (3)",
        "Period": "period (2)",
    }


def test_merged_name_variants_populate_column_when_exact_name_is_rare_or_absent(
    spark, tmp_path
):
    rates = [(1, "OLVUNA", 1, 80), (1, "ALVURA", 2, 88), (1, "ALVURA", 3, 66)]
    rates += [(1, "TEZUVA", 1, 50), (1, "TEZUVA", 2, 60)]
    groups_df = make_dataframe(
        spark,
        "group_id bigint, group_name string",
        [(2, "OLVUNA"), (4, "Olvuna"), (1, "tezúva ")],
    )
    Mart(spark, str(tmp_path)).create().fill(
        replace(make_star_schema(spark, rates), groups=groups_df)
    )
    merged_df = reports.variation_merged_groups(spark, str(tmp_path))
    assert collect_tuples(
        merged_df, "period", "mean_change", "olvuna", "tezuva"
    ) == parse_report_rows("0 0 0", "15 -5 5", "-25 0 -")


def test_as_of_report_includes_entire_cutoff_day_and_skips_only_invalid_batch(spark):
    batches_by_day = {
        1: [(1, "80")],
        2: [(2, "1"), (3, "-")],
        3: [(2, "88")],
        4: [(2, "99"), (3, "5")],
    }
    first_df, *later_dfs = (
        long_rows(spark, [("S", "G", *cell) for cell in batches_by_day[day]], day)
        for day in batches_by_day
    )
    validated_df = validate_rows(
        first_df.union(later_dfs[0]).union(later_dfs[1]).union(later_dfs[2])
    )
    cells_df = variation.build_report_cells_as_of(validated_df, date(2016, 1, 3))
    assert collect_tuples(
        variation.build_wide_report(cells_df, ["G"])
    ) == parse_report_rows("0 0", "10 0")


@parametrize_query(reports.variation_report_discovered, "larger", "odd", "empty")
def test_dynamic_pivot_maps_each_cell_to_its_group_column(result, data_dir):
    group_by_position = dict(
        collect_tuples(
            run_sql(data_dir, reports_sql.PIVOT_CATEGORIES), "position", "group_name"
        )
    )
    cells = [
        (
            period,
            group_by_position[(page - 1) * len(deviations) + col_idx],
            mean,
            deviation,
        )
        for period, page, mean, *deviations in collect_tuples(result)
        for col_idx, deviation in enumerate(deviations, 1)
        if deviation is not None
    ]
    assert_same_rows(
        cells,
        collect_tuples(
            run_sql(data_dir, reports_sql.VARIATION_CELLS).drop_columns("fact_count")
        ),
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_view_without_explicit_groups_returns_all_cells_by_group_name(
    spark, tmp_path, data, data_dir
):
    mart = (
        Mart(spark, str(tmp_path), f"discovered_{data}")
        .create()
        .fill(read_star(spark, data_dir))
    )
    publish_report(mart, ["REPLACED"])
    publish_report(mart)
    assert "deviation" in spark.catalog.getTable(mart.name(REPORT_VIEW)).description
    assert_same_rows(
        collect_tuples(read_report(mart)),
        collect_tuples(run_sql(data_dir, reports_sql.VARIATION_CELLS)),
    )
