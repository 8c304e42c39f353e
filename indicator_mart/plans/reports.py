"""Queries for the five-day resolution rate variation report, its intermediate steps and its variants."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.analytics.names import (
    remap_facts,
    find_name_variants,
    canonicalize_names,
)
from indicator_mart.mart.catalog import publish_report, read_report
from indicator_mart.mart.loads import append_staged
from indicator_mart.mart.stored_report import StoredReport
from indicator_mart.model import FACT_TABLE, GROUP_DIM, NATIONAL_GROUP_NAMES
from indicator_mart.operators import variation
from indicator_mart.plans.common import copy_mart, read_validated_rows
from indicator_mart.sources.tables import read_star, read_table
from indicator_mart.workspace import new_folder


def variation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate's mean percent change per period and each national group's deviation from it."""
    return variation.build_wide_report(
        variation.build_report_cells(read_star(spark, data_dir))
    )


def variation_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with one series per group and service, so changes are never computed across services."""
    return variation.build_wide_report(
        variation.build_report_cells(
            read_star(spark, data_dir), variation.PER_GROUP_AND_SERVICE
        )
    )


def variation_merged_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report after merging groups whose names differ only in case, whitespace or accents."""
    star = read_star(spark, data_dir)
    facts = remap_facts(star.facts, find_name_variants(star.groups, star.facts))
    groups = canonicalize_names(star.groups, NATIONAL_GROUP_NAMES)
    return variation.build_wide_report(
        variation.build_report_cells(replace(star, facts=facts, groups=groups))
    )


def variation_report_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2020, 1, 15)
) -> DataFrame:
    """Build a point-in-time report from the deliveries received by the end of ``day``."""
    return variation.build_wide_report(
        variation.build_report_cells_as_of(read_validated_rows(spark, data_dir), day)
    )


def variation_report_discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with one column per reporting group, 20 per page; see ``pivot_categories`` for group names."""
    return variation.build_paged_report(
        variation.build_report_cells(read_star(spark, data_dir))
    )


def variation_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for all groups in long format, with one row per period and group."""
    return variation.build_long_report(
        variation.build_report_cells(read_star(spark, data_dir))
    )


def indicator_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator name with its coverage counts and whether it matches the report filter."""
    return variation.indicator_coverage(read_table(spark, data_dir, FACT_TABLE))


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resolution rate fact with the previous value in its group and the percent change."""
    star = read_star(spark, data_dir)
    lagged_facts = variation.with_previous_value(
        variation.filter_facts_by_indicator(star.facts, star.periods)
    )
    return variation.compute_fact_changes(lagged_facts, star.groups)


def period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean percent change per period, with the underlying counts."""
    return variation.compute_period_means(
        variation.build_report_cells(read_star(spark, data_dir))
    )


def deviation_from_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of each fact's percent change from its period mean."""
    return variation.compute_deviations(percent_change(spark, data_dir))


def pivot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups that report the rate, with their pivot column positions."""
    facts = read_table(spark, data_dir, FACT_TABLE)
    groups = read_table(spark, data_dir, GROUP_DIM.table)
    return variation.with_column_position(
        variation.find_reporting_groups(facts, groups)
    )


def publish_view(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Publish the report view ``runs`` times, then append the staged facts and read the view."""
    mart = copy_mart(spark, data_dir, in_catalog=True)
    for _ in range(runs):
        publish_report(mart, NATIONAL_GROUP_NAMES)
    append_staged(mart, read_table(spark, data_dir, "staged_facts"))
    return read_report(mart)


def publish_all_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the view used when no groups are specified, with one row per period and group."""
    mart = copy_mart(spark, data_dir, in_catalog=True)
    publish_report(mart)
    return read_report(mart)


def refresh_stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the changes and means, append the staged facts, then refresh the report and return the diff."""
    mart = copy_mart(spark, data_dir)
    report = StoredReport(mart, new_folder(spark, "report")).store()
    append_staged(mart, read_table(spark, data_dir, "staged_facts"))
    return report.refresh()
