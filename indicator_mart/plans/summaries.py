"""Queries that compute summary statistics for the mart or the source rows."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.analytics import summaries
from indicator_mart.plans.common import read_monthly_facts, read_resolution_facts
from indicator_mart.plans.reports import percent_change
from indicator_mart.sources.tables import read_table


def indicator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each indicator by month, quarter, year and overall."""
    return summaries.rollup_indicators(read_monthly_facts(spark, data_dir))


def change_of_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percent change of the monthly mean rate, as opposed to the report's mean of percent changes."""
    return summaries.change_of_mean(read_resolution_facts(spark, data_dir))


def clipped_period_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean percent change per period, clipping outliers so they do not distort it."""
    return summaries.clipped_means(percent_change(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles of each indicator per year."""
    return summaries.yearly_quantiles(read_monthly_facts(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct groups, series and cells in the source rows, to size a load in advance."""
    return summaries.distinct_counts(read_table(spark, data_dir, "long_rows"))


def approx_heavy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: groups that account for at least 1% of the source rows."""
    return summaries.heavy_hitter_groups(read_table(spark, data_dir, "long_rows"))
