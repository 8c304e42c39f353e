"""Queries on monthly time series, each keyed by service, group and indicator."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.analytics import series
from indicator_mart.analytics.panel import yearly_values
from indicator_mart.plans.common import (
    read_monthly_facts,
    read_monthly_panel,
    read_monthly_rates,
)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing months within each series, which the report silently skips."""
    return series.find_gaps(read_monthly_panel(spark, data_dir))


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the missing months in each series with both forward-filled and interpolated values."""
    return series.fill_gaps(read_monthly_panel(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly value with the same month of the previous year."""
    return series.year_over_year(read_monthly_panel(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 3-month and 12-month rolling means of each series."""
    return series.rolling_means(read_monthly_panel(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers relative to the series median, such as spurious zeros and misplaced decimal points."""
    return series.find_outliers(read_monthly_panel(spark, data_dir))


def frozen_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that are constant for at least three months, which suggests a stale value was carried forward."""
    return series.constant_value_streaks(read_monthly_rates(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's seasonal index by calendar month."""
    return series.seasonal_indexes(yearly_values(read_monthly_facts(spark, data_dir)))


def series_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series with at least six months of data."""
    return series.trends(read_monthly_panel(spark, data_dir))


def detect_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month of the strongest level shift in each resolution rate series."""
    return series.level_shifts(read_monthly_rates(spark, data_dir))
