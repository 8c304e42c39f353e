"""Queries that fit a model of the resolution rate."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.analytics import models
from indicator_mart.plans.common import read_monthly_facts, read_monthly_rates


def rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the rate on complaint volume and the share of reopened cases for each year."""
    return models.rate_regressions(read_monthly_facts(spark, data_dir))


def forecast_rates(
    spark: SparkSession, data_dir: str, test_year: int = 2019
) -> DataFrame:
    """Train on the years before ``test_year``, then forecast each later rate one month ahead."""
    return models.forecasts(read_monthly_rates(spark, data_dir), test_year)


def predict_rate_drop(
    spark: SparkSession, data_dir: str, test_year: int = 2019
) -> DataFrame:
    """Train on the years before ``test_year``, then predict each later rate's probability of dropping over two points."""
    return models.drop_chances(read_monthly_rates(spark, data_dir), test_year)
