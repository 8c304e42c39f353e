"""Queries for comparison and entity resolution of company groups."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.analytics import comparisons, names, peers
from indicator_mart.model import FACT_TABLE, GROUP_DIM
from indicator_mart.plans.common import (
    read_monthly_facts,
    read_monthly_panel,
    read_monthly_rates,
    read_resolution_facts,
)
from indicator_mart.sources.tables import read_table


def variation_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each group's monthly change with the mean for every indicator, using deduplicated facts."""
    return comparisons.variation_by_indicator(read_monthly_panel(spark, data_dir))


def group_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the groups by resolution rate each month, within their service and overall."""
    return comparisons.rankings(read_monthly_rates(spark, data_dir))


def lagging_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups that stay below their service's mean rate for at least three consecutive months."""
    return comparisons.below_mean_streaks(read_monthly_rates(spark, data_dir))


def weighted_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's monthly rate across all its services, weighted by complaint count."""
    return comparisons.weighted_rates(read_monthly_facts(spark, data_dir))


def group_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups that enter or leave each service from one loaded year to the next."""
    return comparisons.membership_changes(read_table(spark, data_dir, FACT_TABLE))


def group_period_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's mean rate, adjusted for the fixed effects of the months in which it reported."""
    return comparisons.adjusted_levels(read_resolution_facts(spark, data_dir))


def group_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups whose names differ only in case, whitespace or accents, and select the canonical member."""
    return names.find_name_variants(
        read_table(spark, data_dir, GROUP_DIM.table),
        read_table(spark, data_dir, FACT_TABLE),
    )


def group_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the misspellings of each group name, following fuzzy matches transitively."""
    return names.cluster_aliases(read_table(spark, data_dir, GROUP_DIM.table))


def match_renamed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each group that stops reporting to the successor that continues its series under another name."""
    return names.detect_renames(
        read_monthly_facts(spark, data_dir),
        read_table(spark, data_dir, GROUP_DIM.table),
    )


def cluster_group_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the groups to four peer clusters by the mean and standard deviation of their rate."""
    return peers.cluster_peers(
        peers.rate_profiles(read_table(spark, data_dir, FACT_TABLE))
    )
