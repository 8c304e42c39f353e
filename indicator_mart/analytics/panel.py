"""Build the monthly panel used by the analyses: one value per series and calendar month.

Repeated loads are deduplicated before the shuffle. Each series then has at most one row per
month, so per-series windows and arrays stay small regardless of skew in the facts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from indicator_mart.functions.periods import first_day, month_number, year_of

SERIES_KEY = ["service_id", "group_id", "indicator"]

# A reporter is a group within one service. For a given indicator, this key identifies a series.
REPORTER_KEY = ["service_id", "group_id"]


def with_month(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the ``month_number`` of each fact's period as ``month``, dropping facts with no matching period."""
    return facts.join(
        periods.select("period_id", month_number(F.col("period")).alias("month")),
        "period_id",
    )


def yearly_values(facts: DataFrame) -> DataFrame:
    """Return the twelve latest-loaded monthly ``values`` per series and calendar ``year``; missing months are null."""
    month = F.col("month")
    values = [
        F.max_by("value", F.when(month % 12 == month_index, F.col("fact_id")))
        for month_index in range(12)
    ]
    return facts.groupBy(*SERIES_KEY, year_of(month).alias("year")).agg(
        F.array(*values).alias("values")
    )


def monthly_values(facts: DataFrame) -> DataFrame:
    """Build the panel: the latest-loaded ``value`` per series and ``month``, partitioned by series.

    Each year of a series is loaded together, so it goes through both shuffles as one row instead of twelve.
    Downstream per-series windows and aggregations need no further shuffle.
    """
    return (
        yearly_values(facts)
        .repartition(*SERIES_KEY)
        .select(*SERIES_KEY, "year", F.posexplode("values").alias("slot", "value"))
        .filter(F.col("value").isNotNull())
        .select(
            *SERIES_KEY, (F.col("year") * 12 + F.col("slot")).alias("month"), "value"
        )
    )


def pivot_indicators(facts: DataFrame, indicators: Mapping[str, str]) -> DataFrame:
    """Pivot facts to one row per reporter and month. ``indicators`` maps output column names to indicators."""
    filtered_facts = facts.filter(F.col("indicator").isin(*indicators.values()))
    return filtered_facts.groupBy(*REPORTER_KEY, "month").agg(
        *latest_value_aggs(indicators)
    )


def latest_value_aggs(indicators: Mapping[str, str]) -> list[Column]:
    """Return an aggregate for each indicator's latest-loaded value, aliased to its column name."""
    return [
        F.max_by(
            "value", F.when(F.col("indicator") == indicator, F.col("fact_id"))
        ).alias(column)
        for column, indicator in indicators.items()
    ]


def is_plausible_rate(rate: Column) -> Column:
    """Check that a percentage is in (0, 100], to exclude spurious zeros and decimal point errors."""
    return (rate > 0) & (rate <= 100)


def month_window(keys: list[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month")


def streak_aggs() -> list[Column]:
    """Return aggregates for a streak's ``first_month``, ``last_month`` and length in ``months``."""
    return [
        first_day(F.min("month")).alias("first_month"),
        first_day(F.max("month")).alias("last_month"),
        F.count("*").cast("int").alias("months"),
    ]
