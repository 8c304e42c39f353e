"""Group comparisons and rankings, within and across services."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.analytics.panel import (
    REPORTER_KEY,
    SERIES_KEY,
    month_window,
    streak_aggs,
    pivot_indicators,
)
from indicator_mart.functions.numbers import change_or_zero, ratio
from indicator_mart.functions.periods import first_day
from indicator_mart.model import COMPLAINTS, RESOLUTION_RATE, STORED_BATCH_KEY
from indicator_mart.operators.ordering import with_rank
from indicator_mart.workspace import materialize


def variation_by_indicator(panel: DataFrame) -> DataFrame:
    """Compare the mean change of each group's series with that of all series, per indicator and month."""
    change = change_or_zero(
        F.col("value"), F.lag("value").over(month_window(SERIES_KEY))
    )
    group_totals = materialize(
        panel.withColumn("change", change)
        .groupBy("indicator", "month", "group_id")
        .agg(F.count("*").alias("series_count"), F.sum("change").alias("change_sum"))
    )
    means = group_totals.groupBy("indicator", "month").agg(
        (F.sum("change_sum") / F.sum("series_count")).alias("mean_change")
    )
    group_change = F.col("change_sum") / F.col("series_count")
    return group_totals.join(materialize(means), ["indicator", "month"]).select(
        "indicator",
        first_day(F.col("month")).alias("month_start"),
        "group_id",
        "series_count",
        group_change.alias("group_change"),
        "mean_change",
        (group_change - F.col("mean_change")).alias("deviation"),
    )


def rankings(rates: DataFrame) -> DataFrame:
    """Rank each monthly ``value`` in descending order, within its service and across all services."""
    scored = materialize(rates.withColumn("descending", -F.col("value")))
    row_count = scored.count()
    service_ranks = with_rank(
        scored, ["service_id", "month"], ["descending"], row_count
    ).select(
        *scored.columns,
        F.col("rank").cast("int").alias("position"),
        F.col("ranked_count").cast("int").alias("group_count"),
    )
    prev_position = F.max("position").over(
        month_window(REPORTER_KEY).rangeBetween(-1, -1)
    )
    return with_rank(
        materialize(service_ranks), ["month"], ["descending"], row_count
    ).select(
        *REPORTER_KEY,
        first_day(F.col("month")).alias("month_start"),
        "value",
        "position",
        "group_count",
        F.col("rank").alias("overall_position"),
        (prev_position - F.col("position")).alias("positions_gained"),
    )


def below_mean_streaks(rates: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of consecutive months in which a group's ``value`` is below the service mean."""
    rates = materialize(rates)
    service_totals = rates.groupBy("service_id", "month").agg(
        F.sum("value").alias("total"),
        F.count("*").cast("decimal(13,0)").alias("groups"),
    )
    # Compare against the total to stay exact when the mean is a non-terminating decimal.
    scaled_shortfall = F.col("total") - F.col("value") * F.col("groups")
    return (
        rates.join(materialize(service_totals), ["service_id", "month"])
        .filter(scaled_shortfall > 0)
        .withColumn(
            "run", F.col("month") - F.row_number().over(month_window(REPORTER_KEY))
        )
        .groupBy(*REPORTER_KEY, "run")
        .agg(
            *streak_aggs(),
            F.avg(ratio(scaled_shortfall, F.col("groups"))).alias("mean_shortfall"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def weighted_rates(facts: DataFrame) -> DataFrame:
    """Average each group's monthly resolution rate across services, both unweighted and weighted by complaints."""
    rate = F.col("rate")
    weight = F.when(F.col("weight") > 0, F.col("weight"))
    return (
        pivot_indicators(facts, {"rate": RESOLUTION_RATE, "weight": COMPLAINTS})
        .filter(rate.isNotNull())
        .groupBy("group_id", first_day(F.col("month")).alias("month_start"))
        .agg(
            F.count("*").alias("service_count"),
            ratio(F.sum(rate), F.count("*")).alias("plain_rate"),
            F.coalesce(F.sum(weight), F.lit(0))
            .cast("decimal(38,3)")
            .alias("complaints"),
            ratio(F.sum(rate.cast("double") * weight), F.sum(weight)).alias(
                "weighted_rate"
            ),
        )
    )


def membership_changes(facts: DataFrame) -> DataFrame:
    """Find groups that entered or left a service between its consecutive loaded years."""
    reporter_years = materialize(
        facts.groupBy(*REPORTER_KEY).agg(F.collect_set("source_year").alias("years"))
    )
    memberships = reporter_years.withColumn("source_year", F.explode("years"))
    service_window = Window.partitionBy("service_id").orderBy("source_year")
    year = F.col("source_year")
    prev_year = F.col("year_before")
    next_year = F.col("year_after")
    adjacent_years = (
        memberships.select(*STORED_BATCH_KEY)
        .distinct()
        .withColumns(
            {
                "year_before": F.lag(year).over(service_window),
                "year_after": F.lead(year).over(service_window),
            }
        )
    )
    changes = F.stack(
        F.lit(2),
        *[year, prev_year, F.when(~F.array_contains("years", prev_year), "entered")],
        *[next_year, year, F.when(~F.array_contains("years", next_year), "left")],
    )
    return (
        memberships.join(materialize(adjacent_years), STORED_BATCH_KEY)
        .select(*REPORTER_KEY, changes.alias("later_year", "previous_year", "movement"))
        .filter(F.col("movement").isNotNull())
        .select(
            "service_id",
            F.col("later_year").alias("source_year"),
            "group_id",
            "previous_year",
            "movement",
        )
    )


def adjusted_levels(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each group's mean adjusted for month fixed effects, alternately fitting levels and effects.

    Facts are pre-aggregated once to one row per group with an array of monthly totals. Each iteration
    scans those rows without shuffling them and collects one effect per month to the driver.
    """
    monthly_totals = facts.groupBy("group_id", "month").agg(
        F.count("*").alias("count"), F.sum("value").alias("total")
    )
    group_stats = materialize(
        monthly_totals.groupBy("group_id").agg(
            F.sum("count").alias("fact_count"),
            ratio(F.sum("total"), F.sum("count")).alias("raw_mean"),
            F.collect_list(
                F.struct("month", "count", F.col("total").cast("double").alias("total"))
            ).alias("cells"),
        )
    )
    level = F.col("raw_mean")
    for _ in range(iterations - 1):
        month_effects = (
            group_stats.withColumn("level", level)
            .select("level", F.inline("cells"))
            .groupBy("month")
            .agg(
                F.sum(F.col("total") - F.col("count") * F.col("level")) / F.sum("count")
            )
        )
        level = _adjusted_level(dict(month_effects.collect()))
    return group_stats.select(
        "group_id", "fact_count", "raw_mean", level.alias("adjusted_mean")
    )


def _adjusted_level(month_effects: dict[int, float]) -> Column:
    entries = ", ".join(
        f"{month}, {effect!r}D" for month, effect in month_effects.items()
    )
    effect_map = F.expr(f"map({entries})").cast("map<int,double>")
    total_effect = F.aggregate(
        "cells",
        F.lit(0.0),
        lambda acc, cell: acc + cell["count"] * effect_map[cell["month"]],
    )
    return F.col("raw_mean") - total_effect / F.col("fact_count")
