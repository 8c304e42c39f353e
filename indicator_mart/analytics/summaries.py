"""Exact and approximate summary statistics for large tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.analytics.panel import month_window
from indicator_mart.functions.numbers import change_or_zero, ratio
from indicator_mart.functions.periods import first_day, year_of
from indicator_mart.model import VALUE_TYPE
from indicator_mart.operators.ordering import with_rank
from indicator_mart.workspace import materialize

# Below this magnitude, a value with three decimal places round-trips through a double without precision loss.
_EXACT_IN_DOUBLE = 10**12


def rollup_indicators(facts_df: DataFrame) -> DataFrame:
    """Compute each indicator's counts, min, max, sum and mean by month, quarter, year and overall.

    A group is counted only in the first month it appears in each span. This makes the distinct counts
    additive too, so all four levels can be rolled up from one row per indicator and month.
    """
    month = F.col("month")
    previous_month = F.col("earlier")
    month_start = first_day(F.col("month"))
    levels = {
        "month": (F.date_format(month_start, "yyyy-MM"), F.lit(True)),
        "quarter": (
            F.date_format(month_start, "yyyy-'Q'Q"),
            previous_month.isNull() | (previous_month < month - month % 3),
        ),
        "year": (
            F.date_format(month_start, "yyyy"),
            previous_month.isNull() | (previous_month < month - month % 12),
        ),
        "all": (F.lit("all"), previous_month.isNull()),
    }
    agg_funcs = {
        "fact_count": F.sum,
        "min_value": F.min,
        "max_value": F.max,
        "sum_value": F.sum,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    monthly_df = (
        facts_df.withColumns(
            dict.fromkeys(agg_funcs, F.col("value")) | {"fact_count": F.lit(1)}
        )
        .groupBy("indicator", "group_id", "month")
        .agg(*agg_exprs)
        .withColumn(
            "earlier", F.lag(month).over(month_window(["indicator", "group_id"]))
        )
        .groupBy("indicator", "month")
        .agg(
            *agg_exprs,
            *[
                F.count_if(is_first).alias(f"new_in_{level}")
                for level, (_, is_first) in levels.items()
            ],
        )
    )
    stack_args = [
        arg
        for level, (span, _) in levels.items()
        for arg in (span, F.lit(level), f"new_in_{level}")
    ]
    mean = ratio(F.col("sum_value"), F.col("fact_count")).alias("mean_value")
    return (
        monthly_df.select(
            "*",
            F.stack(F.lit(len(levels)), *stack_args).alias(
                "span", "level", "new_groups"
            ),
        )
        .groupBy("indicator", "span", "level")
        .agg(*agg_exprs, F.sum("new_groups").alias("group_count"))
        .select(
            "indicator",
            "span",
            "level",
            "fact_count",
            "group_count",
            "min_value",
            "max_value",
            "sum_value",
            mean,
        )
    )


def change_of_mean(facts_df: DataFrame) -> DataFrame:
    """Compute each month's mean value and its percent change from the previous month with data."""
    monthly_df = facts_df.groupBy(first_day(F.col("month")).alias("month_start")).agg(
        F.count("*").alias("fact_count"),
        ratio(F.sum("value"), F.count("*")).alias("mean_value"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    lagged_df = monthly_df.withColumn(
        "previous_mean", F.lag("mean_value").over(Window.orderBy("month_start"))
    )
    return lagged_df.withColumn(
        "change", change_or_zero(F.col("mean_value"), F.col("previous_mean"))
    )


def clipped_means(changes_df: DataFrame, num_stddevs: float = 3.5) -> DataFrame:
    """Compute each period's mean ``change`` after iterative sigma clipping at ``num_stddevs`` standard deviations.

    The retained values of a period always form an interval, so the input is materialized once, each
    iteration is a single aggregation over the unconverged periods, and the state is one row per period.
    """
    spark = changes_df.sparkSession
    change = F.col("change")
    changes_df = materialize(changes_df.select("period", "change"))
    # Small tolerances keep rounding error from dropping a value that is on the bound or equal to all others.
    max_deviation = (
        F.stddev_pop(change) * (num_stddevs * (1 + 1e-12))
        + F.abs(F.avg(change)) * 1e-14
    )
    low = F.greatest(F.min(change), F.avg(change) - max_deviation)
    high = F.least(F.max(change), F.avg(change) + max_deviation)
    agg_exprs = [
        F.count("*").alias("kept_count"),
        F.avg(change).alias("clipped_mean"),
        low.alias("low"),
        high.alias("high"),
        ((low > F.min(change)) | (high < F.max(change))).alias("drops"),
    ]
    initial_df = changes_df.groupBy("period").agg(
        F.count("*").alias("fact_count"), F.lit(0).alias("rounds"), *agg_exprs
    )
    iterations = [initial_df.toArrow()]
    while (unconverged := iterations[-1].filter(iterations[-1]["drops"])).num_rows:
        bounds_df = F.broadcast(spark.createDataFrame(unconverged))
        inliers_df = changes_df.join(bounds_df, "period").filter(
            "change BETWEEN low AND high"
        )
        iterations.append(
            inliers_df.groupBy("period", "fact_count", F.expr("rounds + 1 AS rounds"))
            .agg(*agg_exprs)
            .toArrow()
        )
    converged_df = spark.createDataFrame(
        pa.concat_tables(iterations, promote_options="default")
    ).filter(~F.col("drops"))
    return converged_df.select(
        "period", "fact_count", "kept_count", "rounds", "clipped_mean"
    )


def yearly_quantiles(
    facts_df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate quantiles per indicator and year as observed values, with a rank error of at most about 0.1%."""
    keys = ["indicator", "year"]
    values_df = facts_df.select(
        "indicator", year_of(F.col("month")).alias("year"), "value"
    )
    quantiles = {f"p{percentile:02}": percentile / 100 for percentile in percentiles}
    sketch = F.percentile_approx(
        F.col("value").cast("double"), list(quantiles.values()), 1000
    )
    yearly_df = materialize(
        values_df.groupBy(*keys).agg(
            F.count("*").alias("fact_count"), sketch.alias("estimates")
        )
    )
    may_lose_precision = F.exists(
        "estimates", lambda estimate: F.abs(estimate) >= _EXACT_IN_DOUBLE
    )
    estimates = [
        F.col("estimates")[index].cast(VALUE_TYPE).alias(name)
        for index, name in enumerate(quantiles)
    ]
    approx_df = yearly_df.filter(~may_lose_precision).select(
        *keys, "fact_count", *estimates
    )
    if yearly_df.filter(may_lose_precision).isEmpty():
        return approx_df

    # The sketch uses doubles. Fall back to exact ranking where they are too imprecise to distinguish values.
    ranked_df = with_rank(
        materialize(
            values_df.join(yearly_df.filter(may_lose_precision), keys, "left_semi")
        ),
        keys,
        ["value"],
    )
    exact_quantiles = [
        F.max(
            F.when(
                F.col("rank") <= F.ceil(F.col("ranked_count") * quantile),
                F.col("value"),
            )
        ).alias(name)
        for name, quantile in quantiles.items()
    ]
    return approx_df.union(ranked_df.groupBy(*keys).agg(F.count("*"), *exact_quantiles))


def distinct_counts(long_df: DataFrame) -> DataFrame:
    """Estimate the distinct groups, series and cells in populated rows, per source year and overall ('all').

    HyperLogLog sketches with a standard error of 0.6% are built once per year and then merged.
    """
    columns_by_metric = {
        "group_count": ["group_name"],
        "series_count": ["service", "group_name", "indicator"],
        "cell_count": ["service", "group_name", "indicator", "period_label"],
    }
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*columns), 15).alias(name)
        for name, columns in columns_by_metric.items()
    ]
    yearly_df = (
        long_df.dropna(subset=["group_name", "indicator", "raw_value"])
        .groupBy("source_year")
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    ]
    return (
        yearly_df.withColumn(
            "scope",
            F.explode(F.array(F.col("source_year").cast("string"), F.lit("all"))),
        )
        .groupBy("scope")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def heavy_hitter_groups(long_df: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the group names that account for at least ``min_percent`` percent of rows with a non-null name.

    A fixed-size sketch finds every candidate and a second pass counts only those,
    so the counts are exact and the long tail of names is never shuffled.
    """
    names_df = long_df.select("group_name").dropna()
    candidates = names_df.freqItems(["group_name"], support=min_percent / 200).first()[
        0
    ]
    name = F.col("group_name")
    counts_df = names_df.groupBy(
        F.when(name.isin(candidates), name).alias("group_name")
    ).count()
    # An unpartitioned window is safe here: there is one row per candidate and one for all other names.
    totals_df = counts_df.withColumn(
        "total_count", F.sum("count").over(Window.partitionBy())
    )
    heavy_hitters_df = totals_df.filter(
        name.isNotNull() & (F.col("count") * 100 >= F.col("total_count") * min_percent)
    )
    return heavy_hitters_df.withColumnRenamed("count", "estimated_count")
