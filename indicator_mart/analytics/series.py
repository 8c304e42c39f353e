"""Time series analyses of the monthly panel."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.analytics.panel import (
    REPORTER_KEY,
    SERIES_KEY,
    month_window,
    streak_aggs,
)
from indicator_mart.functions.numbers import percent_change, ratio
from indicator_mart.functions.periods import first_day
from indicator_mart.functions.rows import evaluate_once


def find_gaps(panel: DataFrame) -> DataFrame:
    """Find each range of missing months between two observations, with the values before and after it."""
    month = F.col("month")
    next_month = F.col("next_month")
    return (
        _with_next(panel)
        .filter(next_month > month + 1)
        .select(
            *SERIES_KEY,
            first_day(month + 1).alias("gap_start"),
            first_day(next_month - 1).alias("gap_end"),
            (next_month - month - 1).alias("months"),
            F.col("value").alias("value_before"),
            F.col("next_value").alias("value_after"),
        )
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Return every month in each series' date range, with both forward-filled and linearly interpolated values."""
    value, step = F.col("value"), F.col("step")
    months_to_next = F.coalesce(F.col("next_month") - F.col("month"), F.lit(1))
    weighted_sum = (
        value * (months_to_next - step) + F.coalesce("next_value", value) * step
    )
    return (
        _with_next(panel)
        .withColumn("step", F.explode(F.sequence(F.lit(0), months_to_next - 1)))
        .select(
            *SERIES_KEY,
            first_day(F.col("month") + step).alias("month_start"),
            F.when(step == 0, value).alias("value"),
            value.alias("carried_value"),
            ratio(weighted_sum, months_to_next).alias("interpolated_value"),
        )
    )


def year_over_year(panel: DataFrame) -> DataFrame:
    """Compare each value with the one exactly twelve months earlier; the change is null if that is missing or zero."""
    prior_value = F.max("value").over(month_window(SERIES_KEY).rangeBetween(-12, -12))
    with_prior = panel.select(
        *SERIES_KEY, _month_start(), "value", prior_value.alias("prior_value")
    )
    return with_prior.withColumn(
        "change", percent_change(F.col("value"), F.col("prior_value"))
    )


def rolling_means(panel: DataFrame, window_sizes: Sequence[int] = (3, 12)) -> DataFrame:
    """Compute trailing means and counts over ``window_sizes`` calendar months; gaps do not extend a window."""
    windows = {
        size: month_window(SERIES_KEY).rangeBetween(1 - size, 0)
        for size in window_sizes
    }
    means = [
        ratio(F.sum("value").over(w), F.count("*").over(w)).alias(f"mean_{n}")
        for n, w in windows.items()
    ]
    counts = [
        F.count("*").over(w).cast("int").alias(f"count_{n}") for n, w in windows.items()
    ]
    return panel.select(*SERIES_KEY, _month_start(), "value", *means, *counts)


def find_outliers(
    panel: DataFrame, mad_threshold: int = 6, min_months: int = 12
) -> DataFrame:
    """Find values more than ``mad_threshold`` median absolute deviations (MAD) from their series median."""
    median, mad = F.col("median"), F.col("spread")
    deviation = F.col("value") - median
    return (
        panel.groupBy(*SERIES_KEY)
        .agg(F.collect_list(F.struct("month", "value")).alias("points"))
        .filter(F.size("points") >= min_months)
        .withColumn("values", F.sort_array("points.value"))
        .withColumn("median", evaluate_once(_median(F.col("values"))))
        .withColumn(
            "distances",
            F.sort_array(F.transform("values", lambda value: F.abs(value - median))),
        )
        .withColumn("spread", evaluate_once(_median(F.col("distances"))))
        .select(*SERIES_KEY, median, mad, F.inline("points"))
        .filter((mad > 0) & (F.abs(deviation) > mad * mad_threshold))
        .select(
            *SERIES_KEY,
            _month_start(),
            "value",
            median.cast("double").alias("median_value"),
            mad.cast("double"),
            ratio(deviation, mad).alias("score"),
        )
    )


def constant_value_streaks(rates: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of consecutive months in which a reporter's ``value`` is unchanged."""
    return (
        rates.withColumn(
            "run",
            F.col("month")
            - F.row_number().over(month_window([*REPORTER_KEY, "value"])),
        )
        .groupBy(*REPORTER_KEY, "value", "run")
        .agg(*streak_aggs())
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def seasonal_indexes(series_years: DataFrame) -> DataFrame:
    """Average the ratio of each value to its ``yearly_values`` row mean, per indicator and month.

    Only years with twelve non-negative values and a positive total are included.
    """
    total = F.col("total")
    return (
        series_years.withColumn(
            "total",
            evaluate_once(
                reduce(add, [F.col("values")[month_index] for month_index in range(12)])
            ),
        )
        .filter((F.array_min("values") >= 0) & (total > 0))
        .select("indicator", total, F.posexplode("values").alias("slot", "value"))
        .groupBy("indicator", (F.col("slot") + 1).alias("month"))
        .agg(
            F.avg(ratio(F.col("value") * 12, total)).alias("seasonal_index"),
            F.count("*").alias("series_years"),
        )
    )


def trends(panel: DataFrame, min_months: int = 6) -> DataFrame:
    """Fit a least-squares linear trend to each series against calendar months since its first observation."""
    # Subtract the first observation in decimal arithmetic so small changes in large values are not lost to rounding.
    with_baseline = panel.withColumns(
        {
            "start": F.first("month").over(month_window(SERIES_KEY)),
            "base": F.first("value").over(month_window(SERIES_KEY)),
        }
    )
    x = F.col("month") - F.col("start")
    y = (F.col("value") - F.col("base")).cast("double")
    fits = with_baseline.groupBy(*SERIES_KEY).agg(
        first_day(F.min("month")).alias("first_month"),
        F.count("*").cast("int").alias("month_count"),
        F.regr_slope(y, x).alias("slope"),
        (F.regr_intercept(y, x) + F.min("base")).alias("intercept"),
        F.when(F.min("value") < F.max("value"), F.regr_r2(y, x)).alias("r_squared"),
    )
    return fits.filter(F.col("month_count") >= min_months)


def level_shifts(
    rates: DataFrame, min_segment_size: int = 4, min_months: int = 12
) -> DataFrame:
    """Find the change point that minimizes two-segment squared error per reporter, taking the earliest on ties."""
    reporter_window = month_window(REPORTER_KEY)
    full_window = reporter_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_window = reporter_window.rowsBetween(Window.unboundedPreceding, -1)
    n = F.col("n")
    k = F.col("k")
    total = F.col("total")
    prefix_sum = F.col("head")
    candidate_splits = (
        rates.withColumn(
            "offset",
            (F.col("value") - F.first("value").over(reporter_window)).cast("double"),
        )
        .withColumns(
            {
                "n": F.count("*").over(full_window).cast("decimal(6,0)"),
                "k": F.count("*").over(history_window).cast("decimal(6,0)"),
                "total": F.sum("value").over(full_window),
                "head": F.sum("value").over(history_window),
                "variance": F.var_pop("offset").over(full_window),
            }
        )
        .filter(
            (n >= min_months)
            & (k >= min_segment_size)
            & (n - k >= min_segment_size)
            & (F.col("variance") > 0)
        )
    )

    # Splitting after k of n values reduces the squared error by contrast^2 / (k (n - k)) / n. Use decimals
    # so equally good splits tie exactly, and fall back to doubles on overflow.
    contrast = n * prefix_sum - k * total
    size_product = (k * (n - k)).cast("decimal(10,0)")
    narrowed_contrast = contrast.try_cast("decimal(13,3)")
    gain = F.coalesce(
        (narrowed_contrast * narrowed_contrast / size_product).cast("double"),
        F.pow(contrast, 2) / size_product,
    )
    rank_window = Window.partitionBy(*REPORTER_KEY).orderBy(F.desc("gain"), "month")
    return (
        candidate_splits.withColumn("gain", gain)
        .withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") == 1)
        .select(
            *REPORTER_KEY,
            first_day(F.col("month")).alias("shift_month"),
            ratio(prefix_sum, k).alias("mean_before"),
            ratio(total - prefix_sum, n - k).alias("mean_after"),
            (F.col("gain") / (n * n * F.col("variance"))).alias("explained"),
        )
    )


def _with_next(panel: DataFrame) -> DataFrame:
    return panel.withColumns(
        {
            f"next_{name}": F.lead(name).over(month_window(SERIES_KEY))
            for name in ("month", "value")
        }
    )


def _month_start() -> Column:
    return first_day(F.col("month")).alias("month_start")


def _median(sorted_values: Column) -> Column:
    """Return the exact median of a sorted array of decimals."""
    count = F.size(sorted_values)
    return (
        sorted_values[F.shiftright(count - 1, 1)]
        + sorted_values[F.shiftright(count, 1)]
    ) * F.lit(Decimal("0.5"))
