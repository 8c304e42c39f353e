"""Regression and one-month-ahead forecasting models for the resolution rate."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.analytics.panel import (
    REPORTER_KEY,
    is_plausible_rate,
    month_window,
    pivot_indicators,
)
from indicator_mart.functions.numbers import ratio
from indicator_mart.functions.periods import first_day, year_of
from indicator_mart.model import (
    ACTIVE_LINES,
    COMPLAINTS,
    REOPENED_SHARE,
    RESOLUTION_RATE,
)
from indicator_mart.workspace import materialize

# Years with fewer samples are excluded from ``rate_regressions``.
MIN_SAMPLES = 30
# Approximate regularization strength in pseudo-samples, so shrinkage decreases as the training set grows.
_PRIOR_SAMPLES = 10


def rate_regressions(facts: DataFrame) -> DataFrame:
    """Fit a per-year OLS regression of the rate on complaints per thousand lines and the reopened share.

    The normal equations need only means and covariances, so one aggregation fits all years.
    Coefficients are null when the two features are constant or collinear.
    """
    indicators = {
        "rate": RESOLUTION_RATE,
        "complaints": COMPLAINTS,
        "lines": ACTIVE_LINES,
        "reopened": REOPENED_SHARE,
    }
    samples = (
        pivot_indicators(facts, indicators)
        .dropna()
        .filter((F.col("lines") > 0) & is_plausible_rate(F.col("rate")))
        .select(
            year_of(F.col("month")).alias("year"),
            ratio(F.col("complaints") * 1000, F.col("lines")).alias("a"),
            F.col("reopened").cast("double").alias("b"),
            F.col("rate").cast("double").alias("y"),
        )
    )
    covariance_pairs = ("aa", "ab", "bb", "ay", "by", "yy")
    yearly_stats = samples.groupBy("year").agg(
        F.count("*").alias("case_count"),
        *[F.avg(name).alias(name) for name in "aby"],
        *[F.covar_pop(*pair).alias(pair) for pair in covariance_pairs],
    )
    aa, ab, bb, ay, by, yy = map(F.col, covariance_pairs)
    determinant = aa * bb - ab * ab
    safe_determinant = F.when(determinant > aa * bb * 1e-12, determinant)
    load_coef = (ay * bb - by * ab) / safe_determinant
    reopened_coef = (by * aa - ay * ab) / safe_determinant
    return yearly_stats.filter(F.col("case_count") >= MIN_SAMPLES).select(
        "year",
        "case_count",
        (F.col("y") - load_coef * F.col("a") - reopened_coef * F.col("b")).alias(
            "intercept"
        ),
        load_coef.alias("load_effect"),
        reopened_coef.alias("reopened_effect"),
        F.sqrt(F.abs(yy - load_coef * ay - reopened_coef * by)).alias("rmse"),
    )


def forecasts(rates: DataFrame, test_year: int) -> DataFrame:
    """Forecast ``value`` one month ahead from ``test_year`` onward, training on earlier years."""
    samples = _build_forecast_samples(rates, test_year)
    return _test_rows(samples, F.col("value").alias("actual_value"), F.col("forecast"))


def drop_chances(rates: DataFrame, test_year: int, points: int = 2) -> DataFrame:
    """Predict the probability that the value drops by more than ``points`` in each month from ``test_year`` onward.

    Fits a logistic regression on the excess of the previous value over the forecast. If the training years
    do not contain both classes, falls back to adding that feature to their smoothed log-odds.
    """
    dropped = F.col("value") < F.col("previous_value") - points
    samples = _build_forecast_samples(rates, test_year)
    train_df = samples.filter(~F.col("is_test"))
    train_count, drop_count = train_df.agg(F.count("*"), F.count_if(dropped)).first()
    # asinh is nearly linear for typical differences and dampens outliers from spurious zeros or decimal point errors.
    excess = F.asinh((F.col("previous_value") - F.col("forecast")) / points)
    if drop_count in (0, train_count):
        log_odds = excess + math.log((drop_count + 1) / (train_count - drop_count + 1))
    else:
        log_odds = _fit_score_expression(
            LogisticRegression(regParam=_PRIOR_SAMPLES / 4 / train_count, maxIter=25),
            train_df,
            [excess],
            dropped,
        )
    return _test_rows(
        samples,
        dropped.alias("dropped"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )


def _build_forecast_samples(rates: DataFrame, test_year: int) -> DataFrame:
    """Return rows that have a previous-month value, each with a ``forecast`` based only on earlier months.

    The baseline is the last plausible value. A linear model adds seasonality and mean reversion towards
    the series' trailing 3-month, trailing 12-month and expanding means. If the training years have no
    variance in the change from baseline, no model is fitted and the forecast is the baseline.
    """
    reporter_window = month_window(REPORTER_KEY)
    value = F.col("value")
    month = F.col("month")
    history_window = reporter_window.rangeBetween(Window.unboundedPreceding, -1)
    windows = {
        "quarter": reporter_window.rangeBetween(-3, -1),
        "year": reporter_window.rangeBetween(-12, -1),
        "past": history_window,
    }
    plausible_value = F.when(is_plausible_rate(value), value.cast("double"))
    derived_columns = {
        "previous_value": F.when(
            F.lag(month).over(reporter_window) == month - 1,
            F.lag(value).over(reporter_window),
        ),
        "anchor": F.coalesce(
            F.last(plausible_value, ignorenulls=True).over(history_window),
            F.lag(value).over(reporter_window),
        ),
        "is_test": year_of(month) >= test_year,
        **{
            f"{name}_mean": F.avg(plausible_value).over(window)
            for name, window in windows.items()
        },
    }
    samples = materialize(
        rates.withColumns(derived_columns).filter(F.col("previous_value").isNotNull())
    )

    baseline = F.col("anchor")
    angle = month % 12 * (math.pi / 6)
    features = [
        *[F.coalesce(F.col(f"{name}_mean") - baseline, F.lit(0.0)) for name in windows],
        F.sin(angle),
        F.cos(angle),
    ]
    train_df = samples.filter(~F.col("is_test") & is_plausible_rate(value))
    train_count, variance = train_df.agg(
        F.count("*"), F.var_pop(value - baseline)
    ).first()
    if not variance:
        return samples.withColumn("forecast", baseline)
    # Spark divides the ridge penalty by the label's standard deviation.
    ridge = LinearRegression(
        solver="normal", regParam=_PRIOR_SAMPLES * math.sqrt(variance) / train_count
    )
    predicted_delta = _fit_score_expression(ridge, train_df, features, value - baseline)
    return samples.withColumn("forecast", baseline + predicted_delta)


def _fit_score_expression(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit a linear model and return its score as a column expression, so inference needs no model object."""
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    model = estimator.fit(
        train_df.select(feature_vector, label.cast("double").alias("label"))
    )
    # Round off floating-point noise from summation order so that reruns are deterministic.
    weights = model.coefficients.toArray().round(6).tolist()
    terms = [
        feature * weight for feature, weight in zip(features, weights, strict=True)
    ]
    return sum(terms, F.lit(round(model.intercept, 6)))


def _test_rows(samples: DataFrame, *output_columns: Column) -> DataFrame:
    month_start = first_day(F.col("month")).alias("month_start")
    return samples.filter("is_test").select(
        *REPORTER_KEY, month_start, "previous_value", *output_columns
    )
