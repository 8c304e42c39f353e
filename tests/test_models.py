"""Tests for fitted models against reference solutions and on holdout months."""

import random
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest

from indicator_mart.analytics.models import drop_chances, forecasts
from indicator_mart.analytics.peers import cluster_peers
from indicator_mart.model import (
    ACTIVE_LINES,
    COMPLAINTS,
    REOPENED_SHARE,
    RESOLUTION_RATE,
)
from indicator_mart.plans import groups, models
from indicator_mart.plans.common_sql import PANEL
from tests.support.cases import parametrize_query
from tests.support.compare import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    collect_tuples,
)

CASE_COLUMNS = ("service_id", "group_id", "month_start", "previous_value")
TEST_CASES_SQL = f"""
WITH {PANEL}
SELECT service_id, group_id, month_start, lag(value) OVER series AS previous_value, value AS actual_value,
    value < previous_value - 2 AS dropped,
    previous_value - avg(value) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS plain_score
FROM rates WINDOW series AS (PARTITION BY service_id, group_id ORDER BY month_start)
QUALIFY year(month_start) >= 2019 AND lag(month_start) OVER series = month_start - INTERVAL 1 MONTH"""
RATES_SCHEMA = "service_id bigint, group_id bigint, month int, value decimal(20,3)"
PROFILES_SCHEMA = "group_id bigint, mean_rate double, sd_rate double"


def area_under_curve(table, score_column):
    dropped = table["dropped"].to_numpy()
    ranks = pd.Series(table[score_column].to_numpy()).rank().to_numpy()
    num_drops = dropped.sum()
    return (ranks[dropped].sum() - num_drops * (num_drops + 1) / 2) / (
        num_drops * (len(dropped) - num_drops)
    )


def standardize_features(table):
    points = np.array(collect_tuples(table, "mean_rate", "sd_rate"))
    return (points - points.mean(axis=0)) / points.std(axis=0)


def compute_inertia(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def fit_kmeans_labels(points, centroids):
    for _ in range(15):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


@parametrize_query(models.rate_drivers)
def test_yearly_regression_matches_least_squares(result, data_dir):
    indicators = ", ".join(
        f"'{name}'"
        for name in (RESOLUTION_RATE, COMPLAINTS, ACTIVE_LINES, REOPENED_SHARE)
    )
    pivoted = run_sql(
        data_dir,
        f"WITH {PANEL} PIVOT panel ON indicator IN ({indicators}) USING max(value::DOUBLE)",
    )
    samples = [
        (month_start.year, rate, 1, 1000 * complaints / lines, reopened)
        for _, _, month_start, rate, complaints, lines, reopened in collect_tuples(
            pivoted.drop_null()
        )
        if lines > 0 and 0 < rate <= 100
    ]
    expected = []
    for year in {sample[0] for sample in samples}:
        matrix = np.array([sample[1:] for sample in samples if sample[0] == year])
        coefficients, rss, rank, _ = np.linalg.lstsq(matrix[:, 1:], matrix[:, 0])
        fit = (
            [*coefficients, (rss[0] / len(matrix)) ** 0.5] if rank == 3 else [None] * 4
        )
        expected += [(year, len(matrix), *fit)] if len(matrix) >= 30 else []
    assert_same_rows(collect_tuples(result), expected)


@parametrize_query(models.forecast_rates, "larger", "odd", "empty")
def test_every_holdout_month_has_finite_forecast(result, data_dir):
    columns = (*CASE_COLUMNS, "actual_value")
    assert_same_rows(
        collect_tuples(result, *columns),
        collect_tuples(run_sql(data_dir, TEST_CASES_SQL), *columns),
    )
    assert np.isfinite(result["forecast"].to_numpy()).all()


@parametrize_query(models.forecast_rates, "larger")
def test_forecast_beats_naive_baseline_on_holdout(result):
    previous, actual, forecast = np.array(
        collect_tuples(result, "previous_value", "actual_value", "forecast"), float
    ).T
    assert np.abs(forecast - actual).mean() < 0.9 * np.abs(previous - actual).mean()


@parametrize_query(models.predict_rate_drop, "larger", "odd", "empty")
def test_every_holdout_month_has_valid_probability(result, data_dir):
    assert_same_rows(
        collect_tuples(result, *CASE_COLUMNS, "dropped"),
        collect_tuples(run_sql(data_dir, TEST_CASES_SQL), *CASE_COLUMNS, "dropped"),
    )
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


@parametrize_query(models.predict_rate_drop, "larger")
def test_drop_probabilities_beat_baseline_auc_on_holdout(result, data_dir):
    assert area_under_curve(result, "probability") > area_under_curve(
        run_sql(data_dir, TEST_CASES_SQL), "plain_score"
    )
    assert result["probability"].to_numpy().mean() == pytest.approx(
        result["dropped"].to_numpy().mean(), abs=0.05
    )


@pytest.mark.parametrize(
    ("model", "output"), [(forecasts, "forecast"), (drop_chances, "probability")]
)
def test_current_and_future_values_do_not_leak_into_predictions(spark, model, output):
    rng = random.Random(7)
    cutoff_month = 2019 * 12 + 2
    rates = [
        (1, g, m, Decimal(rng.randint(60, 90)))
        for g in range(12)
        for m in range(2017 * 12, 2019 * 12 + 6)
    ]
    perturbed_rates = [
        (*key, month, value - 30 * (month >= cutoff_month))
        for *key, month, value in rates
    ]
    before, after = (
        collect_tuples(
            model(make_dataframe(spark, RATES_SCHEMA, rows), 2019).where(
                "month_start <= '2019-03-01'"
            ),
            *CASE_COLUMNS,
            output,
        )
        for rows in (rates, perturbed_rates)
    )
    assert len(before) == 36
    assert sorted(before) == sorted(after)


@pytest.mark.parametrize(
    ("model", "output"), [(forecasts, "forecast"), (drop_chances, "probability")]
)
def test_predictions_are_consistent_for_29_and_31_training_samples(
    spark, model, output
):
    def fit_predict(num_samples):
        months = range(2019 * 12 - num_samples - 1, 2019 * 12 + 2)
        rates_df = make_dataframe(
            spark,
            RATES_SCHEMA,
            [(1, 1, month, Decimal(70 + 10 * (month % 2))) for month in months],
        )
        return [
            prediction
            for _, prediction in sorted(
                collect_tuples(model(rates_df, 2019), "month_start", output)
            )
        ]

    assert fit_predict(29) == pytest.approx(fit_predict(31), rel=0.01, abs=0.02)
    assert fit_predict(29) == pytest.approx(
        [70, 80] if model is forecasts else [1, 0], rel=0.02, abs=0.2
    )


def test_forecast_falls_back_to_last_plausible_value_without_training_data(spark):
    rates_df = make_dataframe(
        spark,
        RATES_SCHEMA,
        [
            (1, 1, 2019 * 12 + n, Decimal(value))
            for n, value in enumerate([80, 0, 810, 82])
        ],
    )
    assert_same_rows(
        collect_tuples(forecasts(rates_df, 2019), "month_start", "forecast"),
        [(date(2019, month, 1), 80.0) for month in (2, 3, 4)],
    )


@parametrize_query(groups.cluster_group_profiles, "odd")
def test_clustering_minimizes_inertia_on_small_input(result):
    points = standardize_features(result)
    min_inertia = min(
        compute_inertia(points, np.array((0, *labels)))
        for labels in product(range(4), repeat=len(points) - 1)
    )
    assert compute_inertia(points, result["cluster"].to_numpy()) == pytest.approx(
        min_inertia
    )


@parametrize_query(groups.cluster_group_profiles, "larger")
def test_cluster_ids_are_ordered_by_mean_rate(result):
    means = sorted(
        collect_tuples(
            result.group_by("cluster").aggregate([("mean_rate", "mean")]),
            "mean_rate_mean",
            "cluster",
        )
    )
    assert [cluster for _, cluster in means] == [1, 2, 3, 4]


def test_clustering_inertia_is_near_best_kmeans_restart_on_large_input(spark):
    rng = np.random.default_rng(2)
    profiles = np.concatenate(
        [rng.normal((75, 4), (8, 1), (900, 2)), rng.normal((20, 30), 1, (6, 2))]
    )
    clustered = cluster_peers(
        make_dataframe(
            spark, PROFILES_SCHEMA, [(n, *point) for n, point in enumerate(profiles)]
        )
    ).toArrow()
    points = standardize_features(clustered)
    initial_centroids = [
        np.concatenate([rng.choice(points, 3, replace=False), points[-1:]])
        for _ in range(30)
    ]
    min_inertia = min(
        compute_inertia(points, fit_kmeans_labels(points, centroids))
        for centroids in initial_centroids
    )
    assert (
        compute_inertia(points, clustered["cluster"].to_numpy()) <= 1.05 * min_inertia
    )


def test_distinct_profiles_get_separate_clusters_when_fewer_than_k(spark):
    profiles_df = make_dataframe(
        spark,
        PROFILES_SCHEMA,
        [(1, 80.0, 2.0), (2, 80.0, 2.0), (3, 60.0, 2.0), (4, 80.001, 2.0)],
    )
    assert sorted(
        collect_tuples(cluster_peers(profiles_df), "group_id", "cluster")
    ) == [(1, 2), (2, 2), (3, 1), (4, 3)]
