"""Tests for analytics with no SQL equivalent, checked against brute-force results or error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from statistics import mean, pvariance

import pytest

from indicator_mart.analytics.names import cluster_aliases, detect_renames
from indicator_mart.analytics.series import constant_value_streaks
from indicator_mart.analytics.summaries import clipped_means
from indicator_mart.model import ACTIVE_LINES, COMPLAINTS, RESOLUTION_RATE
from indicator_mart.operators.components import lowest_connected
from indicator_mart.plans import groups, reports_sql, summaries
from tests.support.cases import parametrize_query
from tests.support.compare import (
    assert_same_rows,
    make_dataframe,
    run_sql,
    read_table_rows,
    collect_tuples,
)
from tests.support.plain import fold


def group_by_key(rows):
    by_key = defaultdict(list)
    for *key, value in rows:
        by_key[tuple(key)].append(value)
    return by_key


def sigma_clip(changes):
    remaining, passes = [Fraction(change) for change in changes], 0
    while True:
        current_mean, squared_threshold = (
            mean(remaining),
            pvariance(remaining) * Fraction(7, 2) ** 2,
        )
        inliers = [
            change
            for change in remaining
            if (change - current_mean) ** 2 <= squared_threshold
        ]
        if len(inliers) == len(remaining):
            return len(changes), len(remaining), passes, float(current_mean)
        remaining, passes = inliers, passes + 1


def is_fuzzy_match(left, right):
    shorter, longer = sorted((fold(left), fold(right)), key=len)
    deletions = [
        (longer[:i] + longer[i + 1 :], shorter[:i] + shorter[i + 1 :])
        for i in range(len(longer))
    ]
    return shorter == longer or (
        len(shorter) >= 6
        and any(
            long_variant in (shorter, short_variant)
            for long_variant, short_variant in deletions
        )
    )


def brute_force_clusters(members):
    clusters = {member: frozenset([member]) for member in members}
    for left, right in combinations(members, 2):
        if is_fuzzy_match(left[1], right[1]):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (*member, *min(clusters[member]), len(clusters[member])) for member in members
    ]


@parametrize_query(summaries.clipped_period_mean)
def test_clipped_period_mean(result, data_dir):
    changes = group_by_key(
        collect_tuples(
            run_sql(data_dir, reports_sql.PERCENT_CHANGE), "period", "change"
        )
    )
    assert_same_rows(
        collect_tuples(result),
        [(*period, *sigma_clip(values)) for period, values in changes.items()],
    )


def test_clipping_keeps_identical_values_and_values_at_threshold(spark):
    changes = {
        date(2015, 1, 1): [0.1] * 30,
        date(2015, 2, 1): [0.0] * 49 + [10.0] * 4,
        date(2015, 3, 1): [0.0] * 50 + [1.0, 1e3, -1e6],
    }
    df = make_dataframe(
        spark,
        "period date, change double",
        [(period, c) for period, values in changes.items() for c in values],
    )
    assert_same_rows(
        collect_tuples(clipped_means(df)),
        [(period, *sigma_clip(values)) for period, values in changes.items()],
    )


@parametrize_query(summaries.approx_value_quantiles, "larger", "odd", "empty")
def test_quantiles_are_observed_values_within_one_percent_rank_error(result, data_dir):
    facts_sql = "SELECT indicator, year, value FROM fact_indicator JOIN dim_period USING (period_id) ORDER BY value"
    values_by_key = group_by_key(collect_tuples(run_sql(data_dir, facts_sql)))
    assert_same_rows(
        collect_tuples(result, "indicator", "year", "fact_count"),
        [(*key, len(v)) for key, v in values_by_key.items()],
    )
    for indicator, year, count, *estimates in collect_tuples(result):
        values = values_by_key[indicator, year]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), estimates, strict=True
        ):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.01) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * count - 1


@parametrize_query(summaries.approx_distinct_counts, "larger", "odd", "empty")
def test_distinct_counts_are_within_five_percent(result, data_dir):
    exact_sql = """
        SELECT scope, count(*), count(DISTINCT group_name), count(DISTINCT (service, group_name, indicator)),
            count(DISTINCT (service, group_name, indicator, period_label))
        FROM (SELECT *, unnest([source_year::VARCHAR, 'all']) AS scope FROM long_rows)
        WHERE group_name IS NOT NULL AND indicator IS NOT NULL AND raw_value IS NOT NULL GROUP BY scope"""
    for actual, expected in zip(
        sorted(collect_tuples(result)),
        sorted(collect_tuples(run_sql(data_dir, exact_sql))),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(actual[2:], expected[2:], strict=True)
        )


@parametrize_query(groups.group_alias_clusters, "larger", "odd", "empty")
def test_alias_clusters_of_stored_groups(result, data_dir):
    assert_same_rows(
        collect_tuples(result),
        brute_force_clusters(read_table_rows(data_dir, "dim_group")),
    )


def test_alias_clustering_detects_typos_at_any_position(spark):
    rng = random.Random(3)
    names = sorted(
        {"".join(rng.choices("ab📡", k=rng.randint(5, 8))) for _ in range(150)}
    )
    members = list(zip(rng.sample(range(1000), len(names)), names, strict=True))
    clusters_df = cluster_aliases(
        make_dataframe(spark, "group_id bigint, group_name string", members)
    )
    assert_same_rows(collect_tuples(clusters_df), brute_force_clusters(members))


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)] + [
        (501, 500)
    ] * 2
    components_df = lowest_connected(
        make_dataframe(spark, "node bigint, low bigint", edges)
    )
    assert_same_rows(
        collect_tuples(components_df),
        [(node, 0) for node in range(1, 100)] + [(501, 500)],
    )


def detect_group_renames(spark, profiles, min_score=0.7):
    """Return the renames detected in ``profiles``, a mapping of group name to (months, lines, complaints, rate).

    December is assigned to the next source year unless it is the group's last month.
    """
    rows = [
        (
            1,
            1,
            group_id,
            min(month + 1, months[-1]) // 12,
            month,
            indicator,
            Decimal(value),
        )
        for group_id, (months, *values) in enumerate(profiles.values())
        for month in months
        for indicator, value in zip(
            (ACTIVE_LINES, COMPLAINTS, RESOLUTION_RATE), values, strict=True
        )
        if value
    ]
    id_schema = "fact_id bigint, service_id bigint, group_id bigint"
    facts_df = make_dataframe(
        spark,
        f"{id_schema}, source_year int, month int, indicator string, value decimal(20,3)",
        rows,
    )
    renames_df = detect_renames(
        facts_df,
        make_dataframe(
            spark, "group_id bigint, group_name string", enumerate(profiles)
        ),
        min_score,
    )
    return collect_tuples(
        renames_df, "old_group_name", "new_group_name", "last_month", "first_month"
    )


def test_renames_match_on_name_or_size_and_exclude_discontinued_groups(spark):
    early = range(24180, 24183)
    late = range(24195, 24198)
    profiles = {
        "STAYS": ([*early, *late], 5_000, 50, 70),
        "TELEVALE": (early, None, 10, 60),
        "TELLEVALE": (late, None, 30, 80),
        "OLD BRAND": (early, 90_000, 200, 85),
        "QUIXOTIC": (late, 90_500, 205, 84),
        "GONE FOR GOOD": (early, 700, 3, 50),
        "NEWCOMER": (late, 20_000, 90, 95),
    }
    months = date(2015, 3, 1), date(2016, 4, 1)
    expected = [("TELEVALE", "TELLEVALE", *months), ("OLD BRAND", "QUIXOTIC", *months)]
    assert_same_rows(detect_group_renames(spark, profiles), expected)


def test_rename_is_detected_when_unrelated_name_sorts_between_spellings(spark):
    early = range(24180, 24183)
    late = range(24195, 24198)
    profiles = {
        "ATELEVALE SUL": (early, None, None, 70),
        "ZTELEVALE SUR": (late, None, None, 70),
    }
    profiles |= {
        "STAYS": ([*early, *late], 5_000, 50, 70),
        "MUNDO": (late, None, None, 20),
        "BIO": (late, 9, 9, 9),
    }
    assert [rename[:2] for rename in detect_group_renames(spark, profiles)] == [
        ("ATELEVALE SUL", "ZTELEVALE SUR")
    ]


def plain_score(old_name, new_name, profiles):
    distances = list(range(len(new_name) + 1))
    for i, old_char in enumerate(old_name, 1):
        previous_row, distances = distances, [i]
        for j, new_char in enumerate(new_name):
            distances.append(
                min(
                    previous_row[j] + (old_char != new_char),
                    previous_row[j + 1] + 1,
                    distances[-1] + 1,
                )
            )
    lines, complaints, rates = zip(
        profiles[old_name][1:], profiles[new_name][1:], strict=True
    )
    size_diffs = [
        abs(pair[0] - pair[1]) / max(pair) if all(pair) else math.inf
        for pair in (lines, complaints)
    ]
    diffs = [
        distances[-1] / max(len(old_name), len(new_name)),
        *size_diffs,
        abs(rates[0] - rates[1]),
    ]
    features = zip(diffs, (0.85, 0.6, 0.2, 0.3), (0.25, 0.04, 0.3, 6.0), strict=True)
    return 1 - math.prod(
        1 - weight * math.exp(-((diff / scale) ** 2) / 2)
        for diff, weight, scale in features
    )


@pytest.mark.parametrize("min_score", [0.5, 0.7, 0.9])
def test_renames_match_brute_force_scoring_with_many_groups(spark, min_score):
    rng = random.Random(min_score)
    early = range(24180, 24183)
    late = range(24195, 24198)
    profiles = {}
    for _ in range(240):
        name, lines = "".join(rng.choices("ABEL", k=rng.randint(1, 9))), round(
            10 ** rng.uniform(2, 9)
        )
        profiles[name] = (
            rng.choice([early, late]),
            rng.choice([lines, None]),
            *rng.sample(range(60, 99), 2),
        )
    old_names, new_names = (
        [name for name in profiles if profiles[name][0] is months]
        for months in (early, late)
    )
    scores = {
        (old, new): plain_score(old, new, profiles)
        for old in old_names
        for new in new_names
    }
    expected = [
        (old, new)
        for (old, new), score in scores.items()
        if score >= min_score
        and new == max(new_names, key=lambda candidate: scores[old, candidate])
        and old == max(old_names, key=lambda candidate: scores[candidate, new])
    ]
    assert sorted(
        rename[:2] for rename in detect_group_renames(spark, profiles, min_score)
    ) == sorted(expected)


def test_constant_value_streak_requires_three_consecutive_months(spark):
    values = {
        1: 70,
        2: 70,
        3: 70,
        4: 71,
        5: 70,
        6: 70,
        8: 70,
        9: 5,
        10: 5,
        11: 5,
        12: 5,
    }
    rows = [
        (1, 1, 2015 * 12 + month - 1, Decimal(value)) for month, value in values.items()
    ]
    streaks_df = constant_value_streaks(
        make_dataframe(
            spark,
            "service_id bigint, group_id bigint, month int, value decimal(20,3)",
            rows,
        )
    )
    assert sorted(collect_tuples(streaks_df)) == [
        (1, 1, 5, date(2015, 9, 1), date(2015, 12, 1), 4),
        (1, 1, 70, date(2015, 1, 1), date(2015, 3, 1), 3),
    ]


def test_renames_allow_december_overlap_gaps_and_midyear_changes(spark):
    january = 2015 * 12
    profiles = {
        "STAYS": (range(january, january + 24), 5_000, 50, 70),
        "SHARED": (range(january, january + 12), 100, 5, 60),
        "SHARRED": (range(january + 11, january + 24), 100, 5, 60),
        "PAUSED": (range(january, january + 6), 90_000, 200, 85),
        "Paused": (range(january + 15, january + 24), 93_000, 205, 84),
        "MIDYEAR": (range(january, january + 6), 700, 30, 50),
        "MID YEAR": (range(january + 6, january + 24), 700, 30, 50),
    }
    assert sorted(detect_group_renames(spark, profiles)) == [
        ("MIDYEAR", "MID YEAR", date(2015, 6, 1), date(2015, 7, 1)),
        ("PAUSED", "Paused", date(2015, 6, 1), date(2016, 4, 1)),
        ("SHARED", "SHARRED", date(2015, 12, 1), date(2015, 12, 1)),
    ]


@parametrize_query(groups.match_renamed_groups, "larger")
def test_renames_include_spelling_changes_in_stored_groups(result, data_dir):
    transitions_sql = """
        WITH spells AS (
            SELECT service_id, group_name, date_trunc('month', min(period)) AS since,
                date_trunc('month', max(period)) AS until
            FROM fact_indicator JOIN dim_period USING (period_id) JOIN dim_group USING (group_id) GROUP BY ALL
        )
        SELECT service_id, old.group_name AS old_name, new.group_name AS new_name
        FROM spells old JOIN spells new USING (service_id) WHERE new.since = old.until + INTERVAL 1 MONTH"""
    expected = {
        (service, old)
        for service, old, new in collect_tuples(run_sql(data_dir, transitions_sql))
        if is_fuzzy_match(old, new)
    }
    assert (
        len(expected & set(collect_tuples(result, "service_id", "old_group_name")))
        >= 0.95 * len(expected)
        > 0
    )


@parametrize_query(groups.match_renamed_groups, "larger", "odd", "empty")
def test_renames_are_one_to_one(result):
    for id_column in ("old_group_id", "new_group_id"):
        assert (
            len(set(collect_tuples(result, "service_id", "first_month", id_column)))
            == result.num_rows
        )
