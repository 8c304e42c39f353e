"""Test the knapsack solver against brute force, and source mixtures against their token targets."""

from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.llm.mixing import (
    bounded_knapsack,
    fit_token_budget,
    measure_documents,
    mix_sources,
    plan_mixture,
)
from indicator_mart.llm.queries import source_mixture
from indicator_mart.session import clone_session
from tests.llm.support import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample_dir,
    split_words,
)


def reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source or "")),
            cycle([1, 2, 3]),
        )
    )
    targets, remaining_budget = {}, sum(source_sizes.values())
    while weights:
        allocations = {
            source: Fraction(remaining_budget * weight, sum(weights.values()))
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 3 * source_sizes[source]
            for source in weights
            if allocations[source] > 3 * source_sizes[source]
        }
        targets |= capped_targets or allocations
        remaining_budget -= sum(capped_targets.values())
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_follows_targets(plan, rows, get_tolerance):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    assert sort_rows((row.source, row.size) for row in plan) == sort_rows(
        (r[2], len(split_words(r[1]))) for r in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.size * row.copies
    assert all(
        abs(sampled_sizes[source] - target) <= get_tolerance(source)
        for source, target in targets.items()
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_sum_closest_to_budget(histogram, budget):
    lengths, counts = (np.array(column) for column in zip(*histogram.items()))
    reachable_sums = {
        int(lengths @ choice)
        for choice in product(*[range(count + 1) for count in counts])
    }
    selected_counts = bounded_knapsack(lengths, counts, budget)
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert lengths @ selected_counts == min(
        reachable_sums, key=lambda total: (abs(total - budget), total)
    )


def test_meets_multi_trillion_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(20_000, -1, -1)
    counts = 10**9 // (lengths + 1)
    budget = int(lengths @ counts) // 3
    selected_counts = fit_token_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert np.abs(selected_counts / counts - 1 / 3).max() < 1e-3


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    docs_per_source = {"a": 300, "b": 35, "c": 2, None: 40, "Z": 1}
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 9), source)
        for source in docs_per_source
        for doc_id in range(docs_per_source[source])
    ]
    plan = plan_mixture(
        measure_documents(make_documents(spark, rows)), [1, 2, 3]
    ).collect()
    assert_follows_targets(plan, rows, lambda _: 0.5)


def test_tie_breaking_depends_on_seed_not_partitioning(spark):
    rows = [
        (doc_id, "same three words", "ab"[doc_id % 3 == 0]) for doc_id in range(300)
    ]
    other_session = clone_session(spark, {"spark.sql.shuffle.partitions": "37"})

    def collect_mixture(session, input_rows, seed):
        return collect_sorted_rows(
            mix_sources(
                make_documents(session, input_rows),
                {"a": 1, "b": 1},
                share=0.5,
                seed=seed,
            )
        )

    assert (
        collect_mixture(spark, rows, 0)
        == collect_mixture(other_session, rows[::-1], 0)
        != collect_mixture(spark, rows, 1)
    )
    assert Counter(row[2] for row in collect_mixture(spark, rows, 0)) == {
        "a": 75,
        "b": 75,
    }


def test_excludes_unweighted_sources_and_allows_weight_for_null_source(spark):
    rows = [(1, "a b", "named"), (2, "c d", None), (3, "e f g h", "other")]
    assert collect_sorted_rows(
        mix_sources(make_documents(spark, rows), {"named": 1, None: 3}), "doc_id"
    ) == [(1,), (2,), (2,), (2,)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = edge_case_rows()
    docs_df = make_documents(spark, rows, clashing=True)
    plan = plan_mixture(measure_documents(docs_df), [1, 2, 3]).collect()
    assert_follows_targets(
        plan,
        rows,
        lambda source: max(len(split_words(r[1])) for r in rows if r[2] == source) / 2
        + 1,
    )
    assert collect_sorted_rows(mix_sources(docs_df, [1, 2, 3])) == sort_rows(
        tuple(r.document) for r in plan for _ in range(r.copies)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_produces_empty_mixture(spark, rows):
    assert mix_sources(make_documents(spark, rows), [1, 2, 3]).count() == 0


def test_query_meets_every_target_within_tolerance(spark):
    corpus_dir = sample_dir("sf0.01")
    plan = source_mixture(spark, corpus_dir).collect()
    rows = collect_sorted_rows(
        read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text", "source"
    )
    assert_follows_targets(plan, rows, lambda _: 5)
    assert all(row.taken == row.size * row.copies for row in plan)
