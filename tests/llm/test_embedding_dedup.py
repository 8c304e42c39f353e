"""Test embedding deduplication against brute-force cosine similarity, and check LSH recall."""

import math

import numpy as np
import pytest

from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.llm.cross_polytope import CrossPolytopeIndex, hadamard, unit_vectors
from indicator_mart.llm.embedding_dedup import find_similar_vectors
from indicator_mart.llm.queries import embedding_duplicates
from tests.llm.support import (
    reference_components,
    sort_rows,
    min_non_null_id,
    collect_sorted_rows,
    sample_dir,
    with_conflicting_columns,
)
from tests.support.metrics import rows_moved

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(base_vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=base_vectors.shape)
    orthogonal = unit_vectors(
        noise - (noise * base_vectors).sum(axis=1, keepdims=True) * base_vectors
    )
    return cosine * base_vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_links(rows):
    normalized = unit_vectors(np.array([row[1] for row in rows]))
    labels = np.array([row[2] for row in rows])
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = [
        min_non_null_id(rows[i][0] for i in component)
        for component in reference_components(len(rows), np.argwhere(adjacency))
    ]
    return sort_rows(
        (row[0], int(degree), min_id, row[0] == min_id)
        for row, degree, min_id in zip(rows, adjacency.sum(axis=1), component_ids)
    )


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)).tolist() == expected


@pytest.mark.parametrize(
    ("dimensions", "least_recall"), [(3, 0.999), (64, 0.999), (300, 0.99)]
)
def test_collision_rate_is_high_at_threshold_and_low_for_unrelated_pairs(
    dimensions, least_recall
):
    rng = np.random.default_rng(0)
    base_vectors = unit_vectors(rng.normal(size=(3000, dimensions)))

    def collision_rate(cosine):
        left = CrossPolytopeIndex().buckets(base_vectors)
        right = CrossPolytopeIndex().buckets(
            make_vectors_at_cosine(base_vectors, cosine, rng)
        )
        return (
            ((left[:, :, :1] == right) | (right[:, :, :1] == left))
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(0.93) >= least_recall
    assert collision_rate(0.0) <= 0.002


@pytest.mark.parametrize(("vectors", "hashes"), [(10**7, 3), (10**9, 4), (10**11, 5)])
def test_resized_index_preserves_recall(vectors, hashes):
    rng = np.random.default_rng(0)
    index = CrossPolytopeIndex().grown_for(vectors, 64)
    base_vectors = unit_vectors(rng.normal(size=(1000, 64)))
    left = index.buckets(base_vectors)
    right = index.buckets(make_vectors_at_cosine(base_vectors, 0.93, rng))
    assert index.hashes == hashes
    assert ((left[:, :, :1] == right) | (right[:, :, :1] == left)).any(
        axis=(1, 2)
    ).mean() >= 0.999


def test_undersized_index_is_resized_without_losing_matches(spark):
    rng = np.random.default_rng(3)
    base_vectors = unit_vectors(rng.normal(size=(400, 64)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:20], 0.94, rng)]
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    rows_written = []
    for bucket_load in (100, 0.001):
        index = CrossPolytopeIndex(
            tables=4, hashes=1, probes=4, bucket_load=bucket_load
        )
        with rows_moved(spark) as metrics:
            actual = collect_sorted_rows(
                find_similar_vectors(
                    spark.createDataFrame(rows, SCHEMA), 0.93, "label", index
                )
            )
        assert actual == reference_links(rows)
        rows_written.append(metrics["written"])
    assert rows_written[1] < rows_written[0] / 2


@pytest.mark.parametrize("tile_rows", [9, 512])
def test_links_and_components_match_brute_force_for_any_tile_size(spark, tile_rows):
    rng = np.random.default_rng(1)
    centres = unit_vectors(rng.normal(size=(60, 64)))
    chain = [centres[:1]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.95, rng))
    cluster = make_vectors_at_cosine(
        centres[[1] * 80], rng.uniform(0.93, 1, (80, 1)), rng
    )
    near_threshold = [
        make_vectors_at_cosine(centres[10:30], 0.9301, rng),
        make_vectors_at_cosine(centres[30:50], 0.9299, rng),
    ]
    vectors = np.vstack(
        [centres, *chain, cluster, cluster[:10], 7 * cluster[:5], *near_threshold]
    )
    rows = [
        (int(i), vector.tolist(), int(i % 7 == 0))
        for i, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    actual_df = find_similar_vectors(
        spark.createDataFrame(rows, SCHEMA), 0.93, "label", tile_rows=tile_rows
    )
    assert collect_sorted_rows(actual_df) == reference_links(rows)


def test_dense_cluster_is_counted_without_tiling(spark):
    rng = np.random.default_rng(2)
    centre = unit_vectors(rng.normal(size=(1, 64)))
    vectors = np.vstack(
        [
            make_vectors_at_cosine(centre[[0] * 600], 0.9999, rng),
            make_vectors_at_cosine(centre, 0.95, rng),
        ]
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    with rows_moved(spark) as metrics:
        actual = collect_sorted_rows(
            find_similar_vectors(
                spark.createDataFrame(rows, SCHEMA), 0.93, "label", tile_rows=10
            )
        )
    assert actual == reference_links(rows)
    assert metrics["shuffled"] < 600 * 500


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (120, [1.0, 2.0], None),
        (121, [1.0, 2.0], None),
        (122, [1.0, 2.0], 2),
        (123, [1.0, 2.0, 0.0], 1),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (6, [1e-300, 2e-300], 1),
    ]
    rows += [(None, [-1.0, 2.0], 1), (7, [1.0] * 5000, 1), (8, [2.0] * 5000, 1)]
    expected_links = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (None, 3, 5, False),
        (6, 3, 5, False),
    ]
    expected_links += [(None, 0, None, True), (7, 1, 7, True), (8, 1, 7, False)]
    actual_df = find_similar_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), 0.93, "label"
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        expected_singletons + expected_links
    )


def test_compares_all_vectors_without_label_column(spark):
    embeddings_df = spark.createDataFrame(
        [(1, [1.0, 0.0], 1), (2, [1.0, 0.1], None)], SCHEMA
    )
    assert collect_sorted_rows(find_similar_vectors(embeddings_df, 0.93)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_handles_empty_input(spark):
    assert (
        find_similar_vectors(spark.createDataFrame([], SCHEMA), 0.93, "label").count()
        == 0
    )


def test_query_matches_brute_force(spark):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir("sf0.01"), "embeddings"),
        "vec_id",
        "embedding",
        "label",
    )
    assert collect_sorted_rows(
        embedding_duplicates(spark, sample_dir("sf0.01"))
    ) == reference_links(rows)
