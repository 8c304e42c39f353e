"""Test near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from indicator_mart.llm import clusters, near_dedup
from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from indicator_mart.llm.queries import near_duplicates
from indicator_mart.llm.shingles import (
    SimilarityOptions,
    estimate_jaccard,
    exact_shingles,
    sketch_matrix,
)
from tests.llm.support import (
    reference_components,
    make_documents,
    apply_random_edits,
    sort_rows,
    min_non_null_id,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample_dir,
    split_words,
)
from tests.support.compare import settings

STRICT_SIMILARITY = SimilarityOptions(shingle_words=3, min_percent=85)


def make_shingles(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def reference_clusters(rows, options):
    shingle_sets = [make_shingles(row[1], options.shingle_words) for row in rows]

    def is_similar(left, right):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap and 100 * overlap >= options.min_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    components = reference_components(
        len(rows),
        (pair for pair in combinations(range(len(rows)), 2) if is_similar(*pair)),
    )
    return sort_rows(
        (row[0], len(shingles), min_non_null_id(rows[i][0] for i in component))
        for row, shingles, component in zip(rows, shingle_sets, components)
    )


def collect_actual_clusters(docs_df, options):
    return collect_sorted_rows(
        find_near_duplicates(docs_df, options), "doc_id", "n_shingles", "component_id"
    )


def make_near_duplicate_corpus():
    """Build a corpus of variants on both sides of the threshold, an edit chain, and boilerplate-heavy and tiny texts."""
    base = generate_text(1, 300)
    boilerplate = generate_text(2, 90)
    chain = [generate_text(3, 150)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    texts = [base, base.upper(), base.replace(" ", "\n "), *chain]
    texts += [apply_random_edits(base, seed, 1 + seed % 14) for seed in range(90)]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 30)}" for seed in range(100, 160)
    ]
    texts += [generate_text(seed, seed % 12, vocabulary=2) for seed in range(200, 260)]
    return list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))


@pytest.mark.parametrize("resemblance", [STRICT_SIMILARITY, SimilarityOptions()])
@pytest.mark.parametrize("block_nodes", [3, 512])
def test_clusters_match_brute_force_for_any_block_size(
    spark, monkeypatch, resemblance, block_nodes
):
    monkeypatch.setattr(
        near_dedup, "HOME_BLOCK_NODES", min(block_nodes, near_dedup.HOME_BLOCK_NODES)
    )
    monkeypatch.setattr(near_dedup, "CROSSING_BLOCK_NODES", block_nodes)
    monkeypatch.setattr(clusters, "EDGES_PER_TASK", 10 * block_nodes)
    rows = make_near_duplicate_corpus()
    assert collect_actual_clusters(
        make_documents(spark, rows), resemblance
    ) == reference_clusters(rows, resemblance)


def test_hub_tiles_of_large_cluster_are_distributed_across_tasks(spark):
    node_id = F.col("id")
    cluster_df = spark.range(500 * near_dedup.HOME_BLOCK_NODES).withColumns(
        {
            "node": node_id,
            "doc_order": node_id,
            "leader": node_id * 0,
            "weight": F.lit(1),
            "listed": F.array(node_id),
        }
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        tiles = (
            near_dedup._build_leader_tiles(cluster_df)
            .select("node", "tile", F.spark_partition_id().alias("task"))
            .toPandas()
        )
    hub_tiles = tiles[tiles["node"] == 0]
    assert sorted(hub_tiles["tile"]) == sorted(set(tiles["tile"]))
    assert hub_tiles["task"].value_counts().max() < len(hub_tiles) / 2


def test_pair_matches_at_threshold_but_not_one_shingle_below(spark):
    def make_text(pair_id, num_shingles):
        return " ".join(
            f"p{pair_id}w{position}" for position in range(num_shingles + 2)
        )

    shingle_counts = [(20, 17), (20, 16), (2000, 1700), (2000, 1699)] * 10
    rows = [
        (2 * pair_id + side, make_text(pair_id, counts[side]))
        for pair_id, counts in enumerate(shingle_counts)
        for side in (0, 1)
    ]
    dropped_df = find_near_duplicates(
        make_documents(spark, rows), STRICT_SIMILARITY
    ).where("not kept")
    assert sorted(row.doc_id for row in dropped_df.collect()) == list(range(1, 80, 4))


def test_jaccard_estimate_uses_bottom_k_of_union():
    sketches = sketch_matrix(
        pa.array([[1, 2, 3, 9], [1, 3, 4, 9], [2], [1, 2, 3, 9]]), 4
    )
    assert estimate_jaccard(sketches[0], sketches[1:]).tolist() == [0.5, 0.25, 1.0]


def test_shingle_sets_are_exact_when_shingle_does_not_fit_in_one_integer():
    texts = [
        generate_text(1, 4000),
        apply_random_edits(generate_text(1, 4000), 0, 50),
        "a b",
        "A  b",
    ]
    expected_sets = [make_shingles(text, 9) for text in texts]
    actual_sets = exact_shingles(pa.array(texts), 9)
    for i, shingles in enumerate(expected_sets):
        assert actual_sets.overlaps(i, np.arange(4)).tolist() == [
            len(shingles & other) for other in expected_sets
        ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = make_documents(spark, edge_case_rows(), clashing=True)
    assert collect_actual_clusters(docs_df, STRICT_SIMILARITY) == reference_clusters(
        edge_case_rows(), STRICT_SIMILARITY
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    dropped_indices = {4, 7, 11}
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "source"
    ) == sort_rows(
        r for i, r in enumerate(edge_case_rows()) if i not in dropped_indices
    )


def test_keeps_one_of_two_near_duplicates_with_same_id(spark):
    assert (
        drop_near_duplicates(
            make_documents(
                spark,
                [
                    (1, generate_text(1, 200)),
                    (1, apply_random_edits(generate_text(1, 200), 0, 1)),
                ],
            )
        ).count()
        == 1
    )


def test_handles_empty_input(spark):
    assert collect_actual_clusters(make_documents(spark, []), STRICT_SIMILARITY) == []


def test_query_matches_brute_force(spark):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir("sf0.01"), "documents"), "doc_id", "text"
    )
    expected = [
        (*row, row[0] == row[2]) for row in reference_clusters(rows, STRICT_SIMILARITY)
    ]
    assert collect_sorted_rows(
        near_duplicates(spark, sample_dir("sf0.01"))
    ) == sort_rows(expected)
