"""Tests for shard invariants and for histogram-based bin packing against a per-group reference."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.llm.queries import balanced_shards
from indicator_mart.llm.search_trees import AvlBinTree
from indicator_mart.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    find_min_capacity,
    write_shards,
)
from tests.llm.support import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample_dir,
)


def reference_packing(sizes, capacity):
    """Return (size, shard) for each group, using best-fit decreasing with a linear scan of the shards."""
    remaining, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, shard = min(
            ((space, n) for n, space in enumerate(remaining) if space >= size),
            default=(0, len(remaining)),
        )
        remaining += [capacity] * (shard == len(remaining))
        remaining[shard] -= size
        assignments.append((size, shard))
    return assignments


def validate_and_get_shard_sizes(rows, get_group_key):
    """Return each shard's size, asserting that slots are contiguous and no group is split across shards."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[get_group_key(row)].add(row.shard)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return [sizes[shard] for shard in range(max(sizes) + 1)]


@given(st.lists(st.integers(1, 25), max_size=80), st.integers(1, 60))
def test_histogram_packing_matches_per_group_packing(sizes, capacity):
    placements = best_fit_decreasing(list(Counter(sizes).items()), capacity)
    actual = [
        (placement.size, placement.shard)
        for placement in placements
        for _ in range(placement.first, placement.last + 1)
    ]
    assert actual == reference_packing(sizes, capacity)


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=40), st.integers(1, 9))
def test_min_capacity_fits_groups_within_shard_count(sizes, num_shards):
    capacity = find_min_capacity(list(Counter(sizes).items()), num_shards)
    assert all(shard < num_shards for _, shard in reference_packing(sizes, capacity))


def test_avl_tree_stays_balanced():
    bins, rng = AvlBinTree(), random.Random(0)
    for capacity in range(4095):
        bins.add(capacity, capacity)
    assert bins.height == 12
    for capacity in rng.sample(range(4095), 4000):
        assert bins.take_tightest(capacity) == (capacity, capacity)
    assert bins.height <= 9


def test_fixed_capacity_shards_match_reference(spark):
    rows = [
        (doc_id, generate_text(doc_id % 150, 1 + doc_id % 150 % 12))
        for doc_id in range(200)
    ]
    group_sizes, expected = Counter(), Counter()
    for _, text in rows:
        group_sizes[text] += len(text) + 1
    for size, shard in reference_packing(group_sizes.values(), 400):
        expected[shard] += size
    actual = assign_shards(make_documents(spark, rows), capacity=400).collect()
    assert validate_and_get_shard_sizes(actual, lambda row: row.document.text) == list(
        expected.values()
    )


def test_isolates_skewed_group_and_balances_equal_sized_groups(spark):
    rows = [
        (doc_id, "copy" if doc_id % 3 == 0 else f"{doc_id:05}")
        for doc_id in range(15_000)
    ]
    actual = assign_shards(make_documents(spark, rows), shards=5).collect()
    assert (
        validate_and_get_shard_sizes(actual, lambda row: row.document.text)
        == [25_000] + [15_000] * 4
    )


def test_groups_by_custom_column_and_writes_shards_in_slot_order(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 5), f"site{doc_id % 9}") for doc_id in range(90)
    ]
    assigned_df = assign_shards(
        make_documents(spark, rows), shards=3, group=F.col("source")
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        len(
            validate_and_get_shard_sizes(
                assigned_df.collect(), lambda row: row.document.source
            )
        )
        == 3
    )
    assert collect_sorted_rows(
        written_df, "shard", "slot", "document"
    ) == collect_sorted_rows(assigned_df, "shard", "slot", "document")


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = make_documents(spark, edge_case_rows(), clashing=True)
    actual = assign_shards(docs, shards=16).collect()
    assert (
        len(validate_and_get_shard_sizes(actual, lambda row: row.document.text or ""))
        <= 16
    )
    assert sort_rows(tuple(row.document) for row in actual) == collect_sorted_rows(docs)
    assert all(
        row.size == len((row.document.text or "").encode()) + 1 for row in actual
    )


def test_handles_empty_input(spark):
    assert assign_shards(make_documents(spark, []), shards=16).count() == 0


@pytest.mark.parametrize("limits", [{}, {"shards": 0}, {"capacity": 5, "shards": 5}])
def test_requires_exactly_one_of_capacity_or_shards(spark, limits):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents(spark, []), **limits)


def test_query_produces_sixteen_balanced_shards(spark):
    data_dir = sample_dir("sf0.01")
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    actual = balanced_shards(spark, data_dir).collect()
    sizes = validate_and_get_shard_sizes(actual, lambda row: texts[row.doc_id])
    assert len(sizes) == 16 and min(sizes) > 0.99 * max(sizes)
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in actual
    ) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    )
