"""Tests for the column-wise suffix sort and substring deduplication against brute-force references."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from indicator_mart.llm.batches import lengths_to_offsets
from indicator_mart.llm.collection_bwt import START_SENTINEL, sorted_suffixes
from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.llm.queries import repeated_passages
from indicator_mart.llm.substring_dedup import (
    SubstringDedupOptions,
    remove_repeated_passages,
)
from indicator_mart.llm.windows import anchored_segments
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample_dir,
)

SYMBOLS = st.sampled_from([0, *(256**place for place in range(8)), 0xF0 << 56])


def reference_substring_dedup(rows, window=100):
    """Return (doc_id, n_bytes, kept, spans) for each row, deduplicating against a set of all earlier windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        spans = []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
            seen.add(data[start : start + window])
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        results[doc_id, text] = (
            doc_id,
            len(data),
            b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
            spans,
        )
    return sort_rows(results[row[:2]] for row in rows)


def run_substring_dedup(docs, options=SubstringDedupOptions()):
    rows = remove_repeated_passages(docs, options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, bytes(row.kept), list(map(tuple, row.spans)))
        for row in rows
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=9), min_size=1, max_size=7),
    st.sampled_from([1, 3, 1000]),
)
def test_bwt_lcp_and_suffix_array_match_naive_sort(
    tmp_path_factory, strings, block_rows
):
    symbols = np.array(sum(strings, []), np.uint64)
    offsets = lengths_to_offsets([len(string) for string in strings])
    suffixes = sorted(
        (
            np.array(string[start:], ">u8").tobytes(),
            offset + start,
            string[start - 1] if start else START_SENTINEL,
        )
        for offset, string in zip(offsets, strings)
        for start in range(len(string) + 1)
    )
    texts, starts, bwt = map(list, zip(*suffixes))
    lcp = [len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)]

    tmp_dir = tmp_path_factory.mktemp("suffixes")
    blocks = list(
        sorted_suffixes(symbols, offsets, LocalFileSystem(), str(tmp_dir), block_rows)
    )
    assert [np.concatenate(column).tolist() for column in zip(*blocks)] == [
        bwt,
        lcp,
        starts,
    ]
    assert not list(tmp_dir.iterdir())


@given(st.text("ab", min_size=30, max_size=200), st.integers(8, 20))
def test_equal_windows_have_the_same_anchor_at_the_same_offset(text, anchor_bytes):
    data = text.encode() * 2
    starts, positions, anchors = anchored_segments(data, 20, anchor_bytes, seed=0)
    anchor_by_window = {}
    for start in range(len(data) - 19):
        segment = np.searchsorted(starts, start, "right") - 1
        anchor = (anchors[segment], positions[segment] - start)
        assert anchor_by_window.setdefault(data[start : start + 20], anchor) == anchor


def test_minimum_duplicate_length_is_100_bytes(spark):
    passage = generate_text(1, 40)[:100]
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:99]})"),
        (4, passage[:50]),
        (5, passage[50:]),
    ]
    rows += [(6, "z" * 100), (7, "y" * 101)]
    assert [
        (row[0], row[3])
        for row in run_substring_dedup(make_documents(spark, rows))
        if row[3]
    ] == [(2, [(1, 101)]), (7, [(1, 101)])]


@pytest.mark.parametrize(
    "options",
    [
        SubstringDedupOptions(),
        SubstringDedupOptions(
            window=21, anchor_bytes=8, lane_segments=6, collection_segments=900
        ),
    ],
)
def test_duplicate_periodic_and_shared_text_matches_reference_regardless_of_partitioning(
    spark, options
):
    rng = random.Random(0)
    base_text = generate_text(1, 120)
    shared_passage = generate_text(2, 30)
    texts = [base_text] * 12 + [
        apply_random_edits(base_text, seed, 3) for seed in range(12)
    ]
    texts += [
        f"{generate_text(n, n % 9, 4)} {shared_passage[: rng.randrange(60, 200)]} é{generate_text(-n, 9)}"
        for n in range(60)
    ]
    texts += [
        "ab" * 300,
        "x" + "ab" * 70,
        "\x00" * 250,
        "😀é" * 90,
        "".join(rng.choices("ab", k=3000)),
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert run_substring_dedup(
        make_documents(spark, rows), options
    ) == reference_substring_dedup(rows, options.window)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    assert run_substring_dedup(
        make_documents(spark, edge_case_rows(), clashing=True)
    ) == reference_substring_dedup(edge_case_rows())


def test_keeps_shared_passage_once_when_doc_ids_collide(spark):
    passage = generate_text(1, 40)
    actual = run_substring_dedup(
        make_documents(spark, [(1, f"<{passage}>"), (1, f"[{passage}]")])
    )
    assert sorted(len(row[2]) for row in actual) == [2, len(passage) + 2]


def test_handles_empty_input(spark):
    assert run_substring_dedup(make_documents(spark, [])) == []


def test_query_matches_reference(spark):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir("sf0.01"), "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        repeated_passages(spark, sample_dir("sf0.01"))
    ) == sort_rows(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, deduplicated, spans in reference_substring_dedup(rows)
    )
