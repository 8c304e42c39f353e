"""Tests that packed chunks preserve the tokenizer's exact token IDs and follow best-fit placement."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from indicator_mart.llm import tokens
from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from indicator_mart.llm.queries import packed_pieces, packing_options
from tests.llm.support import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample_dir,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 ́\x00",
    "e",
    "ΟΣ",
    "İ",
    "'s",
    "'",
    "ll",
    "12",
    "!?",
    "<|endoftext|>",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing_options().tokenizer_file)


@pytest.fixture(scope="module")
def encoder():
    return tokens.TextEncoder(
        Path(packing_options().tokenizer_file).read_text(encoding="utf-8"), by_word=True
    )


def reference_chunks(rows, tokenizer, window=4096, end_id=2):
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids[start : start + window]), len(ids), ids[
                start : start + window
            ].tobytes()


def sequence_lengths(chunks, window):
    """Return each sequence's length, asserting that offsets are contiguous and no sequence exceeds the window."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert max(lengths.values()) <= window
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer_with_cache_eviction(
    tokenizer, encoder, texts
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_WORDS", 40)
        actual = encoder.encode(pa.array(texts)).to_pylist()
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("ending", ["", " \x7f", " a\x7fb \x7f\x7f"])
def test_encodes_many_uncached_words_with_or_without_embedded_separator(
    tokenizer, encoder, ending
):
    texts = [
        generate_text(len(ending) + seed, 3000, vocabulary=10**9) + ending
        for seed in (0, 100)
    ]
    actual = encoder.encode(pa.array(texts)).to_pylist()
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(
    st.sampled_from([1, 15, 16, 17]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_places_each_chunk_in_best_fit_sequence(case):
    window, lengths = case
    packer = BestFitPacker(window)
    remaining = defaultdict(lambda: window)
    for length in lengths:
        best_fit = min(
            (space for space in remaining.values() if space >= length), default=window
        )
        sequence_id, offset = packer.place(length)
        assert remaining[sequence_id] == best_fit == window - offset
        remaining[sequence_id] -= length


def test_handles_edge_case_rows_and_column_name_collisions(spark, tokenizer):
    chunks_df = pack_documents(
        make_documents(spark, edge_case_rows(), clashing=True),
        replace(packing_options(), pool_documents=4),
    )
    actual = chunks_df.collect()
    assert sort_rows((*row[:4], bytes(row.ids)) for row in actual) == sort_rows(
        reference_chunks(edge_case_rows(), tokenizer)
    )
    assert sequence_lengths(actual, 4096)


def test_packs_padded_sequences_with_whitespace_preserving_tokenizer(spark):
    options = packing_options()
    tokenizer_file = str(Path(options.tokenizer_file).with_name("byte_bpe_50k.json"))
    rows = [(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(40)]
    options = replace(
        options,
        tokenizer_file=tokenizer_file,
        by_word=False,
        window=50,
        end_id=7,
        pool_documents=3,
    )
    chunks_df = pack_documents(make_documents(spark, rows), options)
    actual = chunks_df.collect()
    expected = reference_chunks(rows, Tokenizer.from_file(tokenizer_file), 50, 7)
    assert sort_rows((*row[:4], bytes(row.ids)) for row in actual) == sort_rows(
        expected
    )
    for sequence in assemble_sequences(chunks_df, 50, pad_id=9).collect():
        chunks = sorted(
            (row for row in actual if row.sequence_id == sequence.sequence_id),
            key=lambda row: row.offset,
        )
        padding = 0 if sequence.length.bit_count() == 1 else 50 - sequence.length
        assert (
            bytes(sequence.ids)
            == b"".join(row.ids for row in chunks) + b"\x09\0\0\0" * padding
        )
        assert (sequence.doc_ids, sequence.offsets) == (
            [row.doc_id for row in chunks],
            [row.offset for row in chunks],
        )


def test_equal_length_placement_is_independent_of_row_order(spark):
    rows = [(doc_id, "the " * 1500) for doc_id in range(30)]
    packed = [
        collect_sorted_rows(
            pack_documents(make_documents(spark, ordering), packing_options())
        )
        for ordering in (rows, rows[::-1])
    ]
    assert packed[0] == packed[1]


def test_handles_empty_input(spark):
    assert pack_documents(make_documents(spark, []), packing_options()).count() == 0


def test_query_packs_every_token_once_with_low_padding(spark, tokenizer):
    data_dir = sample_dir("sf0.01")
    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    actual = packed_pieces(spark, data_dir).collect()
    expected = (
        (*chunk[:3], zlib.crc32(chunk[4]), chunk[3])
        for chunk in reference_chunks(rows, tokenizer)
    )
    assert sort_rows(tuple(row[:5]) for row in actual) == sort_rows(expected)
    assert np.mean(sequence_lengths(actual, 4096)) > 0.99 * 4096
