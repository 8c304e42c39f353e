"""Tests for PII detection: spans against reference regexes, checksum validation and context scoring.

All addresses and numbers here are synthetic.
"""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.llm.personal_data import (
    MIN_SCORE,
    RECOGNIZERS,
    find_personal_data,
    find_spans,
    redact_personal_data,
)
from indicator_mart.llm.queries import COUNTED_KINDS, personal_data_spans
from tests.llm.support import (
    make_documents,
    sort_rows,
    edge_case_rows,
    collect_sorted_rows,
    sample_dir,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+-_ ()07aé😀٣\n",
    "x@y.z",
    "1.2.3.4",
    "255",
    "256",
    "4111 1111 1111 1111",
    "+1 555 010",
    " version ",
]


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return {
            "email": True,
            "ip": kind == "ip" and all(int(part) <= 255 for part in match.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def detect_spans(text, min_score=MIN_SCORE):
    return find_spans(pa.array([text]), RECOGNIZERS, min_score)[0]


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_core_pii_spans_match_reference(text):
    assert [
        span[:3] for span in detect_spans(text) if span.kind in COUNTED_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 BIC X",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("pay GB83 WEST 1234 5698 7654 32", []),
        ("holder 111.444.777-35", [("cpf", "111.444.777-35")]),
        ("order 111.444.777-35", []),
        ("holders 111.444.777-36 and 111.111.111-11", []),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("lot 123-45-6789", []),
        ("SSN: 666-45-6789", []),
        ("Call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("rows (202) 555-0143", []),
        ("Call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("call about 4111 1111 1111 1112", []),
    ],
)
def test_validates_additional_pii_types_by_checksum_and_context(text, found):
    assert [
        (span.kind, text[span.start : span.end]) for span in detect_spans(text)
    ] == found


def test_only_nearby_context_words_affect_score():
    texts = [
        "host 10.0.0.1",
        "see 10.0.0.1",
        "version 10.0.0.1",
        "version" + " x" * 40 + " 10.0.0.1",
    ]
    assert [detect_spans(text)[0].score for text in texts] == [1.0, 0.75, 0.5, 0.75]
    assert detect_spans("version 10.0.0.1", min_score=0.6) == []


def test_scans_long_character_runs_in_linear_time():
    runs = [
        prefix + char * 500_000
        for prefix, char in [("", "a"), ("", "7"), ("+1", "("), ("q@", "b")]
    ]
    text = " ".join([*runs, "x@y.z", "0" * 5000 + "1.2.3.4"])
    start_time = time.process_time()
    assert [span.kind for span in detect_spans(text)] == ["email", "ip"]
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    pii_rows = [(None, "😀 ann@example.org", None)] * 2 + [
        (9, "x " * 500_000 + "u@10.0.0.1 and 10.0.0.2", "a")
    ]
    docs = make_documents(spark, edge_case_rows() + pii_rows, clashing=True)
    actual = sort_rows(
        (row.doc_id, [span[:3] for span in row.spans])
        for row in find_personal_data(docs).collect()
    )
    assert actual == sort_rows(
        (row[0], reference_spans(row[1] or "")) for row in edge_case_rows() + pii_rows
    )

    redacted_df = redact_personal_data(docs)
    expected_redacted = [(None, "😀 [EMAIL]", None)] * 2 + [
        (9, "x " * 500_000 + "[EMAIL] and [IP]", "a")
    ]
    assert redacted_df.columns == docs.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "source") == sort_rows(
        edge_case_rows() + expected_redacted
    )


def test_handles_empty_input(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []


def test_query_matches_reference(spark):
    def build_expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    data_dir = sample_dir("sf0.01")
    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(personal_data_spans(spark, data_dir)) == sort_rows(
        build_expected_row(*row) for row in rows
    )
