"""Test exact deduplication against the reference SQL."""

import random

import duckdb
import pytest

from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from indicator_mart.llm.queries import exact_duplicates
from indicator_mart.llm.queries_sql import EXACT_DUPLICATES
from indicator_mart.session import clone_session
from tests.llm.support import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted_rows,
    sample_dir,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def run_reference_sql(docs_df):
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    return sort_rows(connection.sql(EXACT_DUPLICATES).fetchall())


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a b",
        "a\tb",
        "a \r\n\x0b\x0c b",
        "a  b",
        " a b",
        "\na b",
        "a b ",
        "A b",
        "a\xa0b",
        "a\x1cb",
        "ab",
    ]
    actual = (
        find_exact_duplicates(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in actual] == [0, 0, 0, 0, 4, 4, 6, 7, 8, 9, 10]


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_merges_groups_that_span_range_partitions(spark, ranges):
    settings = {
        "spark.sql.shuffle.partitions": str(ranges),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    prefix = generate_text(1, 40)
    rng = random.Random(0)
    texts = (
        [f"{prefix} hot"] * 200
        + [f"{prefix} {rng.randrange(40)}" for _ in range(300)]
        + [None, ""] * 30
    )
    ids = [
        None if doc_id % 9 == 0 else doc_id
        for doc_id in rng.sample(range(5000), len(texts))
    ]
    docs_df = make_documents(clone_session(spark, settings), zip(ids, texts))
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), *COLUMNS
    ) == run_reference_sql(docs_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = make_documents(spark, edge_case_rows(), clashing=True)
    assert collect_sorted_rows(
        find_exact_duplicates(docs_df), *COLUMNS
    ) == run_reference_sql(docs_df)
    deduplicated_df = drop_exact_duplicates(docs_df)
    dropped_indices = {1, 4, 7, 9}
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "source"
    ) == sort_rows(
        r for i, r in enumerate(edge_case_rows()) if i not in dropped_indices
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark):
    corpus_dir = sample_dir("sf0.01")
    assert collect_sorted_rows(
        exact_duplicates(spark, corpus_dir)
    ) == run_reference_sql(read_corpus_table(spark, corpus_dir, "documents"))
