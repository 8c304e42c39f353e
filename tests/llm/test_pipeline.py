"""Tests for each corpus pipeline stage, using synthetic cases and edge-case rows."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, run, run_with_checkpoints
from indicator_mart.llm.corpus import read_corpus_table
from indicator_mart.workspace import materialize
from tests.llm.support import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    collect_sorted_rows,
    sample_dir,
)


def test_stages_filter_deduplicate_mix_and_pack_documents(spark):
    data_dir = sample_dir("sf0.01")
    labeled_df = read_corpus_table(spark, data_dir, "documents").join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    text_by_excerpt = {
        row.text[200:400]: row.text
        for row in labeled_df.filter("quality = 1 AND n_chars > 3000").collect()
    }
    texts = [text_by_excerpt[excerpt] for excerpt in sorted(text_by_excerpt)[:20]]
    rows = [
        (doc_id, text, "b" if doc_id < 5 else "a") for doc_id, text in enumerate(texts)
    ]
    rows += [(100, "Buy " * 400), (101, texts[0].upper().replace(" ", "!! "))]
    rows += [
        (200, texts[1]),
        (201, texts[2].replace(" ", "  ", 5)),
        (300, apply_random_edits(texts[3], 0, 2)),
    ]

    docs, id_counts = make_documents(spark, rows), {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        id_counts[name] = Counter(
            row.doc_id
            for row in (
                docs.filter("start = 0") if name == "packing" else docs
            ).collect()
        )
    clean_ids = Counter(range(20))
    assert id_counts["quality"] == clean_ids + Counter([200, 201, 300])
    assert id_counts["exact_dedup"] == clean_ids + Counter([300])
    assert id_counts["near_dedup"] == clean_ids
    assert (
        min(id_counts["mixing"][doc_id] for doc_id in range(5)) >= 2
        and len(id_counts["mixing"]) < 20
    )
    assert id_counts["packing"] == id_counts["mixing"]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_column_name_collisions_and_empty_input(
    spark, name, stage, rows
):
    docs = make_documents(spark, rows, clashing=True)
    result = materialize(stage(spark, docs, sample_dir("sf0.001")))
    if name == "packing":
        assert collect_sorted_rows(
            result.filter("start = 0"), "doc_id"
        ) == collect_sorted_rows(docs, "doc_id")
    else:
        assert result.dtypes == docs.dtypes
        assert set(collect_sorted_rows(result)) <= set(collect_sorted_rows(docs))
        assert result.isEmpty() == (not rows)


def test_full_run_packs_each_text_under_a_single_doc_id(spark):
    data_dir = sample_dir("sf0.001")
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    packed_counts = Counter(
        row.doc_id for row in run(spark, data_dir).filter("start = 0").collect()
    )
    assert (
        len({texts[doc_id] for doc_id in packed_counts})
        == len(packed_counts)
        > len(texts) / 3
    )
    assert max(packed_counts.values()) <= 3


def test_resume_from_checkpoint_reruns_only_failed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name, predicate):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(predicate)

        return name, apply

    data_dir = sample_dir("sf0.001")
    is_even = F.col("doc_id") % 2 == 0
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_stage("even", is_even),
            make_stage("all", F.raise_error("stop").isNull()),
        ],
    )
    with pytest.raises(SparkRuntimeException, match="stop"):
        run_with_checkpoints(spark, data_dir, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("even", is_even), make_stage("all", F.lit(True))],
    )
    expected = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents").filter(is_even)
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(run_with_checkpoints(spark, data_dir, str(tmp_path)))
            == expected
        )
    assert started_stages == ["even", "all", "all"]
