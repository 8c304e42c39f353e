"""Sort-based exact deduplication.

Normalized texts are range-partitioned on sampled boundaries, Spark's external sort makes equal texts
adjacent, and a scan compares each text in full with the previous one. Equality never relies on a hash.

The partition key (splitter) is a text's prefix, its digest and an id. This keeps the sample small regardless
of text length and spreads large duplicate groups over several partitions. Only the runs at a partition's two
boundaries can be split, and those are merged by comparing their full text again.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from indicator_mart.llm.batches import text_slices
from indicator_mart.llm.corpus import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from indicator_mart.llm.scratch import scratch_space

SPLITTER_BYTES = 64

# One row per document, plus a summary row with ``end_content`` and ``end_size`` per partition boundary run.
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "doc_order": pa.int64(),
        "text_key": pa.int64(),
        "digest": pa.binary(),
        "run": pa.int64(),
        "first_id": pa.int64(),
        "is_first": pa.bool_(),
        "end_content": pa.binary(),
        "end_size": pa.int64(),
    }
)


@dataclass
class _Run:
    number: int
    first_id: int | None
    content: bytes
    splitter: tuple[bytes, bytes]
    size: int = 0


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. The pattern skips spaces that are already single."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns and original text."""
    return select_documents_by_key(docs, find_exact_duplicates(docs).where("kept"))


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) and ``DOCUMENT_KEY`` for each row of ``docs``.

    Texts are duplicates if they are identical after ``normalize_whitespace``, whatever their length. Case and
    leading or trailing spaces are significant. Null and empty texts form one group. Exactly one row per group
    is kept, even if that row is duplicated. It has the smallest id, which is null only if all ids are null.
    """
    rows = docs.select(
        document_id(),
        *document_key(),
        normalize_whitespace(text_or_empty()).cast("binary").alias("content"),
    )
    with scratch_space(docs.sparkSession) as persist_result:
        scanned = persist_result(
            rows.withColumn("digest", F.unhex(F.sha2("content", 256)))
            .repartitionByRange(
                F.substring("content", 1, SPLITTER_BYTES), "digest", "doc_order"
            )
            .sortWithinPartitions("content", F.asc_nulls_last("doc_id"), "text_key")
            .mapInArrow(_scan_range, from_arrow_schema(_SCAN_SCHEMA))
        )

    boundary_runs = (
        scanned.where(F.col("end_size").isNotNull())
        .groupBy("end_content")
        .agg(
            F.collect_list("run").alias("runs"),
            F.min("run").alias("joined_run"),
            F.min("first_id").alias("joined_id"),
            F.sum("end_size").alias("joined_size"),
        )
        .select(
            F.explode("runs").alias("run"), "joined_run", "joined_id", "joined_size"
        )
    )
    return (
        scanned.where(F.col("end_size").isNull())
        .join(boundary_runs, "run", "left")
        .select(
            "doc_id",
            F.coalesce("joined_id", "first_id").alias("keep_id"),
            F.coalesce(
                "joined_size", F.count("*").over(Window.partitionBy("run"))
            ).alias("group_size"),
            (
                F.col("is_first") & (F.coalesce("joined_run", "run") == F.col("run"))
            ).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            *DOCUMENT_KEY,
        )
    )


def _scan_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of equal texts in a sorted partition, retaining only three texts between batches."""
    run_id = TaskContext.get().partitionId() << 36
    current_run = min_run = max_run = None
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["content"])
    ):
        run_metadata = []
        for doc_id, content, digest in zip(
            *batch.select(["doc_id", "content", "digest"]).to_pydict().values()
        ):
            if current_run is None or content != current_run.content:
                run_id += 1
                current_run = _Run(
                    run_id, doc_id, content, (content[:SPLITTER_BYTES], digest)
                )
                min_run = (
                    current_run
                    if min_run is None or current_run.splitter < min_run.splitter
                    else min_run
                )
                max_run = (
                    current_run
                    if max_run is None or current_run.splitter > max_run.splitter
                    else max_run
                )
            run_metadata.append(
                (
                    current_run.number,
                    current_run.first_id,
                    current_run.size == 0,
                    None,
                    None,
                )
            )
            current_run.size += 1
        passthrough_cols = batch.select(["doc_id", *DOCUMENT_KEY, "digest"]).columns
        yield pa.record_batch(
            [*passthrough_cols, *map(list, zip(*run_metadata))], schema=_SCAN_SCHEMA
        )

    boundary_runs = (
        []
        if current_run is None
        else [min_run] if min_run is max_run else [min_run, max_run]
    )
    rows = [
        dict(
            run=run.number,
            first_id=run.first_id,
            end_content=run.content,
            end_size=run.size,
        )
        for run in boundary_runs
    ]
    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
