"""Exact substring deduplication: remove passages seen earlier in the corpus using column-wise suffix sorting.

Column-wise construction costs the size of a collection times its longest string, and each collection is
processed by a single task. Spark therefore first reshapes the corpus into many collections of short strings:

1. Split texts into segments, the runs of windows that share an anchor. Equal windows have equal anchors.
2. Count anchors. A segment whose anchor occurs once cannot contain a duplicate and is not shuffled.
3. Partition the remaining segments by anchor. Tasks build the BWT and LCP array of each collection to find
   the windows that have an earlier occurrence.
4. Salt skewed anchors across several collections. The first occurrences in each collection go through the
   same steps again, with each window as its own anchor, until no anchor is skewed.

Hashes only determine where bytes are compared, so the result is exact.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from indicator_mart.llm.batches import as_lists, run_starts, text_slices
from indicator_mart.llm.corpus import (
    DOCUMENT_KEY,
    document_id,
    document_key,
    text_or_empty,
)
from indicator_mart.llm.scratch import scratch_space
from indicator_mart.llm.windows import (
    Segments,
    anchored_segments,
    merge_spans,
    repeated_windows,
)
from indicator_mart.operators.skew import salted_join
from indicator_mart.session import shuffle_partitions
from indicator_mart.sources.transfer import open_storage
from indicator_mart.workspace import absolute_uri, materialize, scratch_folder

# A passage is a whole document in the first pass, and a run of unresolved windows in later passes.
_PASSAGE_KEY = [*DOCUMENT_KEY, "start"]
# A span with null ``text`` is a confirmed duplicate. One with ``text`` is still unresolved.
_SPAN_SCHEMA = pa.schema(
    {**dict.fromkeys([*_PASSAGE_KEY, "end"], pa.int64()), "text": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_SPAN_SCHEMA,
        *[(name, pa.int64()) for name in ("anchor", "anchor_offset", "lanes")],
    ]
)
_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class SubstringDedupOptions:
    """Duplicates are detected in windows of ``window`` bytes. The other options only affect performance.

    Longer anchors match by chance less often but produce more segments. An anchor with more than
    ``lane_segments`` segments is skewed and is split across salt buckets (lanes). A collection ends at the
    next anchor boundary once it has ``collection_segments`` segments.
    """

    window: int = 100
    anchor_bytes: int = 32
    lane_segments: int = 1024
    collection_segments: int = 16_384

    def __post_init__(self) -> None:
        if not 8 <= self.anchor_bytes <= self.window or self.lane_segments < 2:
            raise ValueError(
                "An anchor takes from 8 bytes to a whole window, and a lane at least 2 segments."
            )

    def segments(self, text: bytes, level: int) -> Segments:
        """Split a passage into segments for pass ``level``."""
        return anchored_segments(
            text, self.window, self.window if level else self.anchor_bytes, seed=level
        )


def remove_repeated_passages(
    docs: DataFrame, options: SubstringDedupOptions = SubstringDedupOptions()
) -> DataFrame:
    """Remove duplicate passages, returning one (doc_id, n_bytes, kept, spans) row per row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a window that also occurs earlier: in a document with
    a smaller id, or earlier in the same document, including overlaps. Windows are compared on the original
    input and never cross documents. ``spans`` holds the maximal removed ranges. ``kept`` holds the remaining
    text as bytes, since a span boundary can fall inside a character.

    Null texts, empty texts and texts shorter than a window have nothing removed. Null ids sort last. Duplicate
    rows count as one document and get the same result; different texts with the same id are ordered by hash.
    """
    texts = docs.select(
        document_id(), *document_key(), text_or_empty().cast("binary").alias("text")
    )
    with scratch_space(docs.sparkSession) as persist_result:
        passages = texts.where(F.length("text") >= options.window).withColumn(
            "start", F.lit(0).cast("long")
        )
        duplicate_spans = []
        for level in count():
            classified = _classify_windows(
                passages.select(*_PASSAGE_KEY, "text"), options, level
            )
            duplicate_spans.append(classified.where(F.col("text").isNull()))
            passages = classified.where(F.col("text").isNotNull())
            if passages.isEmpty():
                break
        spans_by_document = reduce(DataFrame.union, duplicate_spans).groupBy(
            *DOCUMENT_KEY
        )
        spans_to_remove = persist_result(
            spans_by_document.agg(
                F.collect_list("start").alias("starts"),
                F.collect_list("end").alias("ends"),
            )
        )

    result_col = F.arrow_udf(_remove_spans, from_arrow_type(_RESULT_TYPE))(
        "text", "starts", "ends"
    )
    return (
        texts.join(spans_to_remove, DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            result_col.alias("outcome"),
        )
        .select("doc_id", "n_bytes", "outcome.*")
    )


def _classify_windows(
    passages: DataFrame, options: SubstringDedupOptions, level: int
) -> DataFrame:
    """Run one pass and return materialized spans: duplicates, and those left unresolved by skewed anchors."""
    spark = passages.sparkSession
    with scratch_space(spark) as persist_result:
        shared_anchors = _shared_anchors(passages, options, level)
        segments = (
            passages.join(shared_anchors, _PASSAGE_KEY)
            .dropDuplicates(_PASSAGE_KEY)
            .mapInArrow(
                partial(_split_into_segments, options, level),
                from_arrow_schema(_SEGMENT_SCHEMA),
            )
        )
        salt = F.pmod(F.xxhash64(*_PASSAGE_KEY), F.col("lanes"))
        search = partial(
            _search_collections,
            options,
            absolute_uri(spark, scratch_folder(spark, "suffixes")),
        )
        return persist_result(
            segments.withColumn("anchor", F.xxhash64("anchor", salt))
            .repartition(shuffle_partitions(spark), "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(search, from_arrow_schema(_SPAN_SCHEMA))
        )


def _shared_anchors(
    passages: DataFrame, options: SubstringDedupOptions, level: int
) -> DataFrame:
    """Return each passage's non-unique ``anchors`` with their salt bucket counts, omitting passages with none."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[part] for batch in batches for part in text_slices(batch["text"])
        ):
            anchors_per_passage = (
                options.segments(text, level).anchors
                for text in batch["text"].to_pylist()
            )
            anchors, counts = zip(
                *(
                    np.unique(anchors, return_counts=True)
                    for anchors in anchors_per_passage
                )
            )
            sizes = np.array([len(distinct_anchors) for distinct_anchors in anchors])
            pairs = pa.StructArray.from_arrays(
                [np.concatenate(anchors), np.concatenate(counts)], ["anchor", "count"]
            )
            yield batch.select(_PASSAGE_KEY).append_column(
                "anchors", as_lists(pairs, sizes)
            )

    with scratch_space(passages.sparkSession) as persist_result:
        schema = "doc_order long, text_key long, start long, anchors array<struct<anchor: long, count: long>>"
        anchors = materialize(passages.mapInArrow(count_anchors, schema)).select(
            *_PASSAGE_KEY, F.inline("anchors")
        )
        totals = materialize(
            anchors.groupBy("anchor")
            .agg(F.sum("count").alias("count"))
            .where(F.col("count") > 1)
        )
        shared_anchors = salted_join(
            anchors.drop("count"),
            totals,
            ["anchor"],
            spread_by=_PASSAGE_KEY,
            counts=totals,
        )
        num_salts = F.ceil(F.col("count") / options.lane_segments).alias("lanes")
        return persist_result(
            shared_anchors.groupBy(*_PASSAGE_KEY).agg(
                F.collect_list(F.struct("anchor", num_salts)).alias("anchors")
            )
        )


def _split_into_segments(
    options: SubstringDedupOptions, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[part] for batch in batches for part in text_slices(batch["text"])
    ):
        passages = zip(batch["text"].to_pylist(), batch["anchors"])
        parts = [
            _shared_segments(text, anchors.values, options, level)
            for text, anchors in passages
        ]
        row_indices = np.repeat(np.arange(len(parts)), [len(part[0]) for part in parts])
        starts, ends, texts, *anchor_columns = map(np.concatenate, zip(*parts))
        yield pa.record_batch(
            [
                *_build_span_batch(batch, row_indices, starts, ends, texts).columns,
                *anchor_columns,
            ],
            schema=_SEGMENT_SCHEMA,
        )


def _shared_segments(
    text: bytes,
    shared_anchors: pa.StructArray,
    options: SubstringDedupOptions,
    level: int,
) -> list[np.ndarray]:
    """Return the start, end, text, anchor, anchor_offset and lanes columns for segments with a shared anchor.

    Periodic text produces a segment per repetition. Only the first of a passage's identical segments is
    shuffled with its bytes. The rest are known duplicates, emitted as null-text spans and salted individually.
    """
    starts, positions, anchors = options.segments(text, level)
    ends = np.append(starts[1:] + options.window - 1, len(text))
    shared_hashes = shared_anchors.field("anchor").to_numpy()
    num_salts = shared_anchors.field("lanes").to_numpy()
    order = np.argsort(shared_hashes)
    matches = order[
        np.searchsorted(shared_hashes, anchors, sorter=order) % len(shared_hashes)
    ]
    matched_rows = np.flatnonzero(shared_hashes[matches] == anchors)

    first_row_by_text: dict[bytes, int] = {}
    for row, start, end in zip(
        matched_rows.tolist(),
        starts[matched_rows].tolist(),
        ends[matched_rows].tolist(),
    ):
        first_row_by_text.setdefault(text[start:end], row)
    first_rows = np.fromiter(first_row_by_text.values(), np.int64)
    anchor_columns = [
        anchors[first_rows],
        positions[first_rows] - starts[first_rows],
        num_salts[matches[first_rows]],
    ]
    columns = [
        starts[first_rows],
        ends[first_rows],
        np.fromiter(first_row_by_text, object),
        *anchor_columns,
    ]
    if len(first_rows) == len(matched_rows):
        return columns
    duplicate_rows = np.setdiff1d(matched_rows, first_rows, assume_unique=True)
    starts, ends = merge_spans(starts[duplicate_rows], ends[duplicate_rows])
    duplicate_columns = [
        starts,
        ends,
        *(
            np.full(len(starts), value)
            for value in (None, 0, 0, np.iinfo(np.int64).max)
        ),
    ]
    return list(map(np.concatenate, zip(columns, duplicate_columns)))


def _search_collections(
    options: SubstringDedupOptions, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate and unresolved spans. Each task attempt uses its own directory, so retries are safe."""
    filesystem, folder = open_storage(f"{folder_uri}/{uuid.uuid4().hex}")
    for rows in _batch_by_anchor(batches, options.collection_segments):
        yield rows.filter(rows["text"].is_null()).select(_SPAN_SCHEMA.names).cast(
            _SPAN_SCHEMA
        )
        rows = rows.filter(rows["text"].is_valid()).sort_by(
            [(name, "ascending") for name in _PASSAGE_KEY]
        )
        if not rows.num_rows:
            continue
        filesystem.create_dir(folder)
        runs = repeated_windows(
            rows["text"],
            rows["anchor_offset"].to_numpy(),
            options.window,
            filesystem,
            folder,
        )
        filesystem.delete_dir(folder)

        should_emit = runs[3] | (rows["lanes"].to_numpy()[runs[0]] > 1)
        row_indices, starts, window_counts, is_duplicate = (
            column[should_emit] for column in runs
        )
        ends = starts + window_counts + options.window - 1
        texts = np.full(len(row_indices), None)
        for run, text in zip(
            np.flatnonzero(~is_duplicate),
            rows["text"].take(row_indices[~is_duplicate]).to_pylist(),
        ):
            texts[run] = text[starts[run] : ends[run]]
        yield _build_span_batch(rows, row_indices, starts, ends, texts)


def _batch_by_anchor(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor, splitting at the first anchor boundary after every ``target_rows`` rows."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while (
            len(
                boundaries := run_starts(buffer["anchor"].to_numpy()[target_rows - 1 :])
            )
            > 1
        ):
            split_index = target_rows - 1 + boundaries[1]
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer is not None:
        yield buffer


def _build_span_batch(
    passages: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: np.ndarray,
) -> pa.RecordBatch:
    """Build spans for the ``passages`` at ``row_indices``, with offsets relative to the start of the document."""
    *key, base = (passages[name].to_numpy()[row_indices] for name in _PASSAGE_KEY)
    return pa.record_batch(
        [*key, base + starts, base + ends, pa.array(texts, pa.binary())],
        schema=_SPAN_SCHEMA,
    )


def _remove_spans(
    texts: pa.Array, all_starts: pa.Array, all_ends: pa.Array
) -> pa.Array:
    def remove_from_text(
        text: bytes, starts: pa.Array | None, ends: pa.Array | None
    ) -> tuple[bytes, list[tuple[int, int]]]:
        if starts is None:
            return text, []
        starts, ends = (
            column.tolist()
            for column in merge_spans(starts.to_numpy(), ends.to_numpy())
        )
        remaining_text = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        return remaining_text, list(zip(starts, ends))

    rows = zip(texts, all_starts, all_ends)
    return pa.array(
        (
            remove_from_text(text.as_py(), starts.values, ends.values)
            for text, starts, ends in rows
        ),
        _RESULT_TYPE,
    )
