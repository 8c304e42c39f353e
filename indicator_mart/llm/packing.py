"""Pack tokenized documents into training sequences using best-fit decreasing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than
the context window are split, into full-window chunks plus a remainder. Chunks are hash-partitioned into
pools of a fixed target size. Each pool is streamed through one task in descending order of chunk length,
and a segment tree over the remaining capacities finds the best-fit open window for each chunk.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from indicator_mart.llm.batches import (
    lengths_to_offsets,
    sorted_groups,
    expand_ranges,
    text_slices,
)
from indicator_mart.llm.corpus import document_id, text_or_empty
from indicator_mart.llm.search_trees import WindowSegmentTree
from indicator_mart.llm.tokens import TextEncoder
from indicator_mart.session import shuffle_partitions

_CHUNK_COLUMNS = ["doc_id", "start", "length", "doc_tokens"]
_TOKEN_ID_BYTES = 4
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingOptions:
    """Options for tokenization and sequence packing.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver, and ``end_id`` is appended to every
    document. See ``TextEncoder`` for ``by_word``. Each pool leaves about one window unfilled, so
    ``pool_documents`` trades padding overhead against task size.
    """

    tokenizer_file: str
    end_id: int
    window: int = 4096
    by_word: bool = False
    pool_documents: int = 8192


def pack_documents(
    docs: DataFrame, options: PackingOptions, carry: Sequence[Column | str] = ("ids",)
) -> DataFrame:
    """Return one row per chunk: doc_id, start, length, doc_tokens, the ``carry`` columns, sequence_id and offset.

    ``carry`` is evaluated before the shuffle from ``ids``, the chunk's token IDs as little-endian uint32.
    Sequence IDs are unique but not consecutive; chunks within a sequence are contiguous. Ties on length are
    broken by doc_id and start.

    Empty or null text yields one chunk containing only the end token. Duplicate rows are each packed, and
    a null doc_id is preserved on its chunks.
    """
    num_pools = max(1, -(-docs.count() // options.pool_documents))
    chunks_df = _tokenize_and_chunk(docs, options).select(*_CHUNK_COLUMNS, *carry)
    schema = StructType(
        [*chunks_df.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_batches in sorted_groups(batches, ["pool"]):
            packer = BestFitPacker(options.window)
            for batch in pool_batches:
                window_ids, offsets = np.array(
                    [packer.place(length) for length in batch["length"].to_pylist()]
                ).T
                sequence_ids = (
                    batch["pool"].to_numpy().astype(np.int64) << 32
                ) + window_ids
                yield pa.record_batch(
                    [*batch.drop_columns("pool").columns, sequence_ids, offsets],
                    schema.names,
                )

    return (
        chunks_df.withColumn("pool", F.pmod(F.hash(*_CHUNK_COLUMNS), F.lit(num_pools)))
        .repartitionById(min(num_pools, shuffle_partitions(docs.sparkSession)), "pool")
        .sortWithinPartitions("pool", F.desc("length"), *chunks_df.columns)
        .mapInArrow(pack_partition, schema)
    )


def assemble_sequences(chunks_df: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into rows of (sequence_id, length, doc_ids, offsets, ids).

    ``ids`` is padded to ``window`` unless ``length`` is a power of two, which can be batched without padding.
    """
    length = F.col("length")
    padded_bytes = (
        F.when(F.bit_count(length) == 1, length).otherwise(window) * _TOKEN_ID_BYTES
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return (
        chunks_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(
                ids,
                padded_bytes.cast("int"),
                F.lit(pad_id.to_bytes(_TOKEN_ID_BYTES, "little")),
            ).alias("ids"),
        )
    )


class BestFitPacker:
    """Assigns each chunk to the fullest open window that fits it, opening a new window if none does."""

    def __init__(self, window: int):
        self._window = window
        self._open = WindowSegmentTree(window)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return its window ID and its offset within that window."""
        free_space, window_id = self._open.take_tightest(length) or (
            self._window,
            self._opened,
        )
        self._opened = max(self._opened, window_id + 1)
        self._open.add(free_space - length, window_id)
        return window_id, self._window - free_space


def _tokenize_and_chunk(docs: DataFrame, options: PackingOptions) -> DataFrame:
    # Python workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    tokenizer_json = Path(options.tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_cache = tokenizer_broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = TextEncoder(
                worker_cache["definition"], options.by_word
            )
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"], _SLICE_BYTES)
        ):
            encoded = worker_cache["encoder"].encode(batch["text"])
            bounds = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.flatten().to_numpy(), bounds[1:], options.end_id)
            doc_tokens = np.diff(bounds) + 1
            chunk_counts = -(-doc_tokens // options.window)
            doc_indices = np.repeat(np.arange(batch.num_rows), chunk_counts)
            starts = (
                expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
                * options.window
            )
            lengths = np.minimum(doc_tokens[doc_indices] - starts, options.window)
            offsets = (lengths_to_offsets(lengths) * _TOKEN_ID_BYTES).astype(np.int32)
            chunks = pa.Array.from_buffers(
                pa.binary(),
                len(lengths),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                doc_tokens[doc_indices],
                chunks,
            ]
            yield pa.record_batch(columns, [*_CHUNK_COLUMNS, "ids"])
        pa.default_memory_pool().release_unused()

    texts_df = docs.select(document_id(), text_or_empty())
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )
