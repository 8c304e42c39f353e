"""Decode workbooks into a DataFrame of sheet rows, in parallel across files."""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from indicator_mart.functions.headers import clean_headers, has_id_headers
from indicator_mart.model import DEFAULT_LAYOUT, SheetLayout
from indicator_mart.session import shuffle_partitions
from indicator_mart.sources.ods import read_workbook

_DECODED_COLUMNS = {
    "error": "string",
    "sheet_count": "int",
    "headers": "array<string>",
    "chunk": "int",
    "rows": "array<struct<row_idx: int, cells: array<string>>>",
    "merges": "array<struct<top: int, bottom: int, left: int, right: int, text: string>>",
}
_ROWS_PER_CHUNK = 100
_CHUNKS_PER_BATCH = 100


def decode_workbooks(
    files_df: DataFrame,
    layout: SheetLayout = DEFAULT_LAYOUT,
    keys: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Decode the ``content`` of each file, identified by the ``keys`` columns, into chunks of its first sheet.

    Each chunk contains non-blank ``rows`` and the ``merges`` that overlap them. It also includes the file's
    ``sheet_count`` and raw ``headers`` to avoid a downstream join. Every file has a ``chunk`` 0, even if it
    has no rows or fails to parse with an ``error``. Each file must be parsed by a single task, so the chunks
    are then repartitioned across all tasks.
    """
    header_row, keys = layout.header_row, list(keys)
    decoded_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in _DECODED_COLUMNS.items())
    )
    schema = StructType([*files_df.select(*keys).schema, *decoded_schema])
    arrow_schema = to_arrow_schema(schema)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for key, content in zip(
                batch.select(keys).to_pylist(), batch["content"], strict=True
            ):
                workbook = read_workbook(content.as_py())
                file_metadata = (
                    *key.values(),
                    workbook.error,
                    workbook.sheet_count,
                    workbook.full_row(header_row),
                )
                for chunk_idx, rows in enumerate(workbook.chunks(_ROWS_PER_CHUNK)):
                    merges = [
                        cell
                        for cell in workbook.merges
                        if cell.top <= rows[-1][0] and cell.bottom >= rows[0][0]
                    ]
                    yield *file_metadata, chunk_idx, rows, merges

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_chunks(batches)
        while chunk_batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*chunk_batch, strict=True)), schema=arrow_schema
            )

    decoded_df = files_df.select(*keys, "content").mapInArrow(decode_partition, schema)
    return decoded_df.repartition(
        shuffle_partitions(files_df.sparkSession), *keys, "chunk"
    )


def extract_data_rows(
    decoded_df: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the rows below the header row, with the file's keys, cleaned ``headers``, ``row_idx`` and ``cells``."""
    return (
        decoded_df.withColumn("headers", clean_headers(F.col("headers")))
        .select(*_keys(decoded_df), "headers", F.inline("rows"))
        .where(F.col("row_idx") > layout.header_row)
    )


def find_file_problems(
    decoded_df: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per file, with its parse or header error in ``problem`` (null if the file is valid)."""
    header_error = f"row {layout.header_row + 1} lacks the header {layout.group_header} or {layout.indicator_header}"
    problem = F.coalesce(
        F.concat(F.lit("not a readable spreadsheet: "), "error"),
        F.when(~has_id_headers(clean_headers(F.col("headers")), layout), header_error),
    )
    return decoded_df.where(F.col("chunk") == 0).select(
        *_keys(decoded_df), problem.alias("problem")
    )


def _keys(decoded_df: DataFrame) -> list[str]:
    return [name for name in decoded_df.columns if name not in _DECODED_COLUMNS]
