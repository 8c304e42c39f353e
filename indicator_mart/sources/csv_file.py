"""File naming and writing for CSV snapshots. Runs on the executors."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.csv import WriteOptions, write_csv

from indicator_mart.sources.transfer import Folder

_PLAIN_KEY = re.compile(r"[A-Za-z0-9][\w-]{0,79}", re.ASCII)


def serialize_csv_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str], columns: list[str]
) -> Iterator[pa.RecordBatch]:
    """Collapse consecutive rows for the same output file into one row, with their CSV lines in ``_text``."""
    for batch in filter(len, batches):
        file_keys = batch.select([*keys, "_part", "_parts"])
        sink = pa.BufferOutputStream()
        write_csv(batch.select(columns), sink, WriteOptions(include_header=False))
        text = sink.getvalue()
        run_offsets = _run_offsets(file_keys)
        byte_offsets = pa.py_buffer(_line_offsets(text)[run_offsets])
        csv_chunks = pa.Array.from_buffers(
            pa.large_binary(), len(run_offsets) - 1, [None, byte_offsets, text]
        )
        yield file_keys.take(run_offsets[:-1]).append_column(
            "_text", csv_chunks.cast(pa.binary())
        )


def save_files(
    folder: Folder,
    batches: Iterable[pa.RecordBatch],
    keys: list[str],
    columns: list[str],
) -> None:
    """Write the output of ``serialize_csv_batches`` to CSV files, overwriting any previous versions.

    The input must be sorted by ``keys`` and ``_part``. A snapshot has ``_parts`` files; extra parts left by
    an earlier snapshot are truncated to the header. Rows without ``_text`` are placeholders that ensure
    their file is written.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for (*key, part, part_count), chunks in groupby(
        rows, itemgetter(*keys, "_part", "_parts")
    ):
        _write(
            folder,
            file_name(key, part),
            columns,
            (chunk["_text"] for chunk in chunks if chunk["_text"]),
        )
        while part >= part_count and folder.holds(file_name(key, part + 1)):
            part += 1
            _write(folder, file_name(key, part), columns, [])


def file_name(key: Sequence, part: int = 1) -> str:
    """Build a file name such as ``MOVEL.2015.csv``. Path-unsafe keys are sanitized and kept unique by a hash prefix."""
    key_values = [str(value) for value in key]
    stem = ".".join(key_values)
    if not all(map(_PLAIN_KEY.fullmatch, key_values)):
        digest = hashlib.sha256(repr(key_values).encode()).hexdigest()[:32]
        stem = digest + "." + re.sub(r"[^\w.-]", "_", stem, flags=re.ASCII)[:80]
    return f"{stem}.csv" if part == 1 else f"{stem}.part{part}.csv"


def _run_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the row count."""
    changes = reduce(
        pc.or_, [pc.not_equal(column[1:], column[:-1]) for column in batch.columns]
    ).fill_null(True)
    return np.flatnonzero(np.r_[True, changes.to_numpy(zero_copy_only=False), True])


def _line_offsets(text: pa.Buffer) -> np.ndarray:
    """Return the start offset of each CSV record, followed by the end offset of the last one.

    A newline preceded by an odd number of quotes is inside a quoted field and does not end a record.
    """
    byte_values = np.frombuffer(text, np.uint8)
    newlines = np.flatnonzero(byte_values == ord("\n"))
    quotes = np.flatnonzero(byte_values == ord('"'))
    return np.r_[0, newlines[np.searchsorted(quotes, newlines) % 2 == 0] + 1]


def _write(
    folder: Folder, name: str, columns: list[str], chunks: Iterable[bytes]
) -> None:
    with folder.writing(name) as stream:
        stream.write((",".join(columns) + "\n").encode("utf-8-sig"))
        for chunk in chunks:
            stream.write(chunk)
