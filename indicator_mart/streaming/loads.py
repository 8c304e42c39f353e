"""Streaming loads into the mart, with exactly-once semantics across restarts.

The mart itself records what has been loaded, so these jobs are stateless and need no watermark.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from indicator_mart.mart.ingest import (
    DEFAULT_OPTIONS,
    Folders,
    IngestOptions,
    load_workbooks,
)
from indicator_mart.mart.loads import load_valid_rows
from indicator_mart.mart.store import Mart
from indicator_mart.operators.checks import validate_rows
from indicator_mart.sources import raw_files
from indicator_mart.sources.workbooks import decode_workbooks
from indicator_mart.streaming.triggers import foreach_batch, trigger_id


@dataclass(frozen=True)
class FolderWatch:
    """A streaming job with a ``look`` callback that scans for files Spark's file source cannot detect."""

    writer: DataStreamWriter
    look: Callable[[], None]

    def trigger(self, **trigger_options) -> "FolderWatch":
        """Return a copy with the given trigger. See ``DataStreamWriter.trigger``."""
        return replace(self, writer=self.writer.trigger(**trigger_options))

    def start(self) -> StreamingQuery:
        """Scan for skipped files once, then start the query."""
        self.look()
        return self.writer.start()

    def run(self, seconds: int) -> None:
        """Scan for and load files at an interval of ``seconds``, until the query is stopped or fails."""
        query = self.trigger(processingTime=f"{seconds} seconds").start()
        while not query.awaitTermination(seconds):
            self.look()


def watch_workbooks(
    mart: Mart,
    folders: Folders,
    checkpoint_dir: str,
    options: IngestOptions = DEFAULT_OPTIONS,
    files_per_trigger: int = 100_000,
    foreign_files: bool = True,
) -> FolderWatch:
    """Load each ``<service><year>.ods`` that lands in the raw directory as one batch, and log the outcome.

    Set ``foreign_files=False`` to skip the extra directory scan if only this library writes there.
    """
    # Replace mode makes replayed micro-batches idempotent.
    options = replace(options, on_loaded="replace")

    def load_micro_batch(decoded_df: DataFrame, epoch: int) -> None:
        load_workbooks(
            mart, decoded_df, folders, options, trigger_id(checkpoint_dir, epoch)
        )

    files_df = raw_files.stream_workbook_files(
        mart.spark, folders.raw, files_per_trigger
    )
    decoded_df = decode_workbooks(
        files_df.filter(raw_files.is_batch_file_name(F.col("file_name"))),
        options.layout,
    )
    scan_files = (
        partial(raw_files.note_foreign_workbooks, mart.spark, folders.raw)
        if foreign_files
        else lambda: None
    )
    return FolderWatch(
        foreach_batch(decoded_df, load_micro_batch, checkpoint_dir), scan_files
    )


def load_row_stream(
    mart: Mart, long_df: DataFrame, checkpoint_dir: str
) -> DataStreamWriter:
    """Load a stream of long-format rows as one fact per distinct valid row, and quarantine invalid rows."""

    def load_micro_batch(validated_df: DataFrame, epoch: int) -> None:
        load_valid_rows(
            mart, validated_df, "distinct", trigger_id(checkpoint_dir, epoch)
        )

    return foreach_batch(validate_rows(long_df), load_micro_batch, checkpoint_dir)
