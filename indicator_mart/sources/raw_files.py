"""Read and write the raw directory, which stores immutable source files under their original names.

Spark's file readers skip empty files and names that start with ``_`` or ``.``. Such files get a marker in a
subdirectory when they land and are read by name, so only Spark needs to list the directory.
"""

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from indicator_mart.session import (
    SMALL_FILE_SETTINGS,
    clone_session,
    shuffle_partitions,
)
from indicator_mart.sources.transfer import (
    VERSION_SEPARATOR,
    SKIPPED_FILE_MARKERS,
    Folder,
)
from indicator_mart.workspace import absolute_uri, make_folder, force_evaluation

WORKBOOK_SUFFIX = ".ods"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_BATCH_FILE_NAME = r"(?s)\A(.*)(\d{4})\.ods\z"
_BATCH_BYTES = 16 * 2**20


def workbook_name(service: Column, year: Column) -> Column:
    """Build the file name of a batch's workbook."""
    return F.concat(service, year.cast("string"), F.lit(WORKBOOK_SUFFIX))


def workbook_stem(file_name: Column) -> Column:
    """Return a workbook's file name without its extension."""
    return F.left(file_name, F.length(file_name) - len(WORKBOOK_SUFFIX))


def is_workbook(file_name: Column) -> Column:
    """Check for the workbook extension, which excludes files such as backups and partial downloads."""
    return file_name.endswith(WORKBOOK_SUFFIX)


def is_batch_file_name(file_name: Column) -> Column:
    """Check whether a file name matches the ``workbook_name`` format."""
    return file_name.rlike(_BATCH_FILE_NAME)


def with_batch(df: DataFrame) -> DataFrame:
    """Add ``service`` and ``source_year`` parsed from ``file_name``, ignoring any version suffix."""
    base_name = F.regexp_replace(
        "file_name", rf"{re.escape(VERSION_SEPARATOR)}\d+\z", ""
    )
    service_length = F.length(base_name) - 4 - len(WORKBOOK_SUFFIX)
    return df.withColumns(
        {
            "service": F.left(base_name, service_length),
            "source_year": F.substring(base_name, service_length + 1, 4).try_cast(
                "int"
            ),
        }
    )


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by file name for full parallelism. The rows are so small that Spark would otherwise use few tasks."""
    return files_df.repartition(shuffle_partitions(files_df.sparkSession), "file_name")


def land_files(files_df: DataFrame, raw_dir: str) -> None:
    """Write (file_name, content) rows as files, skipping any that already exist."""
    make_folder(files_df.sparkSession, raw_dir)
    uri = absolute_uri(files_df.sparkSession, raw_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"], strict=True):
                folder.add(name.as_py(), content.as_py())
            yield batch.select(["file_name"])

    force_evaluation(
        files_df.select("file_name", "content").mapInArrow(
            write_partition, "file_name string"
        )
    )


def read_named_files(names_df: DataFrame, raw_dir: str) -> DataFrame:
    """Read the files in the ``file_name`` column as (file_name, content), without listing the directory."""
    uri = absolute_uri(names_df.sparkSession, raw_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for batch in batches:
            files, buffered_bytes = [], 0
            for row_number, name in enumerate(batch["file_name"].to_pylist(), start=1):
                files.append({"file_name": name, "content": folder.read(name)})
                buffered_bytes += len(files[-1]["content"])
                if buffered_bytes >= _BATCH_BYTES or row_number == batch.num_rows:
                    yield pa.RecordBatch.from_pylist(files)
                    files, buffered_bytes = [], 0

    return repartition_files(names_df.select("file_name")).mapInArrow(
        read_partition, "file_name string, content binary"
    )


def read_workbook_files(
    spark: SparkSession, raw_dir: str, foreign_files: bool = True
) -> DataFrame:
    """Read all workbooks in a directory as (file_name, content).

    Set ``foreign_files=False`` if only this library writes to the directory.
    """
    if foreign_files:
        note_foreign_workbooks(spark, raw_dir)
    return _load_workbook_files(lambda: spark.read, spark, raw_dir)


def stream_workbook_files(
    spark: SparkSession, raw_dir: str, files_per_trigger: int
) -> DataFrame:
    """Read the workbooks arriving in a directory as a stream of (file_name, content)."""
    # Each micro-batch lists its files again, by default with one task per file.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        )
    }
    session = clone_session(spark, SMALL_FILE_SETTINGS | listing_conf)
    options = {"maxFilesPerTrigger": files_per_trigger, "maxFileAge": "36500d"}
    return _load_workbook_files(
        lambda: session.readStream.options(**options), spark, raw_dir
    )


def note_foreign_workbooks(spark: SparkSession, raw_dir: str) -> None:
    """Write markers for empty or hidden workbooks added by other programs, so that the readers pick them up."""
    make_folder(spark, raw_dir)
    Folder(absolute_uri(spark, raw_dir)).note_foreign_files(WORKBOOK_SUFFIX)


def _load_workbook_files(
    make_reader: Callable[[], DataFrameReader | DataStreamReader],
    spark: SparkSession,
    raw_dir: str,
) -> DataFrame:
    make_folder(spark, f"{raw_dir}/{SKIPPED_FILE_MARKERS}")
    files_df = make_reader().load(
        raw_dir, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=f"*{WORKBOOK_SUFFIX}"
    )
    markers_df = make_reader().load(
        f"{raw_dir}/{SKIPPED_FILE_MARKERS}", "binaryFile", _BINARY_FILE_SCHEMA
    )
    skipped_df = markers_df.select(
        F.col("content").cast("string").alias("file_name")
    ).filter(is_workbook(F.col("file_name")))
    listed_df = files_df.select(
        F.substring_index("path", "/", -1).alias("file_name"), "content"
    )
    return listed_df.coalesce(shuffle_partitions(spark)).unionByName(
        read_named_files(skipped_df, raw_dir)
    )
