"""Working directories and intermediate tables on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.session import is_local_mode

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="indicator-mart-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Like ``new_folder``, but inside a ``temporary_tables`` block the path is deleted on exit."""
    return f"{_scope_folder.get() or shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back, using ``spark`` if given.

    The result survives executor loss and has no lineage. The planner also sees its actual size, so
    a join broadcasts it only if it is small, and otherwise shuffles it and splits skewed partitions.
    """
    spark = spark or rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate ``rows`` for the side effects of its tasks, discarding the output."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized inside the block in a temporary directory that is deleted on exit."""
    temp_dir = new_folder(spark, "temporary")
    token = _scope_folder.set(temp_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem, path = _hadoop_path(spark, temp_dir)
        filesystem.delete(path, True)


def absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``, as Spark's readers and writers would resolve it."""
    return _hadoop_path(spark, folder)[1].toString()


def absolute_uri(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified, percent-encoded URI, for tasks that open files directly."""
    return _hadoop_path(spark, folder)[1].toUri().toASCIIString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    filesystem, path = _hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it is missing. Intended for small directories."""
    filesystem, path = _hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in filesystem.listStatus(path)]
        if filesystem.exists(path)
        else []
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern. Intended for a small number of matches."""
    filesystem, path = _hadoop_path(spark, pattern)
    return [entry.getPath().toString() for entry in filesystem.globStatus(path) or []]


def latest_generation_path(spark: SparkSession, folder: str) -> str | None:
    """Return a table's latest generation directory, or None if it has none. Each rewrite adds a generation."""
    generation = _generation_number(spark, folder)
    return f"{folder}/generation={generation}" if generation else None


def next_generation_path(spark: SparkSession, folder: str) -> str:
    """Return the path that a rewritten table must be moved to in order to become the current generation."""
    return f"{folder}/generation={_generation_number(spark, folder) + 1}"


def move_folder(spark: SparkSession, folder: str, target: str) -> None:
    """Rename ``folder`` to ``target``, which must be on the same filesystem and must not exist."""
    (filesystem, source_path), (_, target_path) = _hadoop_path(
        spark, folder
    ), _hadoop_path(spark, target)
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {folder} to {target}.")


def _generation_number(spark: SparkSession, folder: str) -> int:
    return max(
        (
            int(path.rpartition("=")[2])
            for path in glob_paths(spark, f"{folder}/generation=*")
        ),
        default=0,
    )


def _hadoop_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)
