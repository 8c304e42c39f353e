"""Reclaim disk space while a multi-step operator is still running."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.workspace import materialize, temporary_tables

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete each step's shuffle files once its output is written, and drop intermediate tables on exit.

    Yields a function that materializes a DataFrame outside the temporary directory, so it outlives the block.
    """
    materialize_result = partial(copy_context().run, materialize)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with temporary_tables(spark):
            yield materialize_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
