"""Parquet tables that support streaming appends and upserts.

Each micro-batch writes its own ``epoch`` partition, so write cost scales with the changes rather than
the table size, and a replayed micro-batch overwrites its own output. Within an epoch, rows are
hash-bucketed, so a lookup reads only the buckets that contain its keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from indicator_mart.functions.text import quote_identifier
from indicator_mart.partitioning import repartition_by_hash, estimate_partition_count
from indicator_mart.workspace import list_child_names, make_folder

EPOCHS_PER_GENERATION = 32
# Use about one bucket per gigabyte of expected table size. The count cannot change once the table is created.
DEFAULT_BUCKETS = 32


@dataclass(frozen=True)
class EpochLog:
    """An append-only table partitioned by epoch and bucket."""

    spark: SparkSession
    folder: str
    schema: str

    def write(self, rows: DataFrame, epoch: int) -> None:
        """Write one micro-batch, partitioned by ``epoch`` and ``bucket``."""
        writer = rows.withColumn("epoch", F.lit(epoch)).write.partitionBy(
            "epoch", "bucket"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, "overwrite"
        )

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the rows in ``buckets`` (all buckets by default), including their ``epoch``."""
        make_folder(self.spark, self.folder)
        df = self.spark.read.schema(f"{self.schema}, epoch bigint, bucket int").parquet(
            self.folder
        )
        return (
            df if buckets is None else df.filter(F.col("bucket").isin(list(buckets)))
        ).drop("bucket")

    def is_empty(self) -> bool:
        """Return True if no micro-batch has committed any rows yet."""
        return not any(
            name.startswith("epoch=")
            for name in list_child_names(self.spark, self.folder)
        )


@dataclass(frozen=True)
class Changelog:
    """A table that resolves to the latest row per key, or keeps every row if it has no ``keys``.

    Every ``EPOCHS_PER_GENERATION`` micro-batches, the table is compacted into a new *generation*, a
    numbered subdirectory. Reads use only the latest generation, so they don't slow down over time.
    Storage lifecycle rules can safely expire all but the last two generations.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    bucket_by: Sequence[str] = ()
    buckets: int = 1

    def bucket(self) -> Column:
        """Return an expression that computes a row's bucket ID from the ``bucket_by`` columns."""
        return (
            F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")
            if self.bucket_by
            else F.lit(0)
        )

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of ``rows``."""
        return rows.agg(F.collect_set(self.bucket())).first()[0]

    def spread(self, rows: DataFrame, row_count: int) -> DataFrame:
        """Repartition by bucket, scaling the number of partitions per bucket with ``row_count``.

        Adds ``_hash`` (the hash of ``bucket_by``) and ``_task`` (the partition ID).
        """
        num_partitions = self.buckets * max(
            round(estimate_partition_count(self.spark, row_count) / self.buckets), 1
        )
        hashed_df = rows.withColumn("_hash", F.xxhash64(*self.bucket_by))
        return hashed_df.withColumn(
            "_task", F.pmod("_hash", F.lit(num_partitions)).cast("int")
        ).repartitionById(num_partitions, "_task")

    def write(self, rows: DataFrame, epoch: int, is_spread: bool = False) -> None:
        """Write a micro-batch's changed rows, at most one per key. Must be called for every micro-batch.

        Set ``is_spread`` if the rows are still partitioned by ``spread``, to avoid another shuffle.
        """
        self._hold_bucket_count()
        generation, epoch_offset = divmod(epoch, EPOCHS_PER_GENERATION)
        starts_generation = generation and not epoch_offset
        if starts_generation:
            rows = self._last_rows(
                self.history_before(epoch).unionByName(
                    rows.withColumn("epoch", F.lit(epoch))
                )
            )
        rows = rows.withColumn("bucket", self.bucket())
        if self.bucket_by and (starts_generation or not is_spread):
            rows = rows.hint("rebalance", "bucket")
        self._generation(generation).write(rows, epoch)

    def follow(self, aggregates_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Build a stream writer that upserts the updates of a streaming aggregation on the table's keys."""
        writer = aggregates_df.writeStream.outputMode("update")
        return writer.foreachBatch(self.write).option(
            "checkpointLocation", checkpoint_dir
        )

    def history_before(
        self, epoch: int, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the table's rows before a micro-batch, including superseded versions, each with its ``epoch``."""
        return (
            self._generation(max(epoch - 1, 0) // EPOCHS_PER_GENERATION)
            .read(buckets)
            .filter(F.col("epoch") < epoch)
        )

    def written_by(self, epoch: int) -> DataFrame:
        """Return the rows a micro-batch wrote: its changes, or a full snapshot if it started a generation."""
        return (
            self._generation(epoch // EPOCHS_PER_GENERATION)
            .read()
            .filter(F.col("epoch") == epoch)
            .drop("epoch")
        )

    def current(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Return the current snapshot of the table, optionally limited to ``buckets``."""
        generations = sorted(
            int(name)
            for name in list_child_names(self.spark, self.folder)
            if name.isdigit()
        )
        non_empty_logs = (
            log
            for log in map(self._generation, reversed(generations))
            if not log.is_empty()
        )
        return self._last_rows(next(non_empty_logs, self._generation(0)).read(buckets))

    def _hold_bucket_count(self) -> None:
        marker = f"buckets-{self.buckets}"
        if {
            name
            for name in list_child_names(self.spark, self.folder)
            if name.startswith("buckets-")
        } - {marker}:
            raise ValueError(
                f"{self.folder} was not written with {self.buckets} buckets."
            )
        make_folder(self.spark, f"{self.folder}/{marker}")

    def _generation(self, generation: int) -> EpochLog:
        return EpochLog(self.spark, f"{self.folder}/{generation}", self.schema)

    def _last_rows(self, history_df: DataFrame) -> DataFrame:
        if not self.keys:
            return history_df.drop("epoch")
        value_columns = [
            name for name in history_df.columns if name not in (*self.keys, "epoch")
        ]
        # A key has at most one row per epoch, so partial aggregation before the shuffle would not help.
        history_df = repartition_by_hash(history_df, history_df.count(), *self.keys)
        return history_df.groupBy(*self.keys).agg(
            *[
                F.max_by(quote_identifier(name), "epoch").alias(name)
                for name in value_columns
            ]
        )
