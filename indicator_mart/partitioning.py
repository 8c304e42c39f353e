"""Partitioning helpers that keep per-task memory usage independent of table size.

Spark sizes tasks by compressed bytes and by the session's number of shuffle partitions. These rows take a few
bytes on disk and a few hundred in a sort or a hash table, so large stages are sized by row count instead.
"""

from collections.abc import Callable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indicator_mart.session import shuffle_partitions

ROWS_PER_TASK = 500_000
# Beyond this many partitions Spark buffers a task's shuffle output instead of streaming it to files,
# so tasks grow to MAX_ROWS_PER_TASK before more partitions are added.
_SORT_MERGE_PARTITIONS = 200
MAX_ROWS_PER_TASK = 2_500_000
# A join's hash table cannot spill, so cap the on-disk size of the build side per task.
_MAX_HASH_JOIN_BYTES = 16 * 2**20
# A unique id alone takes about this many bytes in Parquet, so row counts derived from it tend to be overestimates.
_STORED_BYTES_PER_ROW = 4


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of shuffle partitions for ``row_count`` rows, with the session setting as the minimum."""
    target_count = min(ceil(row_count / ROWS_PER_TASK), _SORT_MERGE_PARTITIONS)
    return max(
        shuffle_partitions(spark), target_count, ceil(row_count / MAX_ROWS_PER_TASK)
    )


def repartition_by_hash(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Hash-partition up to ``row_count`` rows. If they fit in one task, adaptive execution sets the partition count."""
    return rows.repartition(*_partition_count_args(rows, row_count), *keys)


def repartition_by_range(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Range-partition by ``keys``, choosing the partition count as in ``repartition_by_hash``."""
    return rows.repartitionByRange(*_partition_count_args(rows, row_count), *keys)


def get_partition_routing_keys(table: DataFrame) -> list[int]:
    """Return an integer key that hashes to each partition a stored table needs, or no keys if it fits in one task.

    The estimate uses only file sizes. Shuffling by these keys sends equal-sized blocks to separate partitions.
    """
    spark = table.sparkSession
    row_count = _estimate_size_bytes(table) // _STORED_BYTES_PER_ROW
    if row_count <= ROWS_PER_TASK:
        return []
    count = estimate_partition_count(spark, row_count)
    partition_ids = spark.sql(
        f"SELECT transform(sequence(0, {32 * count}), key -> pmod(hash(key), {count}))"
    ).first()[0]
    key_by_partition = {
        partition_id: key for key, partition_id in enumerate(partition_ids)
    }
    return [
        key_by_partition.get(partition_id, partition_id)
        for partition_id in range(count)
    ]


def with_lookup_join_hint(rows: DataFrame) -> DataFrame:
    """Hint that ``rows`` is the build side of a join, so the larger side is streamed rather than held in memory.

    Inputs small enough to broadcast are left to the planner. Larger ones use a shuffle hash join, which avoids
    sorting both sides and still supports skew handling. Inputs too large to hash fall back to a sort-merge join.
    """
    spark = rows.sparkSession
    size_bytes = _estimate_size_bytes(rows)
    can_broadcast = size_bytes <= spark._jconf.autoBroadcastJoinThreshold()
    can_hash_join = size_bytes <= _MAX_HASH_JOIN_BYTES * shuffle_partitions(spark)
    return rows.hint("shuffle_hash") if can_hash_join and not can_broadcast else rows


def reduce_arrow_batches(
    rows: DataFrame, reducer: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``reducer`` to each Arrow batch, so that a hot key sends few rows into the next shuffle.

    A partial aggregation would do that too, but it keeps every key in memory until the end of its input split.
    """

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from reducer(pa.Table.from_batches([batch])).select(
                schema.names
            ).to_batches()

    return rows.mapInArrow(reduce_batches, schema)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _partition_count_args(rows: DataFrame, row_count: int) -> list[int]:
    return (
        [estimate_partition_count(rows.sparkSession, row_count)]
        if row_count > ROWS_PER_TASK
        else []
    )
