"""Skew-resistant ``lag`` and ``rank`` for window partitions that are too large for one task.

A standard window sends each partition to a single task, and one company group or one month can hold a
third of a table. This module range-partitions the full sort order into roughly equal blocks, using
*range boundaries* sampled from the data. Windows run per block, and the small amount of state each block
needs from preceding rows is supplied separately. Boundaries affect only how the work is distributed:
every row is processed, and the result is exact for any choice of boundaries. A table of a few thousand
rows needs no boundaries and is processed as a single block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from indicator_mart.session import shuffle_partitions

# A block is a range of rows processed by one task. Its size stays within these limits as far as MAX_BLOCKS allows.
MIN_BLOCK_ROWS = 2_000
MAX_BLOCK_ROWS = 4_000_000
MAX_BLOCKS = 16_384
_SAMPLES_PER_BLOCK = 128

# The default JSON format truncates timestamps to milliseconds, so a boundary would no longer equal its source row.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def with_lag(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous_<column>``: the ``lag`` of ``column``, partitioned by ``keys`` and ascending by ``order_by``.

    Also adds ``sequence``, which increases monotonically with (keys, order_by). Requires one shuffle: each
    block ends with its boundary, so the row preceding a block is the previous boundary and needs no lookup.
    ``rows`` must therefore be deterministic across evaluations.
    """
    sort_key = list(dict.fromkeys([*keys, *order_by, column]))
    boundaries = _sample_range_boundaries(rows, sort_key, rows.count())
    block_window = Window.partitionBy("_block").orderBy(*sort_key)
    previous_boundary = F.get(
        _boundaries_to_array(boundaries, rows.select(*keys, column)),
        F.col("_block") - 1,
    )
    block_rows = _with_block(rows, sort_key, boundaries).repartitionById(
        len(boundaries) + 1, "_block"
    )
    lagged = block_rows.withColumns(
        {
            "_before": F.coalesce(
                F.lag(F.struct(*keys, column)).over(block_window), previous_boundary
            ),
            "sequence": F.shiftleft(F.col("_block").cast("long"), 32)
            + F.row_number().over(block_window),
        }
    )
    has_same_keys = F.struct(
        *[F.col("_before")[key].alias(key) for key in keys]
    ) == F.struct(*keys)
    previous_value = F.when(has_same_keys, F.col("_before")[column])
    return lagged.withColumn(f"previous_{column}", previous_value).drop(
        "_block", "_before"
    )


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Add ``rank``, partitioned by ``keys`` and ascending by ``order_by``, and ``ranked_count``, the row count per key.

    Ties share a rank and leave a gap after it. If ``keys`` is empty, the whole table is ranked.
    ``rows`` is evaluated several times, so materialize it if it is expensive; passing ``row_count`` saves a scan.
    """
    sort_key = [*keys, *order_by]
    # These blocks are hash-partitioned across tasks, so several per task are needed to balance the load.
    boundaries = _sample_range_boundaries(
        rows,
        sort_key,
        rows.count() if row_count is None else row_count,
        blocks_per_task=4,
    )

    # Rows equal to a boundary form their own block. They all tie, so regardless of their count
    # they can be salted across any number of tasks.
    boundary = F.get(
        _boundaries_to_array(boundaries, rows.select(*sort_key)), F.col("_block")
    )
    is_tied = F.col("_tied")
    segmented_rows = (
        _with_block(rows, sort_key, boundaries)
        .withColumn("_tied", boundary.eqNullSafe(F.struct(*sort_key)))
        .withColumns(
            {
                "_segment": F.struct(
                    *keys, (F.col("_block") * 2 + is_tied.cast("int")).alias("_block")
                ),
                "_salt": F.when(is_tied, F.hash(*rows.columns, F.spark_partition_id())),
            }
        )
    )
    segment_window = Window.partitionBy(*keys, "_block", "_salt")
    ranked = segmented_rows.withColumns(
        {
            "rank": F.rank().over(segment_window.orderBy(*order_by)).cast("long"),
            "ranked_count": F.count("*").over(segment_window),
        }
    )
    if boundaries:
        ranked = ranked.join(
            F.broadcast(_count_boundary_segments(segmented_rows, keys)),
            "_segment",
            "left",
        ).withColumns(
            {
                "rank": F.col("rank") + F.coalesce("_rows_before", F.lit(0)),
                "ranked_count": F.coalesce("_key_rows", "ranked_count"),
            }
        )
    return ranked.select(*rows.columns, "rank", "ranked_count")


def _count_boundary_segments(
    segmented_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return row offsets and totals for the segments of keys split by a boundary: at most three rows per boundary."""
    key_window = Window.partitionBy(*[F.col("_segment")[key] for key in keys])
    preceding_window = key_window.orderBy("_segment._block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        segmented_rows.groupBy("_segment", "_tied")
        .count()
        .withColumns(
            {
                "_rows_before": F.sum("count").over(preceding_window),
                "_key_rows": F.sum("count").over(key_window),
            }
        )
        .filter(F.col("_tied") | (F.col("count") < F.col("_key_rows")))
        .select("_segment", "_rows_before", "_key_rows")
    )


def _sample_range_boundaries(
    rows: DataFrame, sort_key: Sequence[str], total: int, blocks_per_task: int = 1
) -> list[str]:
    """Sample fewer than ``MAX_BLOCKS`` distinct sort keys from ``rows`` and return them as JSON, in ascending order."""
    target_blocks = max(
        shuffle_partitions(rows.sparkSession) * blocks_per_task, total // MAX_BLOCK_ROWS
    )
    num_blocks = min(target_blocks, total // MIN_BLOCK_ROWS, MAX_BLOCKS)
    if num_blocks < 2:
        return []
    # A single task sorts the sample (at most about two million rows), and only the boundaries are collected.
    global_window = Window.orderBy(*sort_key)
    boundaries = (
        rows.select(*sort_key)
        .sample(min(num_blocks * _SAMPLES_PER_BLOCK / total, 1.0), seed=0)
        .withColumn("_block", F.ntile(num_blocks).over(global_window))
        .withColumn("_next_block", F.lead("_block").over(global_window))
        .filter(F.col("_block") < F.col("_next_block"))
        .select("_block", F.to_json(F.struct(*sort_key), _JSON_TIMESTAMP_OPTIONS))
        .collect()
    )
    return list(dict.fromkeys(boundary for _, boundary in sorted(boundaries)))


def _with_block(
    rows: DataFrame, sort_key: Sequence[str], boundaries: list[str]
) -> DataFrame:
    """Add ``_block``, the number of boundaries below the row's sort key, using a binary search in generated code."""
    schema_df = rows.select(*sort_key)
    block_rows = rows.withColumns({"_key": F.struct(*sort_key), "_block": F.lit(0)})
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = _boundaries_to_array(
            boundaries[2**level - 1 :: 2 ** (level + 1)], schema_df
        )
        is_above_pivot = F.get(pivots, F.col("_block")) < F.col("_key")
        block_rows = block_rows.withColumn(
            "_block", F.col("_block") * 2 + F.when(is_above_pivot, 1).otherwise(0)
        )
    return block_rows.drop("_key")


def _boundaries_to_array(boundaries: list[str], schema_df: DataFrame) -> Column:
    """Convert JSON boundaries to a constant array of structs with the schema of ``schema_df``."""
    return F.from_json(
        F.lit(f"[{','.join(boundaries)}]"),
        ArrayType(schema_df.schema),
        _JSON_TIMESTAMP_OPTIONS,
    )
