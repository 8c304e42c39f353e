"""Shard documents using best-fit-decreasing bin packing of indivisible groups.

Groups of equal size are interchangeable, so packing runs on the histogram of group sizes, which has at
most sqrt(2 * bytes) rows regardless of the number of groups. The result is the same as placing each
group individually. Spark then joins the groups of each size to their planned shards.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.llm.corpus import document_key, text_or_empty
from indicator_mart.llm.lanes import RowNumbering, salted_left_join
from indicator_mart.llm.search_trees import AvlBinTree
from indicator_mart.workspace import materialize

Histogram = Sequence[tuple[int, int]]

# Relative tolerance for the minimum capacity search.
CAPACITY_TOLERANCE = 1e-4
# Range join bucket size. Joining on (size, page) avoids matching each group of a common size to all its placements.
_PAGE_GROUPS = 4096


class Placement(NamedTuple):
    """Assigns the groups of a given ``size`` at positions ``first`` to ``last`` (inclusive) to ``shard``."""

    size: int
    first: int
    last: int
    shard: int


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return rows of (document, size, shard, slot), where ``document`` is a struct of the ``carry`` columns.

    Pass either ``capacity`` in bytes, to pack into as few shards as the heuristic allows, or a number of
    ``shards``, to use the minimum capacity that fits. ``size`` is the text's UTF-8 bytes plus a separator.
    Rows with the same ``group`` key (the text by default) share a shard, and a group that exceeds the
    capacity gets its own. Slots are consecutive from 0, in a deterministic pseudorandom order.

    Null text has size 1 and is grouped with empty text. Duplicate rows and rows with a null ID each get a
    slot. Groups of equal size are placed in hash order. With only a few groups, the last shards may be
    empty.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    group_key = (
        text_or_empty()
        if group is None
        else F.coalesce(group.cast("string"), F.lit(""))
    )
    keyed_df = materialize(
        docs.select(
            F.struct(*carry).alias("document"),
            (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            F.unhex(F.sha2(group_key, 256)).alias("group"),
            F.xxhash64(*document_key()).alias("identity"),
        )
    )
    groups_df = materialize(keyed_df.groupBy("group").agg(F.sum("size").alias("size")))

    def pack(histogram: Histogram) -> list[Placement]:
        return best_fit_decreasing(
            histogram, capacity or find_min_capacity(histogram, shards)
        )

    sharded_df = materialize(
        salted_left_join(
            keyed_df, _place_groups(groups_df, pack), "group", ["identity"]
        ).drop("group")
    )
    numbered_df = RowNumbering(sharded_df, ["shard"], F.col("identity")).rows()
    return numbered_df.select(
        "document", "size", "shard", F.col("position").alias("slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output as Parquet under ``output_dir/shard=N``, sorted by slot across files."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("shard", "slot", "document").write.partitionBy("shard").parquet(
        output_dir
    )


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Pack the groups in a (size, count) histogram, largest first, each into the fullest shard that fits it.

    A shard remains the best fit until it runs out of space, so groups of equal size are assigned in bulk.
    """
    bins, num_shards, placements = AvlBinTree(), 0, []
    for size, count in sorted(histogram, reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, shard = bins.take_tightest(size) or (
                max(capacity, size),
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            num_to_place = min(count - num_placed, free_space // size)
            placements.append(
                Placement(size, num_placed, num_placed + num_to_place - 1, shard)
            )
            bins.add(free_space - num_to_place * size, shard)
            num_placed += num_to_place
    return placements


def find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Find the minimum capacity that needs at most ``shards`` shards, by exponential search from an even split."""
    remaining_bytes = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in sorted(histogram, reverse=True):
        if size * remaining_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size * count
        remaining_shards = remaining_shards - count

    def fits(capacity: int) -> bool:
        return all(
            placement.shard < shards
            for placement in best_fit_decreasing(histogram, capacity)
        )

    lower_bound = max(remaining_bytes - 1, 0) // remaining_shards
    step = tolerance = max(1, int(lower_bound * CAPACITY_TOLERANCE))
    while not fits(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if not fits(lower_bound + step):
            lower_bound += step
    return lower_bound + step


def _place_groups(
    groups_df: DataFrame, pack: Callable[[Histogram], list[Placement]]
) -> DataFrame:
    """Assign each group to a shard and return rows of (group, shard)."""

    def plan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = [
            row
            for batch in batches
            for row in zip(batch["size"].to_pylist(), batch["count"].to_pylist())
        ]
        if histogram:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*pack(histogram))],
                list(Placement._fields),
            )

    def get_page(position_col: str) -> Column:
        return F.floor(F.col(position_col) / _PAGE_GROUPS)

    numbering = RowNumbering(groups_df, ["size"], F.xxhash64("group"))
    plan_df = (
        numbering.counts()
        .repartition(1)
        .mapInArrow(plan_shards, "size long, first long, last long, shard long")
    )
    pages_df = materialize(plan_df).withColumn(
        "page", F.explode(F.sequence(get_page("first"), get_page("last")))
    )
    return (
        numbering.rows()
        .withColumn("page", get_page("position"))
        .join(pages_df, ["size", "page"])
        .filter(F.col("position").between(F.col("first"), F.col("last")))
        .select("group", F.col("shard").cast("int"))
    )
