"""Insert new services, groups and periods into a mart's dimension tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.functions.rows import stack_values
from indicator_mart.mart.store import Mart
from indicator_mart.model import (
    BATCH_KEY,
    DIMENSIONS,
    GROUP_DIM,
    MART_COLUMNS,
    PERIOD_DIM,
    Dimension,
)
from indicator_mart.operators.ordering import with_rank
from indicator_mart.operators.prepare import with_calendar
from indicator_mart.session import run_concurrently
from indicator_mart.workspace import materialize


def batch_members(rows: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Return the distinct groups and periods per batch, optionally filtered to ``batches``.

    Each output row has either a group or a period, with the other null. The aggregation takes one pass
    and its result is much smaller than ``rows``, so ``batches`` is joined afterwards.
    """
    grouping_sets = [[*BATCH_KEY, "group_name"], [*BATCH_KEY, "period"]]
    members = (
        rows.groupingSets(grouping_sets, *BATCH_KEY, "group_name", "period")
        .count()
        .drop("count")
    )
    return members if batches is None else members.join(batches, BATCH_KEY, "left_semi")


def add_members(mart: Mart, rows: DataFrame) -> None:
    """Insert the new services, groups and periods found in valid rows or in ``batch_members`` output.

    Existing members are never updated. New surrogate keys continue from the highest id ever assigned,
    in natural key order.
    """
    # Cast the natural keys to strings so all three dimensions can be looked up in one join.
    natural_keys = {
        dimension.table: F.col(dimension.key).cast("string") for dimension in DIMENSIONS
    }
    dimensions = mart.dimensions()
    existing_members = reduce(
        DataFrame.union,
        [
            dimensions.members(d).select(F.lit(d.table), natural_keys[d.table], d.id)
            for d in DIMENSIONS
        ],
    ).toDF("table", "member", "id")
    candidates = (
        rows.select(stack_values(natural_keys).alias("table", "member"))
        .dropna()
        .distinct()
    )
    new_members = materialize(
        candidates.join(existing_members, ["table", "member"], "left_anti")
    )
    retired_members = mart.records("retired_groups").select(
        F.lit(GROUP_DIM.table), "group_name", "group_id"
    )
    by_table = new_members.unionByName(
        existing_members.union(retired_members), allowMissingColumns=True
    ).groupBy("table")
    stats = by_table.agg(
        F.count_if(F.col("id").isNull()).alias("absent"), F.max("id").alias("last_id")
    )
    stats_by_table = {row.table: row for row in stats.filter("absent > 0").collect()}
    ranked = with_rank(
        new_members,
        ["table"],
        ["member"],
        sum(row.absent for row in stats_by_table.values()),
    )

    def insert_members(dimension: Dimension) -> None:
        members = ranked.filter(F.col("table") == dimension.table).select(
            (F.col("rank") + (stats_by_table[dimension.table].last_id or 0)).alias(
                dimension.id
            ),
            F.col("member")
            .cast(MART_COLUMNS[dimension.table][dimension.key])
            .alias(dimension.key),
        )
        mart.append_members(
            dimension, with_calendar(members) if dimension is PERIOD_DIM else members
        )

    run_concurrently(
        mart.spark,
        *[
            partial(insert_members, dimension)
            for dimension in DIMENSIONS
            if dimension.table in stats_by_table
        ]
    )
