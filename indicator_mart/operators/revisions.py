"""Distinguish duplicates from revisions for observations delivered or loaded more than once.

Deliveries are deduplicated by latest timestamp, then greatest value; stored facts by highest id.
Both use aggregates, so duplicates are combined before the shuffle.
"""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.functions.numbers import percent_change
from indicator_mart.model import (
    BATCH_KEY,
    FACT_TABLE,
    MART_COLUMNS,
    OBSERVATION_KEY,
    STORED_OBSERVATION_KEY,
)
from indicator_mart.operators.ordering import with_lag
from indicator_mart.partitioning import repartition_by_hash, reduce_arrow_batches
from indicator_mart.workspace import materialize

# Exceeds the largest possible difference between two values.
_VALUE_SPAN = Decimal(2 * 10**17)
_MAX_BROADCAST_HASHES = 2_000_000


def latest_value_agg() -> Column:
    """Return an aggregate for the non-null value with the latest ``received_at``, taking the greatest on ties."""
    # Ordering by one exact decimal instead of a struct lets Spark use hash aggregation and avoid a sort.
    seconds = F.expr("received_at - TIMESTAMP_NTZ '1970-01-01'").cast("decimal(18,6)")
    microseconds = (seconds * 1_000_000).cast("decimal(18,0)")
    return F.max_by("value", microseconds * F.lit(_VALUE_SPAN) + F.col("value"))


def find_value_revisions(
    valid_rows: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Return each delivery that changed an observation's value, with its ``previous_value`` and percent ``change``.

    Passing ``row_count``, or an upper bound on it, avoids an extra scan.
    """
    # Few observations have multiple values, and only those need sorting, so prefilter by key hash.
    # A hash collision only lets extra rows through, because later steps use the full key.
    hashed_rows = valid_rows.withColumn("_hash", F.xxhash64(*OBSERVATION_KEY))
    hashes = materialize(
        _find_multi_value_hashes(
            hashed_rows, valid_rows.count() if row_count is None else row_count
        )
    )
    # Neither join strategy requires a sort.
    join_hint = (
        "broadcast" if hashes.count() <= _MAX_BROADCAST_HASHES else "shuffle_hash"
    )
    candidates = hashed_rows.join(hashes.hint(join_hint), "_hash", "left_semi")
    deliveries = materialize(
        candidates.groupBy(*OBSERVATION_KEY, "received_at").agg(
            F.max("value").alias("value")
        )
    )
    value = F.col("value")
    previous = F.col("previous_value")
    return (
        with_lag(deliveries, OBSERVATION_KEY, ["received_at"], "value")
        .filter(value != previous)
        .select(
            *OBSERVATION_KEY,
            "received_at",
            previous,
            value,
            percent_change(value, previous).alias("change"),
        )
    )


def find_duplicate_observations(facts: DataFrame) -> DataFrame:
    """Return observations with multiple facts; a ``value_count`` of 1 means they all have the same value."""
    by_value = facts.groupBy(*STORED_OBSERVATION_KEY, "value").agg(
        F.count("*").alias("copies"),
        F.min("fact_id").alias("first_id"),
        F.max("fact_id").alias("last_id"),
    )
    observations = by_value.groupBy(*STORED_OBSERVATION_KEY).agg(
        F.sum("copies").alias("fact_count"),
        F.count("value").alias("value_count"),
        F.min_by("value", "first_id").alias("first_value"),
        F.max_by("value", "last_id").alias("last_value"),
    )
    return observations.filter(F.col("fact_count") > 1)


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Keep the last-loaded fact per observation, with the number of dropped duplicates in ``removed_count``."""

    def deduplicate_batch(batch: pa.Table) -> pa.Table:
        newest_first = batch.take(pc.array_sort_indices(batch["fact_id"], "descending"))
        indexed = newest_first.append_column("row", pa.array(np.arange(batch.num_rows)))
        stats = indexed.group_by(STORED_OBSERVATION_KEY, use_threads=False).aggregate(
            [("row", "min"), ("row", "count")]
        )
        return newest_first.take(stats["row_min"]).append_column(
            "copies", stats["row_count"]
        )

    facts = facts.select(*MART_COLUMNS[FACT_TABLE])
    candidates = reduce_arrow_batches(
        facts,
        deduplicate_batch,
        facts.withColumn("copies", F.lit(1).cast("long")).schema,
    )
    observations = repartition_by_hash(
        candidates, facts.count(), *STORED_OBSERVATION_KEY
    ).groupBy(*STORED_OBSERVATION_KEY)
    latest_facts = observations.agg(
        F.max("fact_id").alias("fact_id"),
        F.max_by("value", "fact_id").alias("value"),
        F.max_by("source_year", "fact_id").alias("source_year"),
        (F.sum("copies") - 1).alias("removed_count"),
    )
    return latest_facts.select(*MART_COLUMNS[FACT_TABLE], "removed_count")


def merge_values(
    target: DataFrame, valid_rows: DataFrame, keys: list[str] = OBSERVATION_KEY
) -> DataFrame:
    """Upsert valid rows into ``target``, returning one row per key with its ``old_value``, ``value`` and ``action``.

    ``target`` contains either denormalized facts or the result of an earlier merge. The inputs are
    unioned and aggregated once, which avoids a join.
    """
    load_order = F.col("fact_id") if "fact_id" in target.columns else F.lit(0)
    combined = target.select(
        *keys, "value", load_order.alias("load_order")
    ).unionByName(
        valid_rows.select(*keys, "value", "received_at"), allowMissingColumns=True
    )
    old, new = F.col("old_value"), F.col("new_value")
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
    )
    return (
        combined.groupBy(*keys)
        .agg(
            F.max_by("value", "load_order").alias("old_value"),
            latest_value_agg().alias("new_value"),
        )
        .select(
            *keys,
            old,
            F.coalesce(new, old).alias("value"),
            action.otherwise("updated").alias("action"),
        )
    )


def reconcile(valid_rows: DataFrame, denormalized_facts: DataFrame) -> DataFrame:
    """Compare deliveries with the mart, counting equal, different, source-only and mart-only records per batch."""
    merge_keys = [*OBSERVATION_KEY, "source_year"]
    aliases = {
        "unchanged": "equal_count",
        "updated": "different_count",
        "inserted": "source_only_count",
        "kept": "mart_only_count",
    }
    merged = merge_values(denormalized_facts, valid_rows, merge_keys)
    return merged.groupBy(*BATCH_KEY).agg(
        *[
            F.count_if(F.col("action") == key).alias(name)
            for key, name in aliases.items()
        ]
    )


def _find_multi_value_hashes(rows: DataFrame, row_count: int) -> DataFrame:
    """Return each ``_hash`` that has more than one distinct ``value``."""

    def agg_min_max(batch: pa.Table) -> pa.Table:
        return batch.group_by("_hash", use_threads=False).aggregate(
            [("value", "min"), ("value", "max")]
        )

    template = rows.select(
        "_hash", F.col("value").alias("value_min"), F.col("value").alias("value_max")
    )
    bounds = repartition_by_hash(
        reduce_arrow_batches(
            rows.select("_hash", "value"), agg_min_max, template.schema
        ),
        row_count,
        "_hash",
    )
    has_multiple_values = (F.min("value_min") < F.max("value_max")).alias("varies")
    return (
        bounds.groupBy("_hash")
        .agg(has_multiple_values)
        .filter("varies")
        .select("_hash")
    )
