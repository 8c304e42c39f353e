"""Load rows into a mart.

Rows are validated before any write, dimension members are written before the facts that reference them,
and each load's facts are committed atomically. An interrupted load therefore leaves no orphaned facts or
partial batches, and retrying it in ``replace`` or ``distinct`` mode creates no duplicates.
"""

import uuid
from functools import partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.mart.members import add_members, batch_members
from indicator_mart.mart.store import Mart
from indicator_mart.model import (
    BATCH_KEY,
    GROUP_DIM,
    PERIOD_DIM,
    STORED_BATCH_KEY,
    STORED_OBSERVATION_KEY,
)
from indicator_mart.operators import checks
from indicator_mart.operators.prepare import filter_dated_rows
from indicator_mart.operators.reshape import LONG_ROW_COLUMNS
from indicator_mart.operators.revisions import deduplicate_facts
from indicator_mart.operators.star import resolve_keys
from indicator_mart.partitioning import with_lookup_join_hint
from indicator_mart.session import run_concurrently
from indicator_mart.sources.snapshots import write_snapshots
from indicator_mart.workspace import materialize, temporary_tables

# 'append' inserts every row; 'replace' overwrites the existing facts of the same batches;
# 'distinct' deduplicates the rows and inserts only those not already stored.
LoadMode = Literal["append", "replace", "distinct"]

CLEAN_ROW_COLUMNS = [*BATCH_KEY, *LONG_ROW_COLUMNS, "period"]
_FACT_DEDUP_KEY = [*STORED_OBSERVATION_KEY, "value", "source_year"]


def new_load_id() -> str:
    """Generate a unique load id, used to partition the load's audit records."""
    return uuid.uuid4().hex


def stage_rows(long_rows: DataFrame, label_format: str | None = None) -> DataFrame:
    """Parse, validate and materialize long-format rows for reuse across the passes of a load.

    If the rows have ``received_at``, the later record of an observation gets the higher fact id.
    """
    return materialize(
        checks.validate_rows(
            long_rows.select(*BATCH_KEY, *LONG_ROW_COLUMNS, _received_at(long_rows)),
            label_format,
        )
    )


def load_batches(
    mart: Mart,
    inspected: DataFrame,
    mode: LoadMode = "append",
    snapshot_dir: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load each batch of ``stage_rows`` output atomically and return per-batch validation results.

    Any invalid row is quarantined and rejects its whole batch, including the batch's dimension members.
    If ``snapshot_dir`` is set, every batch's dated rows are also written there as CSV.
    """
    verdicts = materialize(checks.validate_batches(inspected))
    load_judged(mart, inspected, verdicts, mode, snapshot_dir, load_id or new_load_id())
    return verdicts


def load_judged(
    mart: Mart,
    inspected: DataFrame,
    verdicts: DataFrame,
    mode: LoadMode,
    snapshot_dir: str | None,
    load_id: str,
) -> None:
    """Run the writes of ``load_batches`` using the precomputed batch validation results in ``verdicts``."""
    steps = [
        partial(
            _store_rows,
            mart,
            checks.filter_valid_rows(inspected),
            checks.filter_accepted_batches(verdicts),
            mode,
        ),
        partial(
            mart.record, "quarantine", checks.filter_invalid_rows(inspected), load_id
        ),
    ]
    if snapshot_dir:
        steps.append(partial(write_clean_snapshots, inspected, verdicts, snapshot_dir))
    run_concurrently(mart.spark, *steps)


def load_valid_rows(
    mart: Mart,
    inspected: DataFrame,
    mode: LoadMode = "append",
    load_id: str | None = None,
) -> None:
    """Load the valid rows of ``stage_rows`` output and quarantine the rest, without rejecting whole batches."""
    run_concurrently(
        mart.spark,
        partial(_store_rows, mart, checks.filter_valid_rows(inspected), None, mode),
        partial(
            mart.record,
            "quarantine",
            checks.filter_invalid_rows(inspected),
            load_id or new_load_id(),
        ),
    )


def append_staged(mart: Mart, staged_facts: DataFrame) -> DataFrame:
    """Append the valid batches of facts with resolved surrogate keys, and return all validation results."""
    verdicts = materialize(
        checks.validate_staged_batches(staged_facts, mart.dimensions())
    )
    accepted_batches = with_lookup_join_hint(
        checks.filter_accepted_batches(verdicts).select(*STORED_BATCH_KEY)
    )
    mart.append_facts(
        staged_facts.join(accepted_batches, STORED_BATCH_KEY, "left_semi"),
        staged_facts.count(),
    )
    mart.record("staged_verdicts", verdicts, new_load_id())
    return verdicts


def compact(mart: Mart, whole: bool = False) -> DataFrame:
    """Deduplicate facts to the last loaded per observation, rewriting only services that have duplicates.

    With ``whole``, the entire table is rewritten, which also merges its loads and drops superseded facts.
    Returns ``fact_id`` and ``removed_count`` for each retained fact that had duplicates.
    """
    facts = mart.star().facts
    latest_facts = materialize(deduplicate_facts(facts))
    facts_with_duplicates = latest_facts.filter(F.col("removed_count") > 0)
    if whole:
        mart.rewrite_facts(latest_facts)
    elif not facts_with_duplicates.isEmpty():
        affected_services = materialize(
            facts_with_duplicates.select("service_id").distinct()
        )
        affected_batches = (
            facts.select(*STORED_BATCH_KEY)
            .distinct()
            .join(affected_services, "service_id")
        )
        mart.commit_facts(
            latest_facts.join(affected_services, "service_id"),
            replaced=affected_batches,
        )
    return facts_with_duplicates.select("fact_id", "removed_count")


def write_clean_snapshots(rows: DataFrame, batches: DataFrame, folder: str) -> None:
    """Write each batch's dated rows, valid or not, as CSV. ``batches`` provides each batch's ``dated_count``."""
    row_counts = batches.select(*BATCH_KEY, F.col("dated_count").alias("row_count"))
    write_snapshots(
        filter_dated_rows(rows).select(*CLEAN_ROW_COLUMNS),
        row_counts,
        BATCH_KEY,
        folder,
    )


def _received_at(rows: DataFrame) -> Column:
    has_received_at = "received_at" in rows.columns
    return (
        F.col("received_at") if has_received_at else F.lit(None).cast("timestamp_ntz")
    ).alias("received_at")


def _store_rows(
    mart: Mart, valid: DataFrame, accepted: DataFrame | None, mode: LoadMode
) -> None:
    """Write new dimension members, then facts, for the valid rows of the ``accepted`` batches (all if None)."""
    if mode not in get_args(LoadMode):
        raise ValueError(
            f"The load mode must be one of {get_args(LoadMode)}, not {mode!r}."
        )
    with temporary_tables(mart.spark):
        members = materialize(batch_members(valid, accepted))
        if members.isEmpty():
            return
        add_members(mart, members)
        dimensions = mart.dimensions()
        batches = materialize(
            members.select(*BATCH_KEY).distinct().join(dimensions.services, "service")
        )
        # A single join filters the rows to these batches and looks up their service_id.
        facts = resolve_keys(
            valid.join(with_lookup_join_hint(batches), BATCH_KEY),
            dimensions,
            [PERIOD_DIM, GROUP_DIM],
        )
        facts = facts.select(*_FACT_DEDUP_KEY, _received_at(facts))
        if mode == "replace":
            _replace_batches(mart, facts, batches)
        elif mode == "distinct":
            _append_distinct(mart, facts, batches, valid.count())
        else:
            mart.append_facts(facts, valid.count())


def _replace_batches(mart: Mart, facts: DataFrame, batches: DataFrame) -> None:
    """Overwrite ``batches``. Only those with existing facts get a tombstone, so initial loads add no read overhead."""
    existing_batches = (
        materialize(mart.facts_of(batches).select(*STORED_BATCH_KEY).distinct())
        if mart.last_fact_id()
        else None
    )
    mart.commit_facts(
        facts,
        replaced=(
            None
            if existing_batches is None or existing_batches.isEmpty()
            else existing_batches
        ),
    )


def _append_distinct(
    mart: Mart, facts: DataFrame, batches: DataFrame, row_count: int
) -> None:
    """Append ``facts``, deduplicating within the input and against the stored batches in a single aggregation."""
    grouped = facts.unionByName(
        mart.facts_of(batches), allowMissingColumns=True
    ).groupBy(*_FACT_DEDUP_KEY)
    deduplicated = grouped.agg(
        F.count("fact_id").alias("stored_count"),
        F.max("received_at").alias("received_at"),
    )
    mart.append_facts(deduplicated.filter(F.col("stored_count") == 0), row_count)
