"""End-to-end ingestion: fetch workbooks from the publisher's portal, load the mart and publish its report."""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.mart.catalog import publish_report
from indicator_mart.mart.loads import load_judged, new_load_id, stage_rows
from indicator_mart.mart.store import LOGGED_LOAD_PREFIX, Mart
from indicator_mart.model import (
    BATCH_KEY,
    DEFAULT_LAYOUT,
    RESOLUTION_PHRASE,
    SheetLayout,
)
from indicator_mart.operators.checks import validate_batches
from indicator_mart.operators.ordering import with_rank
from indicator_mart.operators.prepare import apply_decimal_comma_repairs
from indicator_mart.operators.reshape import LONG_ROW_COLUMNS, unpivot
from indicator_mart.session import run_concurrently
from indicator_mart.sources.portal import (
    Portal,
    fetch,
    fetch_versions,
    http_portal,
    source_manifest,
)
from indicator_mart.sources.raw_files import (
    read_named_files,
    with_batch,
    workbook_name,
    workbook_stem,
)
from indicator_mart.sources.snapshots import write_snapshots
from indicator_mart.sources.workbooks import (
    extract_data_rows,
    decode_workbooks,
    find_file_problems,
)
from indicator_mart.workspace import materialize, temporary_tables

LONG_SNAPSHOT_SCHEMA = "source string, group_name string, indicator string, period_label string, raw_value string"


@dataclass(frozen=True)
class Folders:
    """Directories for the raw files and the two CSV snapshot layers. None disables a snapshot layer."""

    raw: str
    long_snapshots: str | None = None
    clean_snapshots: str | None = None

    @classmethod
    def under(cls, root: str) -> "Folders":
        """Return a layout with all three directories under ``root``."""
        return cls(f"{root}/raw", f"{root}/long", f"{root}/clean")


@dataclass(frozen=True)
class IngestOptions:
    """Options for sheet parsing, handling of previously loaded sources, and report layout.

    ``on_loaded`` sets whether a previously loaded source is skipped, replaces its facts, or is appended again.
    ``groups`` are the report's pivot columns; if omitted, the report has one row per period and group.
    With ``decimal_commas``, a cell such as ``85,5`` is parsed as a number instead of rejecting its batch.
    Sources are loaded and logged in chunks of ``sources_per_load``, so a restart reprocesses at most one chunk.
    """

    layout: SheetLayout = DEFAULT_LAYOUT
    label_format: str | None = None
    on_loaded: Literal["skip", "replace", "append"] = "skip"
    groups: Sequence[str] | None = None
    phrase: str = RESOLUTION_PHRASE
    decimal_commas: bool = False
    sources_per_load: int = 1_000_000

    @property
    def reading(self) -> str:
        """Fingerprint of the parsing options. A file need not be retried while the fingerprint is unchanged."""
        return hashlib.sha256(
            repr((self.layout, self.label_format, self.decimal_commas)).encode()
        ).hexdigest()[:16]


DEFAULT_OPTIONS = IngestOptions()


def run_ingest(
    mart: Mart,
    services: DataFrame,
    years: Iterable[int],
    url_template: str,
    folders: Folders,
    portal: Portal | None = None,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Fetch, unpivot, validate and load every (service, year), then publish the report view.

    Each step processes sources in bulk, and failures are isolated per source. Rerun an interrupted
    run to resume it. Returns one row per source with its ``fetch_status``, ``load_status``,
    row counts and, if it was not loaded, the ``reason``.
    """
    mart.create()
    sources = fetch(
        source_manifest(services, years, url_template),
        folders.raw,
        portal or http_portal(),
    )
    _load_and_publish(
        mart,
        _get_pending_files(sources.filter(F.col("status") != "failed"), mart, options),
        folders,
        options,
    )
    return source_outcomes(sources, mart)


def reload_republished(
    mart: Mart,
    services: DataFrame,
    years: Iterable[int],
    url_template: str,
    folders: Folders,
    portal: Portal | None = None,
    options: IngestOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Refetch every (service, year) and replace the batches whose file has a new version.

    Failed requests and empty or rejected versions leave the facts unchanged. Each version is logged once,
    so the reload is idempotent. Returns the load log entries of the attempted versions.
    """
    if options.on_loaded == "append":
        raise ValueError("A new edition replaces its batch; it cannot be appended.")
    mart.create()
    latest_versions = fetch_versions(
        source_manifest(services, years, url_template),
        folders.raw,
        portal or http_portal(),
    )
    pending_files = materialize(
        latest_versions.join(mart.records("load_log"), "file_name", "left_anti")
    )
    _load_and_publish(mart, pending_files, folders, options)
    return mart.records("load_log").join(pending_files, "file_name", "left_semi")


def load_workbooks(
    mart: Mart,
    decoded: DataFrame,
    folders: Folders,
    options: IngestOptions = DEFAULT_OPTIONS,
    load_id: str | None = None,
) -> None:
    """Load materialized ``decode_workbooks`` output as one batch per file, and log each file's outcome."""
    files = find_file_problems(decoded, options.layout).withColumn(
        "repairs", F.lit(None).cast("array<string>")
    )
    load_files(mart, files, workbook_cells(decoded, options), folders, options, load_id)


def workbook_cells(decoded: DataFrame, options: IngestOptions) -> DataFrame:
    """Unpivot decoded workbooks into long-format rows with their batch key."""
    long_rows = unpivot(
        extract_data_rows(with_batch(decoded), options.layout), options.layout
    )
    return (
        apply_decimal_comma_repairs(long_rows) if options.decimal_commas else long_rows
    )


def load_files(
    mart: Mart,
    files: DataFrame,
    long_rows: DataFrame,
    folders: Folders,
    options: IngestOptions,
    load_id: str | None = None,
) -> None:
    """Load ``long_rows`` and log each file in ``files``, which has columns (file_name, problem, repairs).

    The load log is written last, so an unlogged file may already have been committed. Its facts
    therefore replace any existing facts of the same batch, except in append mode.
    """
    load_id = LOGGED_LOAD_PREFIX + (load_id or new_load_id())
    mode = "append" if options.on_loaded == "append" else "replace"
    staged_rows = stage_rows(long_rows, options.label_format)
    files = materialize(
        with_batch(files).join(validate_batches(staged_rows), BATCH_KEY, "left")
    )
    usable_files = files.filter(F.col("problem").isNull()).fillna(
        0, ["value_count", "dated_count"]
    )
    steps = [
        partial(
            load_judged,
            mart,
            staged_rows,
            usable_files,
            mode,
            folders.clean_snapshots,
            load_id,
        )
    ]
    if folders.long_snapshots:
        snapshot_inputs = [
            df.withColumn("file_name", workbook_name(*map(F.col, BATCH_KEY)))
            for df in (staged_rows, files)
        ]
        steps.append(
            partial(write_long_snapshots, *snapshot_inputs, folders.long_snapshots)
        )
    run_concurrently(mart.spark, *steps)
    mart.record(
        "load_log",
        _build_log_entries(files).withColumn("reading", F.lit(options.reading)),
        load_id,
    )


def write_long_snapshots(long_rows: DataFrame, files: DataFrame, folder: str) -> None:
    """Write a long-format CSV snapshot per ``file_name``. ``files`` provides each file's nullable ``value_count``."""
    source_col = workbook_stem(F.col("file_name")).alias("source")
    row_counts = files.select(
        source_col, F.coalesce("value_count", F.lit(0)).alias("row_count")
    )
    write_snapshots(
        long_rows.select(source_col, *LONG_ROW_COLUMNS), row_counts, ["source"], folder
    )


def source_outcomes(sources: DataFrame, mart: Mart) -> DataFrame:
    """Join the output of ``fetch`` to each source's latest load log entry."""
    fetch_failed = F.col("status") == "failed"
    http_error = F.concat(
        F.lit("the portal answered "), F.col("http_status").cast("string")
    )
    return sources.join(mart.latest_entries(), BATCH_KEY, "left").select(
        *BATCH_KEY,
        F.col("status").alias("fetch_status"),
        F.when(fetch_failed, "skipped")
        .otherwise(F.col("load_status"))
        .alias("load_status"),
        F.coalesce("long_count", F.lit(0)).alias("long_count"),
        F.coalesce("fact_count", F.lit(0)).alias("fact_count"),
        F.when(fetch_failed, F.coalesce(http_error, F.lit("the portal did not answer")))
        .otherwise(F.col("reason"))
        .alias("reason"),
    )


def _get_pending_files(
    fetched_files: DataFrame, mart: Mart, options: IngestOptions
) -> DataFrame:
    """Return the ``file_name`` of each source to load. A reloaded source uses its last loaded version."""
    load_log = mart.records("load_log")
    is_loaded = F.col("load_status") == "loaded"
    if options.on_loaded == "skip":
        return fetched_files.join(
            load_log.filter(is_loaded | (F.col("reading") == options.reading)),
            BATCH_KEY,
            "left_anti",
        )
    loaded_versions = (
        load_log.filter(is_loaded)
        .groupBy(*BATCH_KEY)
        .agg(F.max_by("file_name", "logged_at").alias("edition"))
    )
    return fetched_files.join(loaded_versions, BATCH_KEY, "left").select(
        F.coalesce("edition", "file_name").alias("file_name")
    )


def _load_and_publish(
    mart: Mart, files: DataFrame, folders: Folders, options: IngestOptions
) -> None:
    with temporary_tables(mart.spark):
        for chunk in _chunk_file_names(
            files.select("file_name"), options.sources_per_load
        ):
            with temporary_tables(mart.spark):
                decoded = materialize(
                    decode_workbooks(
                        read_named_files(chunk, folders.raw), options.layout
                    )
                )
                load_workbooks(mart, decoded, folders, options)
    # Service ids depend on load order, so order by name to keep the report deterministic.
    publish_report(mart, options.groups, options.phrase, service_order="service")


def _chunk_file_names(file_names: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Split file names into ordered chunks of at most ``chunk_size``, so each load covers adjacent services."""
    file_count = file_names.count()
    if file_count <= chunk_size:
        return [file_names] if file_count else []
    ranked = materialize(
        with_rank(materialize(file_names), [], ["file_name"], file_count)
    )
    return [
        ranked.filter(F.col("rank").between(start + 1, start + chunk_size))
        for start in range(0, file_count, chunk_size)
    ]


def _build_log_entries(files: DataFrame) -> DataFrame:
    is_accepted = F.col("status") == "accepted"
    is_rejected = F.col("status") == "rejected"
    has_problem = F.col("problem").isNotNull()
    validation_error = F.format_string(
        "%d invalid rows: %s", "invalid_count", F.array_join("broken_rules", ", ")
    )
    reason = (
        F.when(has_problem, F.col("problem"))
        .when(is_rejected, validation_error)
        .when(is_accepted, None)
    )
    return files.select(
        *BATCH_KEY,
        F.when(has_problem | is_rejected, "rejected")
        .when(is_accepted, "loaded")
        .otherwise("empty")
        .alias("load_status"),
        F.coalesce("value_count", F.lit(0)).alias("long_count"),
        F.when(is_accepted, F.col("dated_count")).otherwise(0).alias("fact_count"),
        reason.otherwise("no value under a dated header").alias("reason"),
        F.current_timestamp().alias("logged_at"),
        "file_name",
        "repairs",
    )
