"""Queries that replay a table through a streaming job, stopping and restarting the job, and read its output."""

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.mart.ingest import Folders
from indicator_mart.operators.star import denormalize_facts
from indicator_mart.plans.common import new_mart
from indicator_mart.session import clone_session
from indicator_mart.sources.raw_files import land_files
from indicator_mart.sources.tables import read_star, read_table
from indicator_mart.streaming.loads import load_row_stream, watch_workbooks
from indicator_mart.streaming.monitors import ArrivalCounts, CurrentValues, DropAlerts
from indicator_mart.streaming.replay import (
    CONCURRENT_WRITER_SETTINGS,
    split_into_batches,
    replay,
)
from indicator_mart.streaming.report import IncrementalReport
from indicator_mart.streaming.triggers import run_available_now
from indicator_mart.workspace import new_folder


def stream_workbook_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks into a new mart as they land in a watched folder and return the loaded facts."""
    mart = new_mart(spark).create()
    folders = Folders(new_folder(spark, "raw"))
    job = watch_workbooks(
        mart, folders, new_folder(spark, "progress"), foreign_files=False
    )
    for file_batch in split_into_batches(read_table(spark, data_dir, "landed_files")):
        land_files(file_batch, folders.raw)
        run_available_now(job)
    return denormalize_facts(mart.star())


def stream_row_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid, deduplicated long-format rows into an empty fact table and return the loaded facts."""
    mart = new_mart(spark).create().fill_dimensions(read_star(spark, data_dir))
    long_rows = read_table(spark, data_dir, "long_rows")
    checkpoint_dir = new_folder(spark, "progress")
    replay(long_rows, lambda stream: load_row_stream(mart, stream, checkpoint_dir))
    return denormalize_facts(mart.star()).drop("fact_id")


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value of each observation as deliveries and revisions stream in."""
    spark = clone_session(spark, CONCURRENT_WRITER_SETTINGS)
    return _replay_and_read(
        CurrentValues(spark, new_folder(spark, "values")),
        read_table(spark, data_dir, "long_rows"),
    )


def stream_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for resolution rate drops of 20% or more as rows stream in."""
    return _replay_and_read(
        DropAlerts(spark, new_folder(spark, "alerts")),
        read_table(spark, data_dir, "long_rows"),
    )


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed rows by arrival date: total, blank, undated, invalid, valid and late."""
    return _replay_and_read(
        ArrivalCounts(spark, new_folder(spark, "arrivals")),
        read_table(spark, data_dir, "long_rows"),
    )


def stream_variation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the variation report as facts stream in, possibly out of order."""
    star = read_star(spark, data_dir)
    return _replay_and_read(
        IncrementalReport(new_folder(spark, "report"), star.groups, star.periods),
        star.facts,
    )


def _replay_and_read(
    sink: ArrivalCounts | CurrentValues | DropAlerts | IncrementalReport,
    rows: DataFrame,
) -> DataFrame:
    replay(rows, sink.follow)
    return sink.read()
