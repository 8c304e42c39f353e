"""Queries for the steps that transform workbooks into typed, long-format rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.mart.ingest import LONG_SNAPSHOT_SCHEMA, write_long_snapshots
from indicator_mart.mart.loads import CLEAN_ROW_COLUMNS, write_clean_snapshots
from indicator_mart.model import BATCH_KEY
from indicator_mart.operators import audits, prepare, reshape
from indicator_mart.plans.common import (
    PORTAL_BASE_URL,
    read_dated_rows,
    restore_raw_folder,
)
from indicator_mart.sources.raw_files import (
    is_workbook,
    read_workbook_files,
    repartition_files,
)
from indicator_mart.sources.snapshots import read_csv, write_csv
from indicator_mart.sources.tables import read_table
from indicator_mart.sources.workbooks import (
    extract_data_rows,
    decode_workbooks,
    find_file_problems,
)
from indicator_mart.workspace import materialize, new_folder


def sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the workbooks in the raw folder into one row per cell, with its position and header."""
    raw_dir = restore_raw_folder(spark, data_dir, new_folder(spark, "raw"))
    return reshape.explode_cells(
        extract_data_rows(
            decode_workbooks(read_workbook_files(spark, raw_dir, foreign_files=False))
        )
    )


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each workbook in the raw folder into a long-format CSV snapshot and read the snapshots back.

    Unusable files and their failure reasons are listed in ``unusable``, next to the snapshots.
    """
    work_dir = new_folder(spark, "reshape")
    raw_dir = restore_raw_folder(spark, data_dir, f"{work_dir}/raw")
    decoded = materialize(
        decode_workbooks(read_workbook_files(spark, raw_dir, foreign_files=False))
    )
    long_rows = reshape.unpivot(extract_data_rows(decoded))
    value_counts = long_rows.groupBy("file_name").agg(F.count("*").alias("value_count"))
    file_statuses = materialize(
        find_file_problems(decoded).join(value_counts, "file_name", "left")
    )
    write_long_snapshots(long_rows, file_statuses, f"{work_dir}/long")
    write_csv(file_statuses.dropna(subset="problem"), f"{work_dir}/unusable")
    return read_csv(spark, f"{work_dir}/long", LONG_SNAPSHOT_SCHEMA)


def workbook_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed workbook is readable and has the expected header layout."""
    return audits.audit_layouts(
        repartition_files(_read_landed_workbooks(spark, data_dir))
    )


def republished_file_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values changed on the portal since a workbook landed; ingestion does not refetch landed files."""
    landed_files = _read_landed_workbooks(spark, data_dir).select(
        F.concat(F.lit(PORTAL_BASE_URL), "file_name").alias("url"),
        "file_name",
        F.col("content").alias("landed"),
    )
    portal_files = read_table(spark, data_dir, "portal_files").filter(
        F.col("http_status") < 400
    )
    return audits.diff_workbook_versions(
        repartition_files(
            landed_files.join(
                portal_files.withColumnRenamed("content", "portal"), "url"
            )
        )
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each decoded sheet's headers and classify its columns as group, indicator, period or other."""
    return reshape.describe_headers(
        read_table(spark, data_dir, "sheet_rows"), BATCH_KEY
    )


def unpivot_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot decoded sheets with varying columns into one long-format table, dropping missing values."""
    return reshape.unpivot(
        reshape.with_clean_headers(read_table(spark, data_dir, "sheet_rows"))
    )


def parse_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date and value count for each column label."""
    return prepare.describe_labels(read_table(spark, data_dir, "long_rows"))


def prepare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated row with its typed value, period, year and month."""
    rows = prepare.with_calendar(
        prepare.filter_dated_rows(
            prepare.parse_rows(read_table(spark, data_dir, "long_rows"))
        )
    )
    return rows.select(
        *BATCH_KEY,
        "group_name",
        "indicator",
        "raw_value",
        "value",
        "period",
        "year",
        "month",
    )


def csv_clean_snapshot(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Write each batch's dated rows to CSV ``runs`` times and read back the final snapshots."""
    rows = prepare.with_period(read_table(spark, data_dir, "long_rows"))
    snapshot_dir = new_folder(spark, "clean")
    batches = materialize(
        rows.groupBy(*BATCH_KEY).agg(
            F.count_if(prepare.has_date_and_text()).alias("dated_count")
        )
    )
    for _ in range(runs):
        write_clean_snapshots(rows, batches, snapshot_dir)
    return read_csv(spark, snapshot_dir, rows.select(*CLEAN_ROW_COLUMNS).schema).fillna(
        "", "service"
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five dated rows of each batch."""
    return prepare.preview(read_dated_rows(spark, data_dir))


def _read_landed_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files").filter(
        is_workbook(F.col("file_name"))
    )
