"""Repair and load workbooks that fail a strict load."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.mart.ingest import (
    DEFAULT_OPTIONS,
    Folders,
    IngestOptions,
    load_files,
    workbook_cells,
)
from indicator_mart.mart.store import Mart
from indicator_mart.model import BATCH_KEY
from indicator_mart.operators.checks import (
    filter_accepted_batches,
    validate_rows,
    validate_batches,
)
from indicator_mart.operators.repairs import repair_workbooks
from indicator_mart.sources.raw_files import (
    is_batch_file_name,
    read_workbook_files,
    with_batch,
    workbook_name,
)
from indicator_mart.sources.workbooks import decode_workbooks
from indicator_mart.workspace import materialize, temporary_tables


def salvage_workbooks(
    mart: Mart,
    raw_dir: str,
    options: IngestOptions = DEFAULT_OPTIONS,
    foreign_files: bool = True,
) -> DataFrame:
    """Repair the workbooks in ``raw_dir`` that yield no facts as is, and load those that then pass validation.

    Valid workbooks are left to the regular load, and raw files are never modified. Each attempted file is logged
    once, with its ``repairs`` or the ``reason`` it still fails. Returns all repair attempts in the load log.
    ``foreign_files`` is passed to ``read_workbook_files``.
    """
    file_name_col = workbook_name(*map(F.col, BATCH_KEY)).alias("file_name")
    repair_attempted = F.col("repairs").isNotNull()
    is_processed = (F.col("load_status") == "loaded") | (
        repair_attempted & (F.col("reading") == options.reading)
    )
    with temporary_tables(mart.spark):
        raw_files = read_workbook_files(mart.spark, raw_dir, foreign_files).filter(
            is_batch_file_name(F.col("file_name"))
        )
        pending_files = raw_files.join(
            mart.records("load_log").filter(is_processed).select(file_name_col),
            "file_name",
            "left_anti",
        )
        decoded = materialize(decode_workbooks(pending_files, options.layout))
        accepted_batches = filter_accepted_batches(
            validate_batches(
                validate_rows(workbook_cells(decoded, options), options.label_format)
            )
        )
        failed_workbooks = materialize(
            decoded.join(
                accepted_batches.select(file_name_col), "file_name", "left_anti"
            )
        )
        if not failed_workbooks.isEmpty():
            files, long_rows = repair_workbooks(
                failed_workbooks, options.layout, options.label_format
            )
            load_files(
                mart,
                files,
                with_batch(long_rows),
                Folders(raw_dir),
                replace(options, on_loaded="replace"),
            )
    return mart.records("load_log").filter(repair_attempted)
