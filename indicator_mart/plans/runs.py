"""Queries for portal ingestion: the source manifest, downloads, the full pipeline and follow-up runs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.mart.catalog import read_report
from indicator_mart.mart.ingest import (
    Folders,
    IngestOptions,
    reload_republished,
    run_ingest,
)
from indicator_mart.mart.salvage import salvage_workbooks
from indicator_mart.mart.store import Mart
from indicator_mart.model import NATIONAL_GROUP_NAMES
from indicator_mart.operators.star import denormalize_facts
from indicator_mart.plans.common import (
    URL_TEMPLATE,
    YEARS,
    new_mart,
    restore_raw_folder,
)
from indicator_mart.sources import portal
from indicator_mart.sources.tables import read_table
from indicator_mart.workspace import materialize, new_folder


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workbooks to ingest, one per service and year, with file name and URL."""
    return portal.source_manifest(
        read_table(spark, data_dir, "wanted_services"), YEARS, URL_TEMPLATE
    )


def fetch_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each workbook in the manifest into the raw folder and return its fetch status and fingerprint."""
    raw_dir = restore_raw_folder(spark, data_dir, new_folder(spark, "raw"))
    recorded_portal = portal.recorded_portal(
        read_table(spark, data_dir, "portal_files")
    )
    return portal.with_fingerprints(
        portal.fetch(source_manifest(spark, data_dir), raw_dir, recorded_portal),
        raw_dir,
    )


def portal_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline against a new mart and read the published variation report."""
    mart = new_mart(spark, in_catalog=True)
    _make_portal_job_runner(mart, data_dir, NATIONAL_GROUP_NAMES)(run_ingest)
    return read_report(mart)


def run_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline against a new mart and return each source's fetch and load status."""
    return _make_portal_job_runner(new_mart(spark, in_catalog=True), data_dir)(
        run_ingest
    ).drop("reason")


def reload_republished_sources(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Run the full pipeline, reload republished workbooks ``runs`` times, and return the report before and after."""
    mart = new_mart(spark, in_catalog=True)
    run_job = _make_portal_job_runner(mart, data_dir)

    def read_prefixed_report(prefix: str) -> DataFrame:
        return read_report(mart).toDF(
            "period",
            "group_name",
            f"{prefix}_mean",
            f"{prefix}_deviation",
            f"{prefix}_count",
        )

    run_job(run_ingest)
    old_report = materialize(read_prefixed_report("old"))
    for _ in range(runs):
        run_job(reload_republished)
    return old_report.join(
        read_prefixed_report("new"), ["period", "group_name"], "full"
    )


def salvage_rejected_workbooks(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Repair and load the landed workbooks that a strict load rejects, ``runs`` times, and return their facts."""
    mart = new_mart(spark).create()
    raw_dir = restore_raw_folder(spark, data_dir, new_folder(spark, "raw"))
    for _ in range(runs):
        salvage_workbooks(mart, raw_dir, foreign_files=False)
    return denormalize_facts(mart.star())


def _make_portal_job_runner(
    mart: Mart, data_dir: str, groups: Sequence[str] | None = None
) -> Callable[[Callable], DataFrame]:
    """Restore the raw folder and return a runner for jobs like ``run_ingest``, bound to it and the recorded portal."""
    spark = mart.spark
    folders = Folders.under(new_folder(spark, "run"))
    restore_raw_folder(spark, data_dir, folders.raw)
    services = read_table(spark, data_dir, "wanted_services")
    recorded_portal = portal.recorded_portal(
        read_table(spark, data_dir, "portal_files")
    )
    return lambda job: job(
        mart,
        services,
        YEARS,
        URL_TEMPLATE,
        folders,
        recorded_portal,
        IngestOptions(groups=groups),
    )
