"""Command-line interface. Run ``python -m indicator_mart <command> --help`` for usage."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.mart.catalog import publish_report, read_report
from indicator_mart.mart.ingest import (
    Folders,
    IngestOptions,
    reload_republished,
    run_ingest,
)
from indicator_mart.mart.loads import compact
from indicator_mart.mart.merges import merge_members
from indicator_mart.mart.salvage import salvage_workbooks
from indicator_mart.mart.store import Mart
from indicator_mart.model import (
    DEFAULT_LAYOUT,
    NATIONAL_GROUP_NAMES,
    RESOLUTION_PHRASE,
    SheetLayout,
)
from indicator_mart.plans import (
    groups,
    loads,
    models,
    quality,
    reports,
    runs,
    series,
    sheets,
    streams,
    summaries,
)
from indicator_mart.session import build_session
from indicator_mart.sources.database import Database, export_star
from indicator_mart.sources.portal import http_portal
from indicator_mart.sources.snapshots import write_csv
from indicator_mart.streaming.loads import watch_workbooks
from indicator_mart.streaming.triggers import run_available_now
from indicator_mart.workspace import temporary_tables

_LOG_COLUMNS = [
    "service",
    "source_year",
    "file_name",
    "load_status",
    "fact_count",
    "reason",
]
QUERIES = {
    name: query
    for module in (
        runs,
        sheets,
        quality,
        loads,
        reports,
        series,
        groups,
        summaries,
        models,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its temporary tables."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with temporary_tables(spark):
        args.command(spark, args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch, reshape, validate and load the workbooks, then publish the report view."""
    _output_rows(
        _sort_failures_first(_run_portal_job(run_ingest, spark, args, args.on_loaded)),
        args,
    )


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the workbooks again and replace the batches of any that were republished."""
    _output_rows(
        _sort_failures_first(
            _run_portal_job(reload_republished, spark, args, "replace").select(
                *_LOG_COLUMNS
            )
        ),
        args,
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the variation report and show it."""
    mart = _create_mart(spark, args)
    publish_report(mart, args.groups, args.phrase, service_order="service")
    _output_rows(read_report(mart), args)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each workbook that lands in the raw folder."""
    job = watch_workbooks(
        _create_mart(spark, args),
        Folders.under(args.root),
        f"{args.root}/progress",
        _build_ingest_options(args),
    )
    if args.once:
        run_available_now(job)
    else:
        job.run(seconds=60)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove duplicates left in the fact table by append-mode reruns."""
    removed_count = (
        compact(_create_mart(spark, args), args.whole)
        .agg(F.sum("removed_count"))
        .first()[0]
        or 0
    )
    print(f"Removed {removed_count} repeated facts.")


def _salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair and load raw workbooks that previously failed to load."""
    log_df = salvage_workbooks(
        _create_mart(spark, args),
        Folders.under(args.root).raw,
        _build_ingest_options(args),
    )
    _output_rows(
        _sort_failures_first(
            log_df.select(*_LOG_COLUMNS, F.array_join("repairs", " ").alias("repairs"))
        ),
        args,
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the groups whose names differ only in case, spacing or accents."""
    mart = _create_mart(spark, args)
    merge_members(mart, args.keep)
    _output_rows(mart.records("retired_groups").drop("load_id"), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the star schema to a relational database."""
    properties = (
        json.loads(args.properties.read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    export_star(_create_mart(spark, args).star(), Database(args.jdbc_url, properties))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    _output_rows(QUERIES[args.name](spark, args.data_dir), args)


def _create_mart(spark: SparkSession, args: argparse.Namespace) -> Mart:
    return Mart(spark, f"{args.root}/mart", args.namespace).create()


def _build_ingest_options(args: argparse.Namespace) -> IngestOptions:
    return IngestOptions(
        SheetLayout(args.header_row),
        args.label_format,
        decimal_commas=args.decimal_commas,
    )


def _run_portal_job(
    job: Callable, spark: SparkSession, args: argparse.Namespace, on_loaded: str
) -> DataFrame:
    if args.services:
        services_df = spark.createDataFrame(
            [(service,) for service in args.services], "service string"
        )
    else:
        services_df = spark.read.parquet(args.services_table)
    options = replace(
        _build_ingest_options(args),
        on_loaded=on_loaded,
        groups=args.groups,
        phrase=args.phrase,
    )
    options = replace(options, sources_per_load=args.sources_per_load)
    portal = http_portal(args.connections, attempts=args.attempts)
    folders = Folders.under(args.root)
    return job(
        _create_mart(spark, args),
        services_df,
        args.years,
        args.url_template,
        folders,
        portal,
        options,
    )


def _sort_failures_first(sources_df: DataFrame) -> DataFrame:
    return sources_df.orderBy(F.col("reason").isNull(), "service", "source_year")


def _output_rows(df: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        write_csv(df, args.csv)
    else:
        df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="indicator_mart")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run)
    report_parser = add_command("report", _report)
    watch_parser = add_command("watch", _watch)
    compact_parser = add_command("compact", _compact)
    export_parser = add_command("export", _export)
    query_parser = add_command("query", _query)
    reload_parser = add_command("reload", _reload)
    salvage_parser = add_command("salvage", _salvage)
    merge_parser = add_command("merge-groups", _merge)
    for subparser in (
        run_parser,
        report_parser,
        watch_parser,
        compact_parser,
        export_parser,
        reload_parser,
        salvage_parser,
        merge_parser,
    ):
        subparser.add_argument(
            "--root",
            required=True,
            help="shared folder for raw files, snapshots and the mart",
        )
        subparser.add_argument(
            "--namespace",
            default="indicator_mart",
            help="the mart's schema in the catalog",
        )

    for subparser in (run_parser, reload_parser):
        services_group = subparser.add_mutually_exclusive_group(required=True)
        services_group.add_argument("--services", nargs="+")
        services_group.add_argument(
            "--services-table",
            help="Parquet table with a service column, for long lists",
        )
        subparser.add_argument("--years", nargs="+", type=int, required=True)
        subparser.add_argument(
            "--url-template",
            required=True,
            help="a workbook's address, with {service} and {year}",
        )
        subparser.add_argument(
            "--connections", type=int, default=16, help="requests to have open at once"
        )
        subparser.add_argument(
            "--attempts",
            type=int,
            default=3,
            help="tries for a request whose failure may pass",
        )
        subparser.add_argument(
            "--sources-per-load", type=int, default=IngestOptions.sources_per_load
        )
    run_parser.add_argument(
        "--on-loaded", choices=["skip", "replace", "append"], default="skip"
    )
    compact_parser.add_argument(
        "--whole", action="store_true", help="write the table afresh, as one load"
    )
    merge_parser.add_argument(
        "--keep",
        nargs="+",
        default=NATIONAL_GROUP_NAMES,
        help="spellings that survive, however rare",
    )
    watch_parser.add_argument(
        "--once", action="store_true", help="load what has landed and stop"
    )
    export_parser.add_argument("--jdbc-url", required=True)
    export_parser.add_argument(
        "--properties",
        type=Path,
        help="JSON file with the user, password and other settings",
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data-dir",
        required=True,
        help="folder with a <table>.parquet for each table that is read",
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {run_query.__doc__.splitlines()[0]}"
        for name, run_query in QUERIES.items()
    )
    for subparser in (run_parser, reload_parser, watch_parser, salvage_parser):
        subparser.add_argument(
            "--header-row",
            type=int,
            default=DEFAULT_LAYOUT.header_row,
            help="counted from 0",
        )
        subparser.add_argument(
            "--label-format",
            help="Spark datetime pattern of the month headers, if not ISO",
        )
        subparser.add_argument(
            "--decimal-commas",
            action="store_true",
            help="read 85,5 as 85.5 instead of rejecting it",
        )
    for subparser in (run_parser, reload_parser, report_parser):
        subparser.add_argument(
            "--groups",
            nargs="+",
            help="the report's columns; by default, a row per period and group",
        )
        subparser.add_argument(
            "--phrase",
            default=RESOLUTION_PHRASE,
            help="what the reported indicators' names hold",
        )
    for subparser in (
        run_parser,
        reload_parser,
        report_parser,
        salvage_parser,
        merge_parser,
        query_parser,
    ):
        subparser.add_argument(
            "--csv",
            help="write the whole result to this new folder instead of printing it",
        )
        subparser.add_argument(
            "--show", type=int, default=1000, help="how many rows to print"
        )
    return parser
