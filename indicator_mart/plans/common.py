"""Shared query helpers: portal URLs, source years, table readers and temporary marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.analytics.panel import monthly_values, pivot_indicators, with_month
from indicator_mart.functions.text import contains_phrase
from indicator_mart.mart.store import Mart
from indicator_mart.model import (
    FACT_TABLE,
    PERIOD_DIM,
    RESOLUTION_PHRASE,
    RESOLUTION_RATE,
)
from indicator_mart.operators.checks import validate_rows
from indicator_mart.operators.prepare import filter_dated_rows, with_period
from indicator_mart.sources.raw_files import land_files
from indicator_mart.sources.tables import read_star, read_table
from indicator_mart.workspace import new_folder

PORTAL_BASE_URL = "https://portal.example/indicadores/"
URL_TEMPLATE = PORTAL_BASE_URL + "{service}{year}.ods"
YEARS = range(2015, 2020)


def read_dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the long-format rows that have a value and a date label, with the parsed date as ``period``."""
    return filter_dated_rows(with_period(read_table(spark, data_dir, "long_rows")))


def read_validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate all long-format rows, adding ``period``, ``value`` and ``faults``."""
    return validate_rows(read_table(spark, data_dir, "long_rows"))


def read_monthly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts and add their calendar ``month``."""
    return with_month(
        read_table(spark, data_dir, FACT_TABLE),
        read_table(spark, data_dir, PERIOD_DIM.table),
    )


def read_resolution_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly facts for the resolution indicators used in the report."""
    return read_monthly_facts(spark, data_dir).filter(
        contains_phrase(F.col("indicator"), RESOLUTION_PHRASE)
    )


def read_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts as a panel with one ``value`` per series and month."""
    return monthly_values(read_monthly_facts(spark, data_dir))


def read_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the resolution rate as one ``value`` per service, group and month."""
    return pivot_indicators(
        read_monthly_facts(spark, data_dir), {"value": RESOLUTION_RATE}
    )


def new_mart(spark: SparkSession, in_catalog: bool = False) -> Mart:
    """Return an uninitialized mart with a unique directory and, if ``in_catalog`` is set, a unique namespace."""
    location = new_folder(spark, "mart")
    return Mart(
        spark,
        location,
        location.rpartition("/")[2].replace("-", "_") if in_catalog else None,
    )


def copy_mart(spark: SparkSession, data_dir: str, in_catalog: bool = False) -> Mart:
    """Copy the star schema in ``data_dir`` to a new mart that a query can modify."""
    return new_mart(spark, in_catalog).create().fill(read_star(spark, data_dir))


def restore_raw_folder(spark: SparkSession, data_dir: str, raw_dir: str) -> str:
    """Restore the files recorded in the ``landed_files`` table to ``raw_dir``."""
    land_files(read_table(spark, data_dir, "landed_files"), raw_dir)
    return raw_dir
