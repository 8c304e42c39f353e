"""Helpers for building small star schemas and long-format DataFrames from tuples."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from indicator_mart.model import MART_COLUMNS, RESOLUTION_RATE, mart_schema
from indicator_mart.operators.star import Star
from indicator_mart.sources.tables import SCHEMAS
from tests.support.compare import make_dataframe

GROUP_IDS = {"ALVURA": 4, "BRELIXO": 3, "OLVUNA": 2, "TEZUVA": 1}

# Rates in the small test sheet as (service_id, group, month of 2015, value). SMALL_REPORT is their expected report.
SMALL_RATES = [
    *[(1, "ALVURA", month, value) for month, value in enumerate([80, 88, 66, 66], 1)],
    *[(1, "BRELIXO", month, value) for month, value in enumerate([50, 0, 40, 50], 1)],
    *[
        (1, "OLVUNA", 1, 90),
        (1, "OLVUNA", 3, 99),
        (1, "TEZUVA", 3, 60),
        (1, "TEZUVA", 4, 75),
    ],
]


def parse_report_rows(*lines: str) -> list[tuple]:
    """Parse one line of values per month into report rows starting in January 2015, reading ``-`` as null."""
    return [
        (
            date(2015, month, 1),
            *[None if value == "-" else Decimal(value) for value in line.split()],
        )
        for month, line in enumerate(lines, 1)
    ]


SMALL_REPORT = parse_report_rows(
    "0 0 0 0 -",
    "-45 55 -55 - -",
    "-3.75 -21.25 3.75 13.75 3.75",
    "16.67 -16.67 8.33 - 8.33",
)


def make_fact_rows(rates: list[tuple], first_id: int = 1) -> list[tuple]:
    return [
        (
            fact_id,
            service_id,
            GROUP_IDS.get(group, 99),
            13 - month,
            RESOLUTION_RATE,
            Decimal(value),
            2015,
        )
        for fact_id, (service_id, group, month, value) in enumerate(rates, first_id)
    ]


def make_star_schema(spark: SparkSession, rates: list[tuple]) -> Star:
    tables = (
        [(service_id, f"S{service_id}") for service_id in {rate[0] for rate in rates}],
        [(group_id, name) for name, group_id in GROUP_IDS.items()],
        [(13 - month, 2015, month, date(2015, month, 1)) for month in range(1, 13)],
        make_fact_rows(rates),
    )
    return Star(
        *[
            make_dataframe(spark, mart_schema(table), rows)
            for table, rows in zip(MART_COLUMNS, tables, strict=True)
        ]
    )


def long_rows(spark: SparkSession, cells: list[tuple], day: int = 1) -> DataFrame:
    """Build long-format 2015 rates from (service, group, month, text) tuples, delivered on ``day`` of January 2016."""
    rows = [
        (s, 2015, g, RESOLUTION_RATE, f"2015-{m:02}", text, datetime(2016, 1, day))
        for s, g, m, text in cells
    ]
    return make_dataframe(spark, SCHEMAS["long_rows"], rows)
