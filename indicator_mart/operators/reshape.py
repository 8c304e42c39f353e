"""Convert between the publisher's wide format, with one column per month, and long rows.

*Sheet rows* store ``headers`` and ``cells`` as arrays, so sheets with different columns can share one
DataFrame. Their other columns identify each row's source and are passed through. Converting
sheet rows to long rows requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.functions.headers import clean_headers, is_present
from indicator_mart.functions.periods import parse_period
from indicator_mart.model import (
    DEFAULT_LAYOUT,
    GROUP_DIM,
    PERIOD_DIM,
    SERVICE_DIM,
    SheetLayout,
)
from indicator_mart.operators.star import Star

LONG_ROW_COLUMNS = ["group_name", "indicator", "period_label", "raw_value"]


def describe_headers(
    sheet_rows: DataFrame, keys: list[str], layout: SheetLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the raw header, cleaned header and role of each column in each sheet, identified by ``keys``."""
    header = F.col("header")
    role = (
        F.when(header == layout.group_header, "group")
        .when(header == layout.indicator_header, "indicator")
        .when(parse_period(header).isNotNull(), "period")
        .otherwise("other")
    )
    return (
        sheet_rows.select(*keys, "headers")
        .distinct()
        .select(
            "*",
            F.posexplode(clean_headers(F.col("headers"))).alias("col_idx", "header"),
        )
        .select(
            *keys,
            "col_idx",
            F.get("headers", "col_idx").alias("raw_header"),
            header,
            role.alias("role"),
        )
        .distinct()
    )


def with_clean_headers(sheet_rows: DataFrame) -> DataFrame:
    """Clean the raw headers and generate names for any cells beyond the last header."""
    padding = F.array_repeat(
        F.lit(None).cast("string"), F.size("cells") - F.size("headers")
    )
    return sheet_rows.withColumn("headers", clean_headers(F.concat("headers", padding)))


def explode_cells(
    sheet_rows: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per non-missing cell, with its ``col_idx`` and ``header``."""
    return (
        sheet_rows.select(
            *_passthrough_columns(sheet_rows),
            "headers",
            F.posexplode("cells").alias("col_idx", "cell"),
        )
        .filter(is_present(F.col("cell"), layout))
        .select(
            *_passthrough_columns(sheet_rows),
            "col_idx",
            F.get("headers", "col_idx").alias("header"),
            "cell",
        )
    )


def unpivot(sheet_rows: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one long row per non-missing cell outside the id columns, regardless of its header.

    Headers must already be cleaned. The id columns are the first match for each id header, in any position;
    a sheet missing either one produces no rows. Cells are not trimmed, and blank ids are not forward-filled.
    """
    group_idx = F.col("_group_idx")
    indicator_idx = F.col("_indicator_idx")

    def get_id_value(position: Column) -> Column:
        cell = F.get("cells", position)
        return F.when(is_present(cell, layout), cell)

    indexed_rows = sheet_rows.withColumns(
        {
            "_group_idx": F.array_position("headers", layout.group_header).cast("int")
            - 1,
            "_indicator_idx": F.array_position("headers", layout.indicator_header).cast(
                "int"
            )
            - 1,
        }
    )
    # Avoid filtering on the two indexes: predicate pushdown would duplicate the header cleaning expression.
    cells = F.when((group_idx >= 0) & (indicator_idx >= 0), F.col("cells"))
    return (
        indexed_rows.withColumns(
            {
                "group_name": get_id_value(group_idx),
                "indicator": get_id_value(indicator_idx),
            }
        )
        .select("*", F.posexplode(cells).alias("col_idx", "raw_value"))
        .filter(
            ~F.col("col_idx").isin(group_idx, indicator_idx)
            & is_present(F.col("raw_value"), layout)
        )
        .withColumn("period_label", F.get("headers", "col_idx"))
        .select(*_passthrough_columns(sheet_rows), "col_idx", *LONG_ROW_COLUMNS)
    )


def as_sheet_rows(wide_df: DataFrame, keys: list[str]) -> DataFrame:
    """Convert a wide DataFrame to sheet rows, casting every column except ``keys`` to a string cell."""
    positional_names = [
        name if name in keys else f"_{position}"
        for position, name in enumerate(wide_df.columns)
    ]
    cells = [
        F.col(name).cast("string") for name in positional_names if name not in keys
    ]
    headers = [name for name in wide_df.columns if name not in keys]
    return wide_df.toDF(*positional_names).select(
        *keys,
        clean_headers(F.lit(headers).cast("array<string>")).alias("headers"),
        F.array(*cells).cast("array<string>").alias("cells"),
    )


def pivot_to_wide(star: Star) -> DataFrame:
    """Pivot to one row per service, calendar year, group and indicator, with the latest loaded values in m01 to m12."""
    month = F.month("period")
    month_aggs = [
        F.max_by("value", F.when(month == n, F.col("fact_id"))).alias(f"m{n:02}")
        for n in range(1, 13)
    ]
    return (
        star.facts.join(star.members(PERIOD_DIM), "period_id")
        .groupBy("service_id", F.year("period").alias("year"), "group_id", "indicator")
        .agg(*month_aggs)
        .join(star.members(SERVICE_DIM), "service_id")
        .join(star.members(GROUP_DIM), "group_id")
        .select(
            "service",
            "year",
            "group_name",
            "indicator",
            *[f"m{n:02}" for n in range(1, 13)],
        )
    )


def _passthrough_columns(sheet_rows: DataFrame) -> list[str]:
    return [name for name in sheet_rows.columns if name not in ("headers", "cells")]
