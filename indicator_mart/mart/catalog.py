"""A mart's analyst-facing catalog objects: table metadata and the report view."""

from collections.abc import Sequence
from functools import reduce
from importlib.resources import files
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.functions.text import (
    phrase_pattern,
    quote_identifier,
    quote_literal,
)
from indicator_mart.mart.store import Mart
from indicator_mart.model import (
    FACT_TABLE,
    REPORT_VALUE_TYPE,
    GROUP_DIM,
    MART_COLUMNS,
    PERIOD_DIM,
    RESOLUTION_PHRASE,
    SERVICE_DIM,
)
from indicator_mart.operators.variation import report_columns
from indicator_mart.partitioning import get_partition_routing_keys

REPORT_VIEW = "variation_report"


def publish_report(
    mart: Mart,
    groups: Sequence[str] | None = None,
    phrase: str = RESOLUTION_PHRASE,
    service_order: Literal["service_id", "service"] = "service_id",
    view: str = REPORT_VIEW,
) -> None:
    """Create or replace the variation report as a view, so it reflects all subsequent loads.

    With ``groups``, the report is in wide format: one row per period and one column per group. Otherwise it is
    in long format: one row per period and group, including groups added later. ``service_order`` controls
    whether a period's facts are ordered by service id or service name. Publishing reads no data.

    The view's sort parallelism is based on the size of the fact table. Results stay correct as the mart
    grows; republishing, which every run does, also keeps the partitions small.
    """
    service_join = (
        f" JOIN {mart.name(SERVICE_DIM.table)} USING (service_id)"
        if service_order == "service"
        else ""
    )
    routing_keys = get_partition_routing_keys(mart.star().facts)
    query = _read_sql_template("variation_view").format(
        facts=mart.name(FACT_TABLE) + service_join,
        periods=mart.name(PERIOD_DIM.table),
        groups=mart.name(GROUP_DIM.table),
        phrase_length=len(phrase),
        pattern=quote_literal(phrase_pattern(phrase)),
        service_order=quote_identifier(service_order),
        tasks=f"{len(routing_keys)}, " if routing_keys else "",
        lane=(
            f"get(array({', '.join(map(str, routing_keys))}), block)"
            if routing_keys
            else "block"
        ),
        report=(
            _read_sql_template("long_report").format(figure=REPORT_VALUE_TYPE)
            if groups is None
            else _build_wide_report_sql(groups)
        ),
    )
    comment = f"Mean percent change per period of indicators named like '{phrase}', and each group's deviation from it"
    mart.spark.sql(
        f"CREATE OR REPLACE VIEW {mart.name(view)} COMMENT {quote_literal(comment)} AS\n{query}"
    )


def read_report(mart: Mart, view: str = REPORT_VIEW) -> DataFrame:
    """Read a published report view by name."""
    return mart.spark.table(mart.name(view))


def describe_tables(mart: Mart) -> DataFrame:
    """Return one row of catalog metadata per column of the four mart tables, with each table's row count."""
    return reduce(
        DataFrame.union, [_describe_table(mart, table) for table in MART_COLUMNS]
    )


def _build_wide_report_sql(groups: Sequence[str]) -> str:
    columns = report_columns(groups)
    metric_exprs = {"mean_change": "mean"} | {
        column: f"last_changes[{index}] - mean"
        for index, column in enumerate(columns.values())
    }
    return _read_sql_template("wide_report").format(
        last_changes=", ".join(
            f"max_by(closing_change, block) FILTER (WHERE group_name = {quote_literal(group)})"
            for group in columns
        ),
        columns=", ".join(
            [
                "period",
                *[
                    f"CAST({expr} AS {REPORT_VALUE_TYPE}) AS {quote_identifier(name)}"
                    for name, expr in metric_exprs.items()
                ],
            ]
        ),
    )


def _read_sql_template(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _describe_table(mart: Mart, table: str) -> DataFrame:
    df = mart.spark.table(mart.name(table))
    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.metadata.get("comment")).cast("string").alias("column_comment"),
        )
        for field in df.schema
    ]
    return (
        df.agg(F.count("*").alias("row_count"))
        .select("row_count", F.inline(F.array(*columns)))
        .select(
            F.lit(table).alias("table_name"),
            "column_name",
            "data_type",
            "row_count",
            F.col("column_comment").isNotNull().alias("has_comment"),
            F.lit(mart.spark.catalog.getTable(mart.name(table)).description).alias(
                "table_comment"
            ),
            "column_comment",
        )
    )
