"""Workbook audits for problems that a load would detect late or miss entirely."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.functions.headers import has_id_headers, is_present
from indicator_mart.functions.periods import parse_period
from indicator_mart.functions.text import strip_space
from indicator_mart.model import DEFAULT_LAYOUT, SheetLayout
from indicator_mart.operators.reshape import LONG_ROW_COLUMNS, unpivot
from indicator_mart.sources.workbooks import extract_data_rows, decode_workbooks
from indicator_mart.workspace import materialize


def audit_layouts(files: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Detect each workbook's actual header row; ``status`` is 'ok', 'moved', 'no_header' or 'unreadable'."""
    labels = F.col("labels")
    period_column_count = F.size(
        F.filter(labels, lambda label: parse_period(label).isNotNull())
    )
    row_profiles = materialize(
        decode_workbooks(files, layout)
        .select("file_name", "sheet_count", F.inline_outer("rows"))
        .withColumn("labels", F.transform("cells", strip_space))
        .select(
            "file_name",
            "sheet_count",
            "row_idx",
            F.exists("cells", lambda cell: is_present(cell, layout)).alias("is_filled"),
            F.when(has_id_headers(labels, layout), period_column_count).alias(
                "period_columns"
            ),
        )
    )
    header_idx = F.when(F.col("period_columns").isNotNull(), F.col("row_idx"))
    headers = row_profiles.groupBy("file_name").agg(
        F.max("sheet_count").alias("sheet_count"),
        F.min(header_idx).alias("header_row"),
        F.min_by("period_columns", header_idx).alias("period_columns"),
    )
    header_row = F.col("header_row")
    data_row_count = F.when(
        header_row.isNotNull(),
        F.count_if(F.col("is_filled") & (F.col("row_idx") > header_row)),
    )
    status = (
        F.when(F.col("sheet_count").isNull(), "unreadable")
        .when(header_row.isNull(), "no_header")
        .when(header_row != layout.header_row, "moved")
        .otherwise("ok")
    )
    return (
        headers.join(
            row_profiles.select("file_name", "row_idx", "is_filled"), "file_name"
        )
        .groupBy(*headers.columns)
        .agg(data_row_count.alias("data_rows"))
        .select(
            "file_name",
            status.alias("status"),
            "sheet_count",
            "header_row",
            "period_columns",
            "data_rows",
        )
    )


def diff_workbook_versions(
    version_pairs: DataFrame, layout: SheetLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the long rows whose occurrence counts differ between two versions of a workbook.

    ``version_pairs`` has a ``file_name`` and the binary content of its ``landed`` and ``portal`` versions.
    Byte-identical versions, the common case, are not decoded.
    """
    landed, portal = F.col("landed"), F.col("portal")
    versions = version_pairs.filter(~landed.eqNullSafe(portal)).select(
        "file_name",
        F.stack(F.lit(2), F.lit("landed"), landed, F.lit("portal"), portal).alias(
            "edition", "content"
        ),
    )
    long_rows = unpivot(
        extract_data_rows(
            decode_workbooks(versions, layout, ["file_name", "edition"]), layout
        ),
        layout,
    )
    counts = long_rows.groupBy("file_name", *LONG_ROW_COLUMNS).agg(
        *[
            F.count_if(F.col("edition") == version).alias(f"{version}_count")
            for version in ("landed", "portal")
        ]
    )
    return counts.filter(F.col("landed_count") != F.col("portal_count"))
