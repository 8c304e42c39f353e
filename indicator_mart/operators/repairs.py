"""Recover workbooks that a strict load would drop, by repairing the publisher's common formatting errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.functions.headers import clean_headers
from indicator_mart.functions.numbers import parse_comma_value
from indicator_mart.functions.periods import MONTH_NAMES, parse_month_name, parse_period
from indicator_mart.functions.text import fold_name
from indicator_mart.model import SheetLayout
from indicator_mart.operators.prepare import apply_decimal_comma_repairs
from indicator_mart.operators.reshape import LONG_ROW_COLUMNS, unpivot
from indicator_mart.workspace import materialize

_SHORT_MONTH = rf"\A(?:{'|'.join(month[:3] for month in MONTH_NAMES)})/\d\d\z"
_DASH = "-"
_HEADER_REPAIRS = ("moved_headers", "misspelt_headers")
_CELL_REPAIRS = ("merged_groups", "month_names", "dashes", "decimal_commas")


def repair_workbooks(
    decoded: DataFrame, layout: SheetLayout, label_format: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Repair materialized ``decode_workbooks`` output; return files (file_name, problem, repairs) and their long rows.

    The header row is the first row with both id headers, ignoring case, spacing and accents. Merged group cells
    are filled with the merged text, labels such as ``fev/15`` are parsed as months, dashes are treated as missing
    and values such as ``85,5`` are parsed as numbers. ``repairs`` lists the repairs that affected each file.
    """
    rows = decoded.select("file_name", "merges", F.inline("rows"))
    headers = materialize(_find_headers(rows, layout))
    data_rows = rows.join(headers, "file_name").filter(
        F.col("row_idx") > F.col("header_row")
    )

    label = F.col("period_label")
    raw_value = F.col("raw_value")
    repaired_label = F.when(
        label.rlike(_SHORT_MONTH),
        F.date_format(parse_month_name(label), label_format or "yyyy-MM"),
    )
    cells = materialize(
        unpivot(_fill_merged_group_cells(data_rows), layout).withColumns(
            {
                "month_names": repaired_label.isNotNull(),
                "dashes": raw_value == _DASH,
                "decimal_commas": parse_comma_value(raw_value).isNotNull(),
                "period_label": F.coalesce(repaired_label, label),
            }
        )
    )
    dated_cells = cells.filter(parse_period(label, label_format).isNotNull())
    repair_flags = dated_cells.groupBy("file_name").agg(
        *[F.some(name).alias(name) for name in _CELL_REPAIRS]
    )
    repairs = F.array_compact(
        F.array(
            *[F.when(F.col(name), name) for name in (*_HEADER_REPAIRS, *_CELL_REPAIRS)]
        )
    )
    error_message = F.coalesce(
        F.concat(F.lit("not a readable spreadsheet: "), "error"),
        F.when(
            F.col("header_row").isNull(),
            f"no row holds {layout.group_header} and {layout.indicator_header}",
        ),
    )
    files = decoded.filter(F.col("chunk") == 0).select("file_name", "error")
    files = files.join(headers, "file_name", "left").join(
        repair_flags, "file_name", "left"
    )
    return (
        files.select(
            "file_name", error_message.alias("problem"), repairs.alias("repairs")
        ),
        apply_decimal_comma_repairs(cells.filter(~F.col("dashes"))).select(
            "file_name", *LONG_ROW_COLUMNS
        ),
    )


def _find_headers(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Return each file's ``header_row``, if any, and its cleaned ``headers`` with misspelt id headers corrected."""
    id_headers = {
        "group_idx": layout.group_header,
        "indicator_idx": layout.indicator_header,
    }
    text_cells = rows.select("file_name", "row_idx", F.posexplode("cells")).filter(
        F.col("col").rlike(r"\p{L}")
    )
    positions = [
        F.min(F.when(F.col("folded") == F.col(f"{name}_folded"), F.col("pos"))).alias(
            name
        )
        for name in id_headers
    ]
    header_locations = (
        text_cells.withColumn("folded", fold_name(F.col("col")))
        .withColumns(
            {
                f"{name}_folded": fold_name(F.lit(header))
                for name, header in id_headers.items()
            }
        )
        .groupBy("file_name", "row_idx")
        .agg(*positions)
        .dropna()
        .groupBy("file_name")
        .agg(
            *[
                F.min_by(name, "row_idx").alias(name)
                for name in ("row_idx", *id_headers)
            ]
        )
    )

    def correct_header(header: Column, position: Column) -> Column:
        return F.coalesce(
            *[
                F.when(position == F.col(name), canonical)
                for name, canonical in id_headers.items()
            ],
            header,
        )

    return (
        rows.join(header_locations, ["file_name", "row_idx"])
        .withColumn("cleaned", clean_headers(F.col("cells")))
        .withColumn("headers", F.transform("cleaned", correct_header))
        .select(
            "file_name",
            F.col("row_idx").alias("header_row"),
            "group_idx",
            "headers",
            (F.col("row_idx") != layout.header_row).alias("moved_headers"),
            (F.col("headers") != F.col("cleaned")).alias("misspelt_headers"),
        )
    )


def _fill_merged_group_cells(rows: DataFrame) -> DataFrame:
    """Fill each null group cell inside a merged range with that range's text."""
    row_idx = F.col("row_idx")
    group_idx = F.col("group_idx")

    def contains_group_cell(cell_range: Column) -> Column:
        return row_idx.between(
            cell_range["top"], cell_range["bottom"]
        ) & group_idx.between(cell_range["left"], cell_range["right"])

    def fill_cell(position: Column) -> Column:
        return F.coalesce(
            F.get("cells", position), F.when(position == group_idx, F.col("merged"))
        )

    merged_text = F.when(
        F.get("cells", group_idx).isNull(),
        F.get(F.filter("merges", contains_group_cell), 0)["text"],
    )
    cells = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("cells") - 1, group_idx)), fill_cell
    )
    return rows.withColumn("merged", merged_text).select(
        "file_name",
        F.col("merged").isNotNull().alias("merged_groups"),
        "headers",
        cells.alias("cells"),
    )
