"""Parse raw long rows into typed rows that are ready for validation and loading.

A *dated* row has a non-null raw value and a label that parses as a date. Only dated rows are passed
downstream, which filters out note and year-total columns.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.functions.numbers import is_number, parse_comma_value, parse_value
from indicator_mart.functions.periods import parse_month_name, parse_period
from indicator_mart.functions.rows import evaluate_once
from indicator_mart.model import BATCH_KEY
from indicator_mart.workspace import materialize

DATED_ROW_COLUMNS = [*BATCH_KEY, "group_name", "indicator", "period", "raw_value"]

_MAX_BUFFERED_ROWS = 500_000


def with_period(long_rows: DataFrame, label_format: str | None = None) -> DataFrame:
    """Add ``period``, parsed from each row's label, or null if the label is not a date."""
    return long_rows.withColumn(
        "period", evaluate_once(parse_period(F.col("period_label"), label_format))
    )


def parse_rows(long_rows: DataFrame, label_format: str | None = None) -> DataFrame:
    """Add ``period`` and ``value`` to every row; each is null where parsing fails."""
    return with_period(long_rows, label_format).withColumn(
        "value", evaluate_once(parse_value(F.col("raw_value")))
    )


def has_date_and_text() -> Column:
    """Return a predicate matching rows from ``with_period`` that have both a raw value and a period."""
    return F.col("raw_value").isNotNull() & F.col("period").isNotNull()


def filter_dated_rows(parsed_rows: DataFrame) -> DataFrame:
    """Filter the output of ``with_period`` to dated rows."""
    return parsed_rows.filter(has_date_and_text())


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of each row's period."""
    return rows.withColumns({"year": F.year("period"), "month": F.month("period")})


def describe_labels(long_rows: DataFrame, label_format: str | None = None) -> DataFrame:
    """Return the parsed period and value count of each label, per source year."""
    label_counts = long_rows.groupBy("source_year", "period_label").agg(
        F.count("raw_value").alias("value_count")
    )
    parsed_labels = with_calendar(
        label_counts.withColumn(
            "period", parse_period(F.col("period_label"), label_format)
        )
    )
    in_source_year = (F.col("year") == F.col("source_year")).alias("in_source_year")
    return parsed_labels.select(
        "source_year",
        "period_label",
        "period",
        "year",
        "month",
        in_source_year,
        "value_count",
    )


def preview(dated_rows: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of each batch. The limit is applied both before and after the shuffle."""
    preview_columns = ["period", "group_name", "indicator", "raw_value"]
    batch_window = Window.partitionBy(*BATCH_KEY).orderBy(
        *map(F.asc_nulls_last, preview_columns)
    )
    candidates = _prefilter_top_n(
        dated_rows.select(*BATCH_KEY, *preview_columns), preview_columns, limit
    )
    numbered = candidates.select(
        *BATCH_KEY,
        F.row_number().over(batch_window).alias("position"),
        *preview_columns,
    )
    return numbered.filter(F.col("position") <= limit)


def find_decimal_comma_repairs(dated_rows: DataFrame) -> DataFrame:
    """Return the rows with a non-numeric raw value, with ``repaired_value`` parsed using a decimal comma.

    ``batch_repaired`` is true if every non-numeric row in the batch could be parsed that way.
    """
    repairs = materialize(
        dated_rows.filter(~is_number(F.col("raw_value"))).select(
            *DATED_ROW_COLUMNS,
            parse_comma_value(F.col("raw_value")).alias("repaired_value"),
        )
    )
    batch_results = repairs.groupBy(*BATCH_KEY).agg(
        F.every(F.col("repaired_value").isNotNull()).alias("batch_repaired")
    )
    return repairs.join(materialize(batch_results), BATCH_KEY)


def apply_decimal_comma_repairs(long_rows: DataFrame) -> DataFrame:
    """Rewrite decimal-comma values (see ``find_decimal_comma_repairs``) as plain numbers, leaving others unchanged."""
    raw_value = F.col("raw_value")
    return long_rows.withColumn(
        "raw_value", F.coalesce(parse_comma_value(raw_value).cast("string"), raw_value)
    )


def find_month_label_repairs(long_rows: DataFrame) -> DataFrame:
    """Return each batch's month-name labels, whose values a load silently drops.

    ``is_covered`` is true if the batch also has values under a date label for the same month, in
    which case repairing the label would load the month twice.
    """
    label = F.col("period_label")
    is_dated = F.col("period").isNotNull()
    counts = (
        long_rows.dropna(subset="raw_value")
        .groupBy(*BATCH_KEY, label)
        .agg(F.count("*").alias("value_count"))
    )
    labels = materialize(
        with_period(counts).withColumn("repaired_period", parse_month_name(label))
    )
    covered_months = (
        labels.filter(is_dated)
        .select(*BATCH_KEY, F.trunc("period", "month").alias("repaired_period"))
        .distinct()
    )
    return (
        labels.dropna(subset="repaired_period")
        .join(
            covered_months.withColumn("is_covered", F.lit(True)),
            covered_months.columns,
            "left",
        )
        .select(
            *BATCH_KEY,
            label,
            "repaired_period",
            "value_count",
            F.col("is_covered").isNotNull().alias("is_covered"),
        )
    )


def _prefilter_top_n(rows: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Apply a streaming, map-side top-``limit`` prefilter per batch. A window would sort the whole partition first."""
    sort_key = [(name, "ascending") for name in (*BATCH_KEY, *order_by)]

    def take_top_n(table: pa.Table) -> pa.Table:
        table, row_idx = table.combine_chunks().sort_by(sort_key), np.arange(
            table.num_rows
        )
        grouped = table.append_column("row", pa.array(row_idx)).group_by(
            BATCH_KEY, use_threads=False
        )
        start_offsets = np.sort(
            grouped.aggregate([("row", "min")])["row_min"].to_numpy()
        )
        return table.filter(
            row_idx
            - start_offsets[np.searchsorted(start_offsets, row_idx, "right") - 1]
            < limit
        )

    def prefilter_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_count = [], 0
        for record_batch in record_batches:
            buffer.append(take_top_n(pa.Table.from_batches([record_batch])))
            buffered_count += buffer[-1].num_rows
            if buffered_count > _MAX_BUFFERED_ROWS:
                buffer = [take_top_n(pa.concat_tables(buffer))]
                buffered_count = buffer[0].num_rows
                if buffered_count > _MAX_BUFFERED_ROWS // 2:
                    yield from buffer[0].to_batches()
                    buffer, buffered_count = [], 0
        if buffer:
            yield from take_top_n(pa.concat_tables(buffer)).to_batches()

    return rows.mapInArrow(prefilter_partition, rows.schema)
