"""Streaming tables built from long-format rows: current values, drop alerts and daily row counts.

Records can arrive years late and must still be processed, so none of these jobs sets a watermark.
"""

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from indicator_mart.functions.numbers import percent_change
from indicator_mart.functions.text import contains_phrase
from indicator_mart.model import OBSERVATION_KEY, RESOLUTION_PHRASE
from indicator_mart.operators.checks import validate_rows, filter_valid_rows
from indicator_mart.operators.revisions import latest_value_agg
from indicator_mart.partitioning import reduce_arrow_batches
from indicator_mart.streaming.changelog import DEFAULT_BUCKETS, Changelog
from indicator_mart.streaming.triggers import foreach_batch
from indicator_mart.workspace import materialize

_OBSERVATION_SCHEMA = "service string, group_name string, indicator string, period date"
_SERIES_KEYS = ["service", "group_name", "indicator"]
_LAG_COLUMNS = ("period", "value", "delivered")
_ROW_CLASSES = ("blank", "undated", "invalid", "valid")


class CurrentValues:
    """Tracks the latest value and the delivery count of each observation.

    The table is the job's only state. Besides the current row, it stores one row per earlier delivery
    timestamp (``earlier_at``) of an observation, so duplicates of old deliveries are not counted again.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, num_buckets: int = DEFAULT_BUCKETS
    ):
        key_schema = (
            f"{_OBSERVATION_SCHEMA}, is_current boolean, earlier_at timestamp_ntz"
        )
        value_schema = (
            "value decimal(20,3), last_received_at timestamp_ntz, delivery_count bigint"
        )
        key_columns = [*OBSERVATION_KEY, "is_current", "earlier_at"]
        self._table = Changelog(
            spark,
            f"{base_dir}/values",
            f"{key_schema}, {value_schema}",
            key_columns,
            _SERIES_KEYS,
            num_buckets,
        )
        self._progress_dir = f"{base_dir}/progress"

    def follow(self, long_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts only the observations present in each micro-batch."""
        valid_df = filter_valid_rows(validate_rows(long_df)).select(
            *OBSERVATION_KEY, "received_at", "value"
        )
        return foreach_batch(
            _deduplicate_within_batches(valid_df), self._update, self._progress_dir
        )

    def read(self) -> DataFrame:
        """Return the current values as of the last micro-batch."""
        return (
            self._table.current().filter("is_current").drop("is_current", "earlier_at")
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self._table.history_before(
            batch_id, self._table.buckets_of(batch_df)
        )
        existing_df = history_df.join(
            materialize(batch_df.select("service").distinct()), "service", "left_semi"
        ).select(
            *OBSERVATION_KEY,
            F.coalesce("last_received_at", "earlier_at").alias("received_at"),
            "value",
            F.lit(False).alias("is_new"),
            (~F.col("is_current")).alias("is_noted"),
        )
        combined_df = existing_df.unionByName(
            batch_df.withColumns({"is_new": F.lit(True), "is_noted": F.lit(False)})
        )
        self._table.write(
            _compute_value_updates(
                self._table.spread(combined_df, combined_df.count())
            ),
            batch_id,
            is_spread=True,
        )


class DropAlerts:
    """Flags values that are at most ``share`` times the previous value in their series."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        share: Decimal = Decimal("0.8"),
        phrase: str = RESOLUTION_PHRASE,
        num_buckets: int = DEFAULT_BUCKETS,
    ):
        step_schema = f"{_OBSERVATION_SCHEMA}, previous_period date, previous_value decimal(20,3), value decimal(20,3)"
        state_schema = "received_at timestamp_ntz, is_fall boolean, was_fall boolean"
        self._steps = Changelog(
            spark,
            f"{base_dir}/steps",
            f"{step_schema}, {state_schema}",
            OBSERVATION_KEY,
            _SERIES_KEYS,
            num_buckets,
        )
        self._alerts = Changelog(
            spark,
            f"{base_dir}/alerts",
            f"{step_schema}, change double, is_fall boolean",
            OBSERVATION_KEY,
        )
        self._progress_dir = f"{base_dir}/progress"
        self._share = share
        self._phrase = phrase

    def follow(self, long_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that inserts, updates and retracts alerts for only the series in each micro-batch."""
        valid_df = filter_valid_rows(
            validate_rows(
                long_df.filter(contains_phrase(F.col("indicator"), self._phrase))
            )
        )
        return foreach_batch(
            valid_df.select(*OBSERVATION_KEY, "received_at", "value"),
            self._update,
            self._progress_dir,
        )

    def read(self) -> DataFrame:
        """Return the active alerts. Retracted alerts remain stored with ``is_fall`` cleared."""
        return self._alerts.current().filter("is_fall").drop("is_fall")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._steps.write(self._affected_steps(batch_df, batch_id), batch_id)
        alerts_df = (
            self._steps.written_by(batch_id)
            .filter("is_fall OR was_fall")
            .drop("received_at", "was_fall")
        )
        self._alerts.write(
            alerts_df.withColumn(
                "change", percent_change(F.col("value"), F.col("previous_value"))
            ),
            batch_id,
        )

    def _affected_steps(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the observations in ``batch_df`` and their direct successors, each compared with its predecessor."""
        history_df = self._steps.history_before(
            batch_id, self._steps.buckets_of(batch_df)
        )
        existing_df = history_df.join(
            batch_df.select(*_SERIES_KEYS).distinct(), _SERIES_KEYS, "left_semi"
        )
        series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("period")
        previous_value = F.col("previous_value")
        return (
            existing_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy(*OBSERVATION_KEY)
            .agg(
                F.max("received_at").alias("received_at"),
                latest_value_agg().alias("value"),
                F.max_by("is_fall", "epoch").alias("was_fall"),
                F.some(F.col("epoch").isNull()).alias("delivered"),
            )
            .select(
                "*",
                *[
                    F.lag(name).over(series_window).alias(f"previous_{name}")
                    for name in _LAG_COLUMNS
                ],
            )
            .filter("delivered OR previous_delivered")
            .withColumn(
                "is_fall",
                previous_value.isNotNull()
                & (previous_value > 0)
                & (F.col("value") <= previous_value * self._share),
            )
            .drop("delivered", "previous_delivered")
        )


class ArrivalCounts:
    """Tracks row counts per arrival day: in total, by validation outcome, and for late rows."""

    def __init__(self, spark: SparkSession, base_dir: str):
        counts_schema = ", ".join(
            f"{name}_count bigint" for name in ("row", *_ROW_CLASSES, "late")
        )
        self._table = Changelog(
            spark,
            f"{base_dir}/counts",
            f"received_day date, {counts_schema}",
            ["received_day"],
        )
        self._progress_dir = f"{base_dir}/progress"

    def follow(self, long_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the counts. A year's rows are due by the end of the following March."""
        row_class = (
            F.when(F.col("raw_value").isNull(), "blank")
            .when(F.col("period").isNull(), "undated")
            .when(F.col("faults") == 0, "valid")
            .otherwise("invalid")
        )
        received_day = F.to_date("received_at")
        is_late = F.year(F.add_months(received_day, -3)) > F.col("source_year")
        counts_df = (
            validate_rows(long_df)
            .withColumn("row_class", row_class)
            .groupBy(received_day.alias("received_day"))
            .agg(
                F.count("*").alias("row_count"),
                *[
                    F.count_if(F.col("row_class") == name).alias(f"{name}_count")
                    for name in _ROW_CLASSES
                ],
                F.count_if(is_late).alias("late_count"),
            )
        )
        return self._table.follow(counts_df, self._progress_dir)

    def read(self) -> DataFrame:
        """Return the counts as of the last micro-batch."""
        return self._table.current()


def _compute_value_updates(deliveries_df: DataFrame) -> DataFrame:
    """Return the current row and any unrecorded earlier timestamps for each observation with a new delivery."""
    # Put the hash first so that the sort rarely has to compare strings.
    arrival_window = Window.partitionBy(
        "_hash", "period", "_task", *_SERIES_KEYS
    ).orderBy("received_at")
    same_timestamp_window = arrival_window.rangeBetween(
        Window.currentRow, Window.currentRow
    )
    unbounded_window = arrival_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    received_at = F.col("received_at")
    is_current = F.col("is_current")
    ranked_df = deliveries_df.select(
        *OBSERVATION_KEY,
        received_at,
        F.max("value").over(same_timestamp_window).alias("value"),
        F.max("is_noted").over(same_timestamp_window).alias("is_noted"),
        F.max("is_new").over(unbounded_window).alias("is_touched"),
        F.dense_rank().over(arrival_window).alias("number"),
        F.lead(received_at).over(arrival_window).alias("next_time"),
        F.lead("is_new").over(arrival_window).isNull().alias("is_current"),
    )
    needs_history_row = ~F.col("is_noted") & ~received_at.eqNullSafe(F.col("next_time"))
    return ranked_df.filter(
        F.col("is_touched") & (is_current | needs_history_row)
    ).select(
        *OBSERVATION_KEY,
        is_current,
        F.when(~is_current, received_at).alias("earlier_at"),
        F.when(is_current & received_at.isNotNull(), F.col("value")).alias("value"),
        F.when(is_current, received_at).alias("last_received_at"),
        F.when(is_current, F.col("number").cast("long")).alias("delivery_count"),
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, since all remaining duplicates of a row are shuffled to one task."""
    columns = df.columns
    return reduce_arrow_batches(
        df,
        lambda batch: batch.group_by(columns, use_threads=False).aggregate([]),
        df.schema,
    )
