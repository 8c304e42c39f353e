"""Incrementally maintain the variation report from a stream of facts that may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from indicator_mart.functions.text import quote_identifier
from indicator_mart.model import (
    REPORT_VALUE_TYPE,
    NATIONAL_GROUP_NAMES,
    RESOLUTION_PHRASE,
)
from indicator_mart.operators import variation
from indicator_mart.streaming.changelog import DEFAULT_BUCKETS, Changelog
from indicator_mart.streaming.triggers import foreach_batch
from indicator_mart.workspace import materialize

_FACT_SCHEMA = "group_id bigint, period date, service_id bigint, indicator string, value decimal(20,3), fact_id bigint"
_CELL_SCHEMA = (
    "group_id bigint, period date, fact_count bigint, default_count bigint, change_sum decimal(38,13), "
    "first_value decimal(20,3), last_value decimal(20,3), last_change decimal(38,13)"
)
# Partial aggregates per group bucket and period. Only groups with a report column keep their own row and name.
_SHARD_KEYS = ["share", "period", "group_name"]
_SHARD_SCHEMA = (
    "share int, period date, group_name string, fact_count bigint, change_sum decimal(38,13), "
    "last_change decimal(38,13)"
)


class IncrementalReport:
    """A materialized report that is updated on every micro-batch.

    Each cell (one group in one period) is aggregated independently. A micro-batch recomputes only the
    cells with new facts, then links consecutive cells within the affected group buckets. That step is
    where a late fact corrects the subsequent change. The report combines the per-bucket partial aggregates.
    """

    def __init__(
        self,
        base_dir: str,
        groups: DataFrame,
        periods: DataFrame,
        columns: Sequence[str] = NATIONAL_GROUP_NAMES,
        phrase: str = RESOLUTION_PHRASE,
        num_buckets: int = DEFAULT_BUCKETS,
    ):
        spark = groups.sparkSession
        metric_columns = ["mean_change", *variation.report_columns(columns).values()]
        report_schema = ", ".join(
            [
                "period date",
                *[
                    f"{quote_identifier(name)} {REPORT_VALUE_TYPE}"
                    for name in metric_columns
                ],
            ]
        )
        self._facts = Changelog(
            spark,
            f"{base_dir}/facts",
            _FACT_SCHEMA,
            (),
            variation.CELL_KEYS,
            num_buckets,
        )
        self._cells = Changelog(
            spark,
            f"{base_dir}/cells",
            _CELL_SCHEMA,
            variation.CELL_KEYS,
            ["group_id"],
            num_buckets,
        )
        self._shares = Changelog(
            spark, f"{base_dir}/shares", _SHARD_SCHEMA, _SHARD_KEYS
        )
        self._report = Changelog(spark, f"{base_dir}/report", report_schema, ["period"])
        self._groups = groups
        self._periods = periods
        self._columns = columns
        self._phrase = phrase
        self._progress_dir = f"{base_dir}/progress"

    def follow(self, facts_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that keeps the report up to date."""
        filtered_df = variation.filter_facts_by_indicator(
            facts_df, self._periods, self._phrase
        )
        return foreach_batch(filtered_df, self._update, self._progress_dir)

    def read(self) -> DataFrame:
        """Return the report as of the last micro-batch."""
        return self._report.current().orderBy("period")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._facts.write(batch_df, batch_id)
        affected_keys_df = materialize(batch_df.select(*variation.CELL_KEYS).distinct())
        affected_facts_df = self._facts.current(
            self._facts.buckets_of(affected_keys_df)
        ).join(affected_keys_df, variation.CELL_KEYS, "left_semi")
        self._cells.write(
            variation.summarize_cells(
                variation.with_previous_value(affected_facts_df, variation.CELL_KEYS)
            ),
            batch_id,
        )

        cells_df = variation.link_cells(
            self._cells.current(self._cells.buckets_of(affected_keys_df))
        )
        report_group_name = F.when(
            F.col("group_name").isin(list(self._columns)), F.col("group_name")
        )
        shards_df = (
            variation.join_group_names(cells_df, self._groups)
            .withColumns(
                {"share": self._cells.bucket(), "group_name": report_group_name}
            )
            .groupBy(*_SHARD_KEYS)
            .agg(
                F.sum("fact_count").alias("fact_count"),
                F.sum("change_sum").cast("decimal(38,13)").alias("change_sum"),
                F.max("last_change").alias("last_change"),
            )
        )
        self._shares.write(shards_df, batch_id)
        self._report.write(
            variation.build_wide_report(self._shares.current(), self._columns), batch_id
        )
