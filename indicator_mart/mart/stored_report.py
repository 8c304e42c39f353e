"""Persisted percent change and period mean tables, refreshed incrementally when the facts change."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.mart.store import Mart
from indicator_mart.model import RESOLUTION_PHRASE
from indicator_mart.operators import variation
from indicator_mart.operators.variation import CELL_KEYS, FACT_ORDER
from indicator_mart.workspace import (
    list_child_names,
    make_folder,
    materialize,
    move_folder,
)

_CHANGES_SCHEMA = (
    "fact_id bigint, group_id bigint, group_name string, value decimal(20,3), previous_value decimal(20,3), "
    "change double, period date"
)
_MEANS_SCHEMA = "period date, mean_change decimal(20,2), fact_count bigint, group_count bigint, default_count bigint"
_SUM_TYPE = "decimal(38,3)"


@dataclass(frozen=True)
class StoredReport:
    """Report tables for ``mart``, stored under ``folder``.

    A refresh compares a summary of each stored cell (one group in one period) with the mart, so it detects
    added, replaced, compacted or moved facts, and is safe to rerun after a partial failure. The changes
    table is partitioned by period, and only affected partitions are overwritten. The means are written
    last, as a new version named after the last fact id they include.
    """

    mart: Mart
    folder: str
    phrase: str = RESOLUTION_PHRASE

    def store(self) -> "StoredReport":
        """Compute and write both tables from all facts."""
        star = self.mart.star()
        facts = variation.filter_facts_by_indicator(
            star.facts, star.periods, self.phrase
        )
        self._write_changes(
            variation.compute_fact_changes(
                variation.with_previous_value(facts), star.groups, "group_id"
            )
        )
        self._write_means(
            variation.compute_period_means(
                self._changes().groupBy(*CELL_KEYS).agg(*variation.cell_aggregates())
            )
        )
        return self

    def refresh(self) -> DataFrame:
        """Apply the fact changes since the last write and return a per-period summary of their effect.

        ``added_count`` counts new facts, and ``restated_count`` counts existing facts whose
        previous value has changed.
        """
        star = self.mart.star()
        old_means = self.means()
        stored_changes = self._changes()
        is_added = F.col("fact_id") > self._last_version()
        facts = variation.filter_facts_by_indicator(
            star.facts, star.periods, self.phrase
        )
        cells = materialize(
            _compare_cells(facts, star.groups, stored_changes, is_added)
        )

        lagged_facts = variation.with_previous_value(
            facts.join(
                cells.filter("is_needed").select(*CELL_KEYS, "is_stale"), CELL_KEYS
            )
        )
        recomputed = materialize(
            variation.compute_fact_changes(
                lagged_facts.filter("is_stale"), star.groups, "group_id"
            )
        )
        stale_cells = cells.filter("is_stale")
        stale_periods = stale_cells.agg(F.collect_set("period")).first()[0]
        is_affected = F.col("period").isin(stale_periods)
        old_values = stored_changes.filter(is_affected).select(
            "fact_id", F.col("previous_value").alias("stored_previous")
        )
        restated = recomputed.join(old_values, "fact_id").filter(
            ~F.col("previous_value").eqNullSafe(F.col("stored_previous"))
        )
        restated = materialize(
            restated.groupBy("period").agg(F.count("*").alias("restated_count"))
        )
        if stale_periods:
            self._write_changes(
                stored_changes.filter(is_affected)
                .join(stale_cells, CELL_KEYS, "left_anti")
                .unionByName(recomputed)
            )

        recomputed_totals = recomputed.groupBy(*CELL_KEYS).agg(
            *variation.cell_aggregates()
        )
        unchanged_totals = cells.filter("NOT is_stale").select(
            *recomputed_totals.columns
        )
        self._write_means(
            variation.compute_period_means(unchanged_totals.union(recomputed_totals))
        )
        return (
            self.means()
            .select("period", F.col("mean_change").alias("new_mean"))
            .join(
                old_means.select("period", F.col("mean_change").alias("old_mean")),
                "period",
                "left",
            )
            .join(
                cells.groupBy("period").agg(F.sum("added_count").alias("added_count")),
                "period",
            )
            .join(restated, "period", "left")
            .select("period", "old_mean", "new_mean", "added_count", "restated_count")
            .fillna(0, "restated_count")
        )

    def changes(self) -> DataFrame:
        """Return the stored change of each matching fact. Periods with no facts left stay on disk but are excluded."""
        return self._changes().join(self.means(), "period", "left_semi")

    def means(self) -> DataFrame:
        """Return the stored mean change of each period."""
        return self.mart.spark.read.schema(_MEANS_SCHEMA).parquet(
            f"{self.folder}/means/{self._last_version()}"
        )

    def _changes(self) -> DataFrame:
        return self.mart.spark.read.schema(_CHANGES_SCHEMA).parquet(
            f"{self.folder}/changes"
        )

    def _last_version(self) -> int | None:
        names = list_child_names(self.mart.spark, f"{self.folder}/means")
        return max((int(name) for name in names if name.isdigit()), default=None)

    def _write_changes(self, changes: DataFrame) -> None:
        make_folder(self.mart.spark, f"{self.folder}/changes")
        # Range partitioning spreads a skewed period across tasks while keeping the others to one or two files each.
        writer = changes.repartitionByRange("period", "fact_id").write.partitionBy(
            "period"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.folder}/changes", "overwrite"
        )

    def _write_means(self, means: DataFrame) -> None:
        version = self.mart.last_fact_id()
        staging_path = f"{self.folder}/means/staged-{uuid.uuid4().hex}"
        if version != self._last_version():
            means.write.parquet(staging_path)
            move_folder(self.mart.spark, staging_path, f"{self.folder}/means/{version}")


def _compare_cells(
    facts: DataFrame, groups: DataFrame, stored_changes: DataFrame, is_added: Column
) -> DataFrame:
    """Return every cell in the mart or in ``stored_changes``, with its stored totals and ``added_count``.

    ``is_stale`` is true if the cell's facts or the value carried over from the preceding cell have changed.
    A cell's previous values are the carried value plus all of its own values except the last, so comparing
    their sum detects a change without a sort. ``is_needed`` is true if the cell or the next in its group is stale.
    """
    group_window = Window.partitionBy("group_id").orderBy("period")
    fingerprint_aggs = [
        F.count("*").alias("facts"),
        F.bit_xor(F.xxhash64("fact_id")).alias("ids"),
    ]
    carried_value = F.lag("last_value").over(group_window)
    previous_sum = (
        F.col("value_sum") - F.col("last_value") + F.coalesce(carried_value, F.lit(0))
    )
    current_cells = (
        facts.groupBy(*CELL_KEYS)
        .agg(
            *fingerprint_aggs,
            F.sum("value").alias("value_sum"),
            F.max_by("value", F.struct(*FACT_ORDER)).alias("last_value"),
            F.count_if(is_added).alias("added_count"),
        )
        .join(groups, "group_id", "left_semi")
        .withColumn("opens", carried_value.isNull())
        .withColumn("previous_sum", previous_sum.cast(_SUM_TYPE))
        .select(
            *CELL_KEYS,
            "added_count",
            F.struct("facts", "ids", "opens", "previous_sum").alias("current"),
        )
    )
    stored_summary = F.struct(
        *fingerprint_aggs,
        F.some(F.col("previous_value").isNull()).alias("opens"),
        F.sum(F.coalesce("previous_value", F.lit(0)))
        .cast(_SUM_TYPE)
        .alias("previous_sum"),
    )
    is_stale = ~F.col("current").eqNullSafe(F.col("stored"))
    next_is_stale = F.lead(
        F.when(F.col("current").isNotNull(), is_stale), 1, False
    ).over(group_window)
    return (
        current_cells.join(
            stored_changes.groupBy(*CELL_KEYS).agg(
                stored_summary.alias("stored"), *variation.cell_aggregates()
            ),
            CELL_KEYS,
            "full",
        )
        .withColumns(
            {
                "is_stale": is_stale,
                "is_needed": is_stale | F.coalesce(next_is_stale, F.lit(True)),
            }
        )
        .drop("current", "stored")
    )
