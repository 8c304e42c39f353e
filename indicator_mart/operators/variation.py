"""The variation report: percent changes, their mean per period and each group's deviation from it.

The report is built in stages that progressively reduce the data::

    filter_facts_by_indicator -> with_previous_value -> summarize_cells -> join_group_names -> build_wide_report

A *cell* is one group in one period. The group dimension is joined only at cell grain, where there are no hot keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicator_mart.functions.numbers import (
    change_or_zero,
    decimal_change,
    round_for_report,
)
from indicator_mart.functions.text import contains_phrase
from indicator_mart.model import BATCH_KEY, NATIONAL_GROUP_NAMES, RESOLUTION_PHRASE
from indicator_mart.operators.checks import filter_valid_rows
from indicator_mart.operators.ordering import with_lag, with_rank
from indicator_mart.operators.star import Star
from indicator_mart.workspace import materialize

# A group's series spans all its services, so several facts can share a period. This sort order
# breaks those ties and determines the last fact in each period.
FACT_ORDER = ("period", "service_id", "indicator", "value", "fact_id")
PER_GROUP = ("group_id",)
PER_GROUP_AND_SERVICE = ("group_id", "service_id")
CELL_KEYS = ["group_id", "period"]
_REPORT_CELL_COLUMNS = [
    "period",
    "group_name",
    "fact_count",
    "change_sum",
    "last_change",
]

GROUPS_PER_PAGE = 20


def filter_facts_by_indicator(
    facts: DataFrame, periods: DataFrame, phrase: str = RESOLUTION_PHRASE
) -> DataFrame:
    """Return the facts whose indicator contains ``phrase``, each with its period date."""
    return (
        facts.filter(contains_phrase(F.col("indicator"), phrase))
        .join(periods.select("period_id", "period"), "period_id")
        .select("group_id", *FACT_ORDER)
    )


def indicator_coverage(facts: DataFrame, phrase: str = RESOLUTION_PHRASE) -> DataFrame:
    """Count the facts, groups and services per indicator, and flag whether its name contains ``phrase``."""
    series_counts = facts.groupBy("indicator", "group_id", "service_id").count()
    return series_counts.groupBy("indicator").agg(
        contains_phrase(F.col("indicator"), phrase).alias("is_match"),
        F.sum("count").alias("fact_count"),
        F.count_distinct("group_id").alias("group_count"),
        F.count_distinct("service_id").alias("service_count"),
    )


def with_previous_value(
    facts: DataFrame, series_keys: Sequence[str] = PER_GROUP
) -> DataFrame:
    """Add each fact's ``previous_value`` within its series, skipping missing periods, and its ``sequence``.

    The facts are counted, sampled and then sorted, so they are materialized first to read the source only once.
    """
    return with_lag(
        materialize(facts),
        series_keys,
        [name for name in FACT_ORDER if name not in series_keys],
        "value",
    )


def join_group_names(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``group_name``, dropping rows with no matching group."""
    return rows.join(groups.select("group_id", "group_name"), "group_id")


def compute_fact_changes(
    lagged_facts: DataFrame, groups: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add the group name and unrounded change to the output of ``with_previous_value``, keeping ``extra_columns``."""
    change = change_or_zero(F.col("value"), F.col("previous_value"))
    return join_group_names(lagged_facts, groups).select(
        "fact_id",
        "group_name",
        "period",
        "value",
        "previous_value",
        change.alias("change"),
        *extra_columns,
    )


def compute_deviations(changes: DataFrame) -> DataFrame:
    """Compute the deviation of each ``compute_fact_changes`` row from its period's unrounded mean change."""
    changes = materialize(changes.select("fact_id", "period", "group_name", "change"))
    means = changes.groupBy("period").agg(F.avg("change").alias("mean_change"))
    # Safe to broadcast: there is one row per period regardless of the number of facts.
    return (
        changes.join(F.broadcast(means), "period")
        .select(
            *changes.columns,
            "mean_change",
            (F.col("change") - F.col("mean_change")).alias("deviation"),
        )
        .orderBy("period", "group_name", "fact_id")
    )


def cell_aggregates() -> list[Column]:
    """Return the per-cell aggregates used for the period mean. The input facts must have a ``previous_value`` column."""
    previous = F.col("previous_value")
    return [
        F.count("*").alias("fact_count"),
        F.count_if(previous.isNull() | (previous == 0)).alias("default_count"),
        F.sum(_percent_change()).alias("change_sum"),
    ]


def summarize_cells(lagged_facts: DataFrame) -> DataFrame:
    """Aggregate the output of ``with_previous_value`` into each cell's totals, first and last values, and last change."""
    return lagged_facts.groupBy(*CELL_KEYS).agg(
        *cell_aggregates(),
        F.min_by("value", "sequence").alias("first_value"),
        F.max_by("value", "sequence").alias("last_value"),
        F.max_by(_percent_change(), "sequence").alias("last_change"),
    )


def link_cells(cells: DataFrame) -> DataFrame:
    """Combine independently summarized cells into one series per group, using the previous cell's last value."""
    previous_last_value = F.col("carried")
    first_change = decimal_change(F.col("first_value"), previous_last_value)
    group_window = Window.partitionBy("group_id").orderBy("period")
    linked_cells = cells.withColumn(
        "carried", F.lag("last_value").over(group_window)
    ).withColumns(
        {
            "default_count": F.col("default_count")
            - F.when(previous_last_value != 0, 1).otherwise(0),
            "change_sum": F.col("change_sum") + first_change,
            "last_change": F.when(F.col("fact_count") == 1, first_change).otherwise(
                F.col("last_change")
            ),
        }
    )
    return linked_cells.drop("carried")


def build_report_cells(
    star: Star, series_keys: Sequence[str] = PER_GROUP, phrase: str = RESOLUTION_PHRASE
) -> DataFrame:
    """Build cells with group names from a star schema, as the input to every report format."""
    lagged_facts = with_previous_value(
        filter_facts_by_indicator(star.facts, star.periods, phrase), series_keys
    )
    return join_group_names(summarize_cells(lagged_facts), star.groups)


def build_report_cells_as_of(
    validated_rows: DataFrame, as_of_date: date, phrase: str = RESOLUTION_PHRASE
) -> DataFrame:
    """Build report cells as if the deliveries received on or before ``as_of_date`` were loaded into an empty mart.

    A delivery with any invalid row is rejected; the others contribute all their dated rows. Natural keys replace
    surrogate keys, so facts within a period are ordered by service name.
    """
    received_rows = validated_rows.filter(F.to_date("received_at") <= F.lit(as_of_date))
    delivery_keys = [*BATCH_KEY, "received_at"]
    rejected_deliveries = materialize(
        received_rows.filter(F.col("faults") > 0).select(*delivery_keys).distinct()
    )
    facts = (
        filter_valid_rows(
            received_rows.filter(contains_phrase(F.col("indicator"), phrase))
        )
        .join(rejected_deliveries, delivery_keys, "left_anti")
        .withColumnsRenamed({"group_name": "group_id", "service": "service_id"})
        .withColumn("fact_id", F.monotonically_increasing_id())
    )
    cells = summarize_cells(with_previous_value(facts.select("group_id", *FACT_ORDER)))
    return cells.withColumnRenamed("group_id", "group_name")


def compute_period_means(cells: DataFrame) -> DataFrame:
    """Compute the rounded mean change per period, with the underlying counts."""
    return cells.groupBy("period").agg(
        round_for_report(_mean_change()).alias("mean_change"),
        F.sum("fact_count").alias("fact_count"),
        F.count("*").alias("group_count"),
        F.sum("default_count").alias("default_count"),
    )


def build_long_report(cells: DataFrame) -> DataFrame:
    """Build the report in long format, with one row per cell, which scales to any number of groups."""
    return _join_period_means(materialize(cells.select(*_REPORT_CELL_COLUMNS)))


def build_wide_report(
    cells: DataFrame, groups: Sequence[str] = NATIONAL_GROUP_NAMES
) -> DataFrame:
    """Pivot to one row per period, ascending, with its mean change and a deviation column for each of ``groups``.

    A deviation is the group's last change in the period minus the unrounded mean, or null if it
    has none. Groups that have no column still contribute to the mean.
    """
    columns = report_columns(groups)
    last_changes = [
        F.max(F.when(F.col("group_name") == name, F.col("last_change")))
        for name in columns
    ]
    deviations = F.transform(
        "changes", lambda change: round_for_report(change - F.col("mean"))
    )
    return (
        cells.groupBy("period")
        .agg(_mean_change().alias("mean"), F.array(*last_changes).alias("changes"))
        .select(
            "period",
            round_for_report(F.col("mean")).alias("mean_change"),
            deviations.alias("figures"),
        )
        .orderBy("period")
        .selectExpr(
            "period",
            "mean_change",
            *[f"figures[{index}]" for index in range(len(columns))],
        )
        .toDF("period", "mean_change", *columns.values())
    )


def build_paged_report(cells: DataFrame, page_size: int = GROUPS_PER_PAGE) -> DataFrame:
    """Like ``build_wide_report``, but for every group that has a cell, with ``page_size`` group columns per page.

    ``with_column_position`` maps groups to columns: ``slot_<s>`` of ``page`` p holds the group at position
    (p - 1) * page_size + s. A period has a row for each page on which some group has a cell.
    """
    cells = materialize(cells.select(*_REPORT_CELL_COLUMNS))
    group_positions = with_column_position(
        cells.groupBy("group_name").agg(F.sum("fact_count").alias("fact_count"))
    )
    group_index = F.col("position") - 1
    slot_columns = [
        F.max(F.when(group_index % page_size == slot, F.col("deviation"))).alias(
            f"slot_{slot + 1:02}"
        )
        for slot in range(page_size)
    ]
    return (
        _join_period_means(cells)
        .join(group_positions.drop("fact_count"), "group_name")
        .groupBy(
            "period",
            (F.floor(group_index / page_size) + 1).alias("page"),
            "mean_change",
        )
        .agg(*slot_columns)
        .orderBy("page", "period")
    )


def report_columns(groups: Sequence[str]) -> dict[str, str]:
    """Map each group to a lowercase column name, appending `` (2)`` and so on to resolve collisions."""
    used_names = {"period", "mean_change"}
    columns = {}
    for group in dict.fromkeys(groups):
        # In a view definition, "${" would trigger Spark's variable substitution.
        base_name = column = group.lower().replace("${", "$ {")
        suffix = 1
        while column in used_names:
            suffix += 1
            column = f"{base_name} ({suffix})"
        used_names.add(column)
        columns[group] = column
    return columns


def find_reporting_groups(
    facts: DataFrame, groups: DataFrame, phrase: str = RESOLUTION_PHRASE
) -> DataFrame:
    """Return the ``group_name`` and ``fact_count`` of each group with facts whose indicator contains ``phrase``."""
    counts = (
        facts.filter(contains_phrase(F.col("indicator"), phrase))
        .groupBy("group_id")
        .count()
    )
    return join_group_names(counts, groups).select(
        "group_name", F.col("count").alias("fact_count")
    )


def with_column_position(reporting_groups: DataFrame) -> DataFrame:
    """Add each group's report column ``position`` to the output of ``find_reporting_groups``."""
    ranked = with_rank(materialize(reporting_groups), [], ["group_name"])
    return ranked.select("group_name", F.col("rank").alias("position"), "fact_count")


def _join_period_means(cells: DataFrame) -> DataFrame:
    means = cells.groupBy("period").agg(_mean_change().alias("mean"))
    # Safe to broadcast: there is one row per period regardless of the number of groups.
    return cells.join(F.broadcast(means), "period").select(
        "period",
        "group_name",
        round_for_report(F.col("mean")).alias("mean_change"),
        round_for_report(F.col("last_change") - F.col("mean")).alias("deviation"),
        "fact_count",
    )


def _mean_change() -> Column:
    return F.sum("change_sum") / F.sum("fact_count")


def _percent_change() -> Column:
    return decimal_change(F.col("value"), F.col("previous_value"))
