"""Tests that large stages scale their task count with input size, regardless of the session's shuffle partition count."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from indicator_mart import partitioning
from indicator_mart.mart.catalog import publish_report, read_report
from indicator_mart.mart.store import Mart
from indicator_mart.model import RESOLUTION_RATE
from indicator_mart.operators import prepare, revisions
from indicator_mart.plans import reports, streams
from indicator_mart.sources.tables import read_star, read_table
from tests.support.compare import settings, collect_tuples
from tests.support.marts import make_star_schema
from tests.support.metrics import rows_moved

ROWS, SERVICES, ROWS_PER_TASK = 24_000, 50, 2_000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Create a data directory with each observation twice in the fact, staging and long tables. Ten are revised from 1 to 2."""
    data_dir = tmp_path_factory.mktemp("tables")
    observation_id = F.col("id") % (ROWS // 2)
    is_redelivery = F.col("id") >= ROWS // 2
    indicator = F.when(observation_id < SERVICES, RESOLUTION_RATE).otherwise(
        F.format_string("I%d", observation_id)
    )
    value = F.when(is_redelivery & (observation_id < 10), 2).otherwise(1)
    facts_df = spark.range(ROWS).select(
        (F.col("id") + 1).alias("fact_id"),
        (observation_id % SERVICES).alias("service_id"),
        F.lit(2).cast("long").alias("group_id"),
        F.lit(12).cast("long").alias("period_id"),
        indicator.alias("indicator"),
        value.cast("decimal(20,3)").alias("value"),
        F.lit(2015).alias("source_year"),
    )
    long_df = spark.range(ROWS).select(
        F.format_string("S%d", observation_id % SERVICES).alias("service"),
        F.lit(2015).alias("source_year"),
        F.lit("OLVUNA").alias("group_name"),
        indicator.alias("indicator"),
        F.lit("2015-01").alias("period_label"),
        value.cast("string").alias("raw_value"),
        F.when(is_redelivery, "2016-01-02")
        .otherwise("2016-01-01")
        .cast("timestamp_ntz")
        .alias("received_at"),
    )
    star = replace(
        make_star_schema(spark, [(service, "", 1, 0) for service in range(SERVICES)]),
        facts=facts_df,
    )
    for name, df in {
        **star.tables,
        "staged_facts": facts_df,
        "long_rows": long_df,
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def in_small_tasks(spark, tables, monkeypatch):
    """Return a query runner that asserts a per-task input limit, which the session's four partitions would exceed."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)

    def run_query(query, *columns):
        with rows_moved(spark) as metrics:
            rows = collect_tuples(query(spark, tables), *columns)
        assert 0 < metrics["largest_task"] < 2 * ROWS_PER_TASK
        return sorted(rows)

    return run_query


@pytest.fixture
def in_small_sorts(spark, tables, monkeypatch):
    """Return a query runner that disables automatic broadcast joins and asserts a limit on rows sorted per task."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)

    def run_query(query, *columns):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), rows_moved(spark) as metrics:
            rows = collect_tuples(query(spark, tables), *columns)
        assert 0 < metrics["largest_sort"] < 2 * ROWS_PER_TASK
        return sorted(rows)

    return run_query


def test_stream_latest_values_has_bounded_task_size(in_small_tasks):
    rows = in_small_tasks(
        streams.stream_latest_values, "value", "last_received_at", "delivery_count"
    )
    assert (
        rows
        == [(1, datetime(2016, 1, 2), 2)] * (ROWS // 2 - 10)
        + [(2, datetime(2016, 1, 2), 2)] * 10
    )


def test_facts_are_deduplicated_before_shuffle(spark):
    fact_df = make_star_schema(spark, [(1, "OLVUNA", 1, 80)]).facts
    duplicates_df = fact_df.withColumn(
        "fact_id", F.explode(F.sequence("fact_id", F.lit(ROWS)))
    )
    with rows_moved(spark) as metrics:
        assert collect_tuples(
            revisions.deduplicate_facts(duplicates_df), "fact_id", "removed_count"
        ) == [(ROWS, ROWS - 1)]
    assert metrics["shuffled"] < ROWS / 100


def test_fact_write_memory_is_comparable_to_single_sort(spark, tables, tmp_path):
    facts_df = read_table(spark, tables, "fact_indicator")
    with rows_moved(spark) as baseline_metrics:
        facts_df.repartition("fact_id").sortWithinPartitions(
            "service_id", "indicator"
        ).write.parquet(f"{tmp_path}/sorted")
    with rows_moved(spark) as metrics:
        Mart(spark, f"{tmp_path}/mart").create().commit_facts(facts_df)
    assert 0 < metrics["memory"] < 1.5 * baseline_metrics["memory"]


def test_refresh_stored_report_has_bounded_task_size(in_small_tasks):
    assert in_small_tasks(reports.refresh_stored_report, "period", "added_count") == [
        (date(2015, 1, 1), 2 * SERVICES)
    ]


def test_publish_all_groups_has_bounded_task_size(in_small_tasks):
    assert in_small_tasks(reports.publish_all_groups, "group_name", "fact_count") == [
        ("OLVUNA", 2 * SERVICES)
    ]


def test_publish_named_groups_has_bounded_task_size(in_small_tasks):
    assert in_small_tasks(reports.publish_view, "period", "alvura") == [
        (date(2015, 1, 1), None)
    ]


@pytest.mark.parametrize("group_count", [1, 1000, ROWS])
@pytest.mark.parametrize("columns", [None, ["G0"]])
def test_reading_view_over_all_facts_has_bounded_sort_size(
    spark, tables, tmp_path, in_small_sorts, group_count, columns
):
    star = read_star(spark, tables)
    facts_df = star.facts.withColumns(
        {
            "group_id": F.col("fact_id") % group_count,
            "indicator": F.lit(RESOLUTION_RATE),
            "value": F.lit(80).cast("decimal(20,3)"),
        }
    )
    groups_df = spark.range(group_count).selectExpr(
        "id AS group_id", "concat('G', id) AS group_name"
    )
    mart = (
        Mart(spark, str(tmp_path), "all_rates")
        .create()
        .fill(replace(star, facts=facts_df, groups=groups_df))
    )
    publish_report(mart, columns)
    rows = in_small_sorts(lambda *_: read_report(mart), "period", "mean_change")
    assert rows == [(date(2015, 1, 1), 0)] * (1 if columns else group_count)


def test_preview_memory_does_not_grow_with_partition_size(spark):
    def measure_memory(row_count):
        df = spark.range(row_count - 1, -1, -1, numPartitions=1).select(
            F.format_string("S%d", F.col("id") % 2).alias("service"),
            F.lit(2015).alias("source_year"),
            F.lit(date(2015, 1, 1)).alias("period"),
            F.when(F.col("id") >= 2, "G").alias("group_name"),
            F.lit("I" * 200).alias("indicator"),
            F.lpad(F.col("id").cast("string"), 6, "0").alias("raw_value"),
        )
        with rows_moved(spark) as metrics:
            preview_rows = collect_tuples(prepare.preview(df), "position", "raw_value")
        assert sorted(preview_rows) == [
            (row_id // 2, f"{row_id:06}") for row_id in range(2, 12)
        ]
        return metrics["memory"]

    assert measure_memory(400_000) <= measure_memory(100)
