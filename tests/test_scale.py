"""Tests for query plan properties that only matter on large or skewed data."""

import re
from dataclasses import replace

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from indicator_mart.mart import loads
from indicator_mart.mart.catalog import publish_report, read_report
from indicator_mart.mart.fact_log import SERVICES_PER_SHARD
from indicator_mart.mart.store import Mart
from indicator_mart.mart.stored_report import StoredReport
from indicator_mart.model import RESOLUTION_RATE
from indicator_mart.operators import variation
from indicator_mart.operators.ordering import with_rank
from indicator_mart.operators.star import flatten
from indicator_mart.plans import reports, series, sheets
from indicator_mart.sources.workbooks import extract_data_rows, decode_workbooks
from indicator_mart.workspace import materialize
from tests.support.compare import make_dataframe, settings, collect_tuples
from tests.support.marts import long_rows, make_star_schema
from tests.support.metrics import rows_moved
from tests.support.workbooks import ID_HEADERS, build_published_workbook, row

NUM_ROWS = 30_000
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def hot_star(spark):
    """Return a skewed star schema whose facts are all duplicates of one observation."""
    star = make_star_schema(spark, [(1, "OLVUNA", 1, 80)])
    literals = [
        F.lit(value).cast(dtype).alias(name)
        for (name, dtype), value in zip(star.facts.dtypes, star.facts.first())
    ]
    facts_df = spark.range(0, NUM_ROWS, numPartitions=8).select(
        F.col("id").alias("fact_id"), *literals[1:]
    )
    return replace(star, facts=materialize(facts_df))


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    return (
        max(
            count
            for _, count in collect_tuples(df.groupBy(F.spark_partition_id()).count())
        )
        / NUM_ROWS
    )


def test_lag_distributes_duplicate_observations_across_partitions(spark, hot_star):
    with settings(spark, MANY_PARTITIONS_CONF):
        lagged_df = variation.with_previous_value(
            variation.filter_facts_by_indicator(hot_star.facts, hot_star.periods)
        )
        assert (
            max_partition_fraction(
                lagged_df.filter(
                    F.col("sequence").isNotNull() & (F.col("sequence") > 0)
                )
            )
            < 0.2
        )


def test_rank_distributes_tied_rows_across_partitions(spark, hot_star):
    with settings(spark, MANY_PARTITIONS_CONF):
        ranked_df = with_rank(hot_star.facts, ["period_id"], ["value"])
        assert (
            0
            < max_partition_fraction(
                ranked_df.filter(
                    (F.col("rank") == 1) & (F.col("ranked_count") == NUM_ROWS)
                )
            )
            < 0.1
        )


def test_rank_distributes_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, NUM_ROWS, numPartitions=64).select(
        (F.col("id") * 0).alias("value")
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            0
            < max_partition_fraction(
                with_rank(duplicates_df, [], ["value"]).filter(F.col("rank") == 1)
            )
            < 0.2
        )


@pytest.mark.parametrize(
    "query", [series.rolling_mean, series.value_outliers, series.series_trend]
)
def test_series_queries_add_no_shuffles_beyond_panel(spark, data_dirs, query):
    final_plan, _ = get_executed_plan(query(spark, data_dirs["odd"])).split(
        "== Initial Plan =="
    )
    assert final_plan.count("Exchange hashpartitioning") == 2


def test_large_workbook_rows_are_distributed_across_partitions(spark):
    content = build_published_workbook(
        ID_HEADERS, row(["OLVUNA", RESOLUTION_RATE], repeats=NUM_ROWS)
    )
    files_df = make_dataframe(
        spark, "file_name string, content binary", [("large.ods", content)]
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        assert (
            0
            < max_partition_fraction(extract_data_rows(decode_workbooks(files_df)))
            < 0.2
        )


def test_dimensions_too_large_to_broadcast_use_skew_joins(spark, hot_star):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(flatten(hot_star))
    assert plan.count("skew=true") == 3
    assert "Broadcast" not in plan


def test_stored_report_splits_single_period_changes_across_files(
    spark, tmp_path, hot_star
):
    mart = Mart(spark, str(tmp_path / "mart")).create().fill(hot_star)
    with settings(spark, MANY_PARTITIONS_CONF):
        StoredReport(mart, str(tmp_path / "report")).store()
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "report/changes"))
        .groupBy("_metadata.file_name")
        .count()
    )
    counts = [count for _, count in collect_tuples(rows_per_file_df)]
    assert sum(counts) == NUM_ROWS and max(counts) < 0.2 * NUM_ROWS


def test_batch_read_prunes_unrelated_shards(spark, tmp_path):
    rates = [(shard * SERVICES_PER_SHARD, "OLVUNA", 1, 80) for shard in range(3)]
    mart = Mart(spark, str(tmp_path)).create().fill(make_star_schema(spark, rates))
    other_shard_files = list(
        tmp_path.glob("fact_indicator.parquet/**/shard=[12]/*.parquet")
    )
    assert len(other_shard_files) == 2
    for path in other_shard_files:
        # Corrupt the file so the query fails if it is not pruned.
        path.write_bytes(bytes(path.stat().st_size))
    assert (
        len(
            mart.facts_of(
                make_dataframe(spark, "service_id bigint, source_year int", [(0, 2015)])
            ).collect()
        )
        == 1
    )


def make_high_cardinality_star(spark, num_groups, rate_interval):
    """Build a star schema with two monthly facts per group across 1,000 services. One fact in ``rate_interval`` is a rate."""
    row_id = F.col("id")
    facts_df = spark.range(2 * num_groups).select(
        (row_id + 1).alias("fact_id"),
        (row_id % 1000).alias("service_id"),
        (row_id % num_groups).alias("group_id"),
        (12 - F.floor(row_id / num_groups)).alias("period_id"),
        F.when(row_id % rate_interval == 0, RESOLUTION_RATE)
        .otherwise("Other")
        .alias("indicator"),
        (50 + 25 * F.floor(row_id / num_groups)).cast("decimal(20,3)").alias("value"),
        F.lit(2015).alias("source_year"),
    )
    groups_df = spark.range(num_groups).select(
        row_id.alias("group_id"), F.format_string("G%d", row_id).alias("group_name")
    )
    return replace(
        make_star_schema(spark, [(service, "", 1, 0) for service in range(1000)]),
        groups=groups_df,
        facts=facts_df,
    )


@pytest.mark.parametrize("mode", ["replace", "distinct"])
def test_single_row_load_shuffles_and_writes_under_one_percent_of_facts(
    spark, tmp_path, mode
):
    mart = (
        Mart(spark, str(tmp_path))
        .create()
        .fill(make_high_cardinality_star(spark, NUM_ROWS, 1))
    )
    with rows_moved(spark) as metrics:
        loads.load_valid_rows(
            mart, loads.stage_rows(long_rows(spark, [("S7", "G7", 1, "1")])), mode
        )
    assert 0 < metrics["shuffled"] + metrics["written"] < 2 * NUM_ROWS / 100
    assert (
        mart.star().facts.count()
        == 2 * NUM_ROWS + 1 - (mode == "replace") * 2 * NUM_ROWS // 1000
    )


@pytest.mark.parametrize("query", [reports.variation_report, reports.percent_change])
def test_report_scans_facts_once_across_all_jobs(spark, tmp_path, query):
    mart = (
        Mart(spark, str(tmp_path))
        .create()
        .fill(make_high_cardinality_star(spark, 1000, 20))
    )
    mart.append_facts(
        mart.star().facts.withColumn("copy", F.explode(F.lit(list(range(19)))))
    )
    with rows_moved(spark) as metrics:
        query(spark, mart.location).collect()
    assert 40_000 < metrics["read"] < 1.5 * 40_000


def test_publishing_high_cardinality_report_scans_no_rows_and_includes_all_groups(
    spark, tmp_path
):
    mart = (
        Mart(spark, str(tmp_path), "many_groups")
        .create()
        .fill(make_high_cardinality_star(spark, 60_000, 1))
    )
    with rows_moved(spark) as metrics:
        publish_report(mart)
    assert metrics["read"] == 0
    counts_df = read_report(mart).groupBy("mean_change", "deviation").count()
    assert sorted(collect_tuples(counts_df)) == [(0, 0, 60_000), (50, 0, 60_000)]
    assert (
        reports.variation_report_discovered(spark, mart.location).dropna().count()
        == 2 * 3000
    )


@pytest.mark.parametrize("query", [sheets.unpivot_sheets, sheets.prepare_rows])
def test_reshaping_and_parsing_use_no_shuffles_or_python_udfs(spark, data_dirs, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(query(spark, data_dirs["odd"]))
    )


def test_preview_limit_is_applied_before_shuffle(spark, data_dirs):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(sheets.preview_rows(spark, data_dirs["odd"])),
    )


def test_scan_pushes_down_indicator_filter_and_prunes_columns(spark, data_dirs):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(series.detect_level_shifts(spark, data_dirs["odd"]))
    assert f"EqualTo(indicator,{RESOLUTION_RATE})" in plan
    assert "source_year" not in plan
