"""Tests for selecting the latest revision of each observation."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from indicator_mart.operators.checks import validate_rows, filter_valid_rows
from indicator_mart.operators.revisions import merge_values, latest_value_agg
from indicator_mart.operators.star import denormalize_facts
from tests.support.compare import settings, collect_tuples
from tests.support.marts import long_rows, make_star_schema
from tests.support.odd_tables import LARGEST


def test_merge_keeps_latest_value_even_if_smaller_and_is_idempotent(spark):
    earlier_df = long_rows(
        spark,
        [
            ("S1", "OLVUNA", 1, str(LARGEST)),
            ("S1", "OLVUNA", 2, "-2"),
            ("S1", "OLVUNA", 2, "-1"),
        ],
    )
    later_timestamp = F.expr("received_at + INTERVAL 1 MICROSECOND")
    later_df = long_rows(spark, [("S1", "OLVUNA", 1, str(-LARGEST))]).withColumn(
        "received_at", later_timestamp
    )
    valid_df = filter_valid_rows(validate_rows(earlier_df.union(later_df)))

    merged_df = merge_values(
        denormalize_facts(
            make_star_schema(spark, [(1, "OLVUNA", 1, 5), (1, "OLVUNA", 3, 7)])
        ),
        valid_df,
    )
    remerged_df = merge_values(merged_df, valid_df)

    assert sorted(collect_tuples(merged_df, "value", "action")) == [
        (-LARGEST, "updated"),
        (-1, "inserted"),
        (7, "kept"),
    ]
    assert sorted(collect_tuples(remerged_df, "value", "action")) == [
        (-LARGEST, "unchanged"),
        (-1, "unchanged"),
        (7, "kept"),
    ]


def test_dst_transition_in_session_time_zone_does_not_reorder_revisions(spark):
    rows = [
        (datetime(2017, 10, 15, 0, 30), Decimal(1)),
        (datetime(2017, 10, 15, 1, 10), Decimal(2)),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        revisions_df = spark.createDataFrame(
            rows, "received_at timestamp_ntz, value decimal(20,3)"
        )
        assert collect_tuples(revisions_df.agg(latest_value_agg())) == [(2,)]
