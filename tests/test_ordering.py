"""Tests that block-wise lag and rank exactly match the built-in window functions."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from indicator_mart.operators.ordering import with_lag, with_rank
from tests.support.compare import assert_same_rows, make_dataframe, collect_tuples

SORT_COLUMNS = ["day", "label", "value", "id"]


@pytest.fixture(scope="module", params=[0, 5, 600])
def rows(request, spark):
    rng = random.Random(request.param)

    def make_row(row_id):
        if row_id % 3 == 0:
            return "hot", date(2015, 2, 1), "same", Decimal(7), row_id
        key = rng.choice([None, "", "hot", "é", "📡", '"', f"rare {row_id}"])
        value = rng.choice(
            [None, Decimal("99999999999999999.999"), Decimal(rng.randint(-9, 9)) / 8]
        )
        return (
            key,
            date(2015, rng.randint(1, 3), 1),
            rng.choice([None, "Z", "a", "\uffff", "📡"]),
            value,
            row_id,
        )

    schema = "key string, day date, label string, value decimal(20,3), id int"
    return make_dataframe(spark, schema, map(make_row, range(request.param)))


def test_lag_matches_window_function_and_sequence_follows_sort_order(rows):
    actual = (
        with_lag(rows, ["key"], SORT_COLUMNS, "value")
        .toArrow()
        .sort_by("sequence")
        .drop_columns("sequence")
    )
    expected = rows.withColumn(
        "previous",
        F.lag("value").over(Window.partitionBy("key").orderBy(*SORT_COLUMNS)),
    )
    assert collect_tuples(actual) == collect_tuples(
        expected.orderBy("key", *SORT_COLUMNS)
    )


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "day", "label"]])
def test_rank_matches_window_function_with_many_ties(rows, keys):
    window = Window.partitionBy(*keys)
    expected = rows.select(
        "*", F.rank().over(window.orderBy("value")), F.count("*").over(window)
    )
    assert_same_rows(
        collect_tuples(with_rank(rows, keys, ["value"])), collect_tuples(expected)
    )


def test_lag_orders_timestamps_with_microsecond_precision(spark):
    timestamp = F.expr("TIMESTAMP_NTZ '2016-01-01' + id * INTERVAL 1 MICROSECOND")
    df = spark.range(100).withColumns({"key": F.lit(0), "moment": timestamp})
    assert sorted(
        collect_tuples(with_lag(df, ["key"], ["moment"], "id"), "id", "previous_id")
    )[1:] == [(row_id + 1, row_id) for row_id in range(99)]
