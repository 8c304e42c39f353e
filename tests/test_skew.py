"""Tests that the salted join matches an unsalted join and distributes a hot key across partitions without AQE."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from indicator_mart.operators.skew import salted_join
from tests.support.compare import make_dataframe, settings, collect_tuples

NUM_ROWS = 9000
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark, num_rows=NUM_ROWS):
    """Build a DataFrame in which a third of the rows have key 0 and a few have a null key."""
    row_id = F.col("id")
    return spark.range(num_rows).withColumn(
        "key", F.when(row_id % 3 == 0, 0).when(row_id % 100 != 1, row_id)
    )


def max_partition_fraction(df):
    return (
        max(
            count
            for _, count in collect_tuples(df.groupBy(F.spark_partition_id()).count())
        )
        / NUM_ROWS
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "counts", [None, [], [(2, 1000), (None, 1000)]], ids=["counted", "none", "wrong"]
)
def test_salted_join_matches_unsalted_join_regardless_of_key_counts(spark, how, counts):
    skewed_df = make_skewed_df(spark, 300)
    lookup_df = make_dataframe(
        spark,
        "key int, name string",
        [(0, "hot"), (2, "cold"), (None, "none"), (-1, "unused")],
    )
    counts = (
        None
        if counts is None
        else make_dataframe(spark, "key bigint, count bigint", counts)
    )
    salted_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], counts, how)
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.dtypes == unsalted_df.dtypes
    assert Counter(collect_tuples(salted_df)) == Counter(collect_tuples(unsalted_df))


def test_salted_join_returns_no_rows_for_empty_input(spark):
    assert salted_join(
        make_skewed_df(spark, 0), spark.range(3).toDF("key"), ["key"], ["id"]
    ).isEmpty()


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = make_skewed_df(spark)
    lookup_df = spark.range(NUM_ROWS).select((F.col("id") + 0).alias("key"))
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        assert max_partition_fraction(skewed_df.join(lookup_df, "key")) > 1 / 3
        assert (
            max_partition_fraction(salted_join(skewed_df, lookup_df, ["key"], ["id"]))
            < 1 / 8
        )
