"""Constraint checks for the mart, run as Spark jobs because Parquet tables do not enforce constraints."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicator_mart.functions.numbers import is_number
from indicator_mart.functions.rows import stack_values
from indicator_mart.model import (
    BATCH_KEY,
    DIMENSIONS,
    FACT_TABLE,
    GROUP_DIM,
    MAX_NAME_LENGTHS,
    PERIOD_DIM,
    SERVICE_DIM,
    STORED_BATCH_KEY,
)
from indicator_mart.operators.prepare import (
    DATED_ROW_COLUMNS,
    has_date_and_text,
    parse_rows,
)
from indicator_mart.operators.star import Dimensions, Star
from indicator_mart.partitioning import with_lookup_join_hint

UNIQUE_KEYS = {
    **{dimension.table: (dimension.id, dimension.key) for dimension in DIMENSIONS},
    FACT_TABLE: ("fact_id",),
}


def row_validation_rules() -> dict[str, Column]:
    """Return the validation rules for dated rows, mapping each rule name to its violation condition."""
    is_unparsed = F.col("value").isNull()
    is_numeric = is_number(F.col("raw_value"))
    name_rules = {
        rule: is_violated
        for column in MAX_NAME_LENGTHS
        for rule, is_violated in _name_validation_rules(column).items()
    }
    return {
        **name_rules,
        "not_numeric": is_unparsed & ~is_numeric,
        "overflow": is_unparsed & is_numeric,
    }


def validate_rows(long_rows: DataFrame, label_format: str | None = None) -> DataFrame:
    """Parse long rows and add ``faults``, a bitmask of the ``row_validation_rules`` that each row violates.

    The bitmask is 0 for valid rows and null for undated rows, which are not validated.
    """
    return parse_rows(long_rows, label_format).withColumn(
        "faults",
        F.when(has_date_and_text(), _violation_bitmask(row_validation_rules())),
    )


def filter_valid_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the dated rows from ``validate_rows`` that pass every rule."""
    return validated_rows.filter(F.col("faults") == 0)


def filter_invalid_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the dated rows that fail validation, with their violations listed in ``broken_rules``."""
    return validated_rows.filter(F.col("faults") > 0).select(
        *DATED_ROW_COLUMNS, _decode_violations(row_validation_rules(), F.col("faults"))
    )


def validate_batches(validated_rows: DataFrame) -> DataFrame:
    """Assign each batch a ``status``: 'empty' if no row is dated, 'rejected' if any is invalid, else 'accepted'."""
    counts = validated_rows.groupBy(*BATCH_KEY).agg(
        F.count("raw_value").alias("value_count"),
        F.count("faults").alias("dated_count"),
        F.count_if(F.col("faults") > 0).alias("invalid_count"),
        _decode_violations(row_validation_rules(), F.bit_or("faults")),
    )
    status = F.when(F.col("dated_count") == 0, "empty").when(
        F.col("invalid_count") > 0, "rejected"
    )
    return counts.withColumn("status", status.otherwise("accepted"))


def validate_staged_batches(
    staged_facts: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Assign each batch of facts with resolved ids a ``status``: 'rejected' if any row is invalid, else 'accepted'.

    Rows are pre-aggregated, so only their counts are joined to the group and service dimensions, which grow.
    """
    rules = {
        **_name_validation_rules("indicator"),
        "value_required": F.col("value").isNull(),
        "source_year_required": F.col("source_year").isNull(),
        "period_id_unknown": F.col("period").isNull(),
    }
    pre_aggregated = (
        staged_facts.join(
            with_lookup_join_hint(dimensions.members(PERIOD_DIM)), "period_id", "left"
        )
        .groupBy(
            *STORED_BATCH_KEY,
            "group_id",
            *[is_violated.alias(rule) for rule, is_violated in rules.items()],
        )
        .count()
    )
    rules = {rule: F.col(rule) for rule in rules}
    for dimension in (GROUP_DIM, SERVICE_DIM):
        pre_aggregated = pre_aggregated.join(
            with_lookup_join_hint(dimensions.members(dimension)), dimension.id, "left"
        )
        rules[f"{dimension.id}_unknown"] = F.col(dimension.key).isNull()
    counts = pre_aggregated.groupBy(*STORED_BATCH_KEY).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(_violation_bitmask(rules) > 0, F.col("count")).otherwise(0)).alias(
            "invalid_count"
        ),
        _decode_violations(rules, F.bit_or(_violation_bitmask(rules))),
    )
    return counts.withColumn(
        "status", F.when(F.col("invalid_count") > 0, "rejected").otherwise("accepted")
    )


def filter_accepted_batches(batch_results: DataFrame) -> DataFrame:
    """Return the validation results of the batches accepted for loading."""
    return batch_results.filter(F.col("status") == "accepted")


def find_unique_key_violations(star: Star) -> DataFrame:
    """Return duplicate and null values in primary and unique key columns."""

    def find_column_violations(table: str, column: str) -> DataFrame:
        counts = star.tables[table].groupBy(column).agg(F.count("*").alias("row_count"))
        return counts.filter((F.col("row_count") > 1) | F.col(column).isNull()).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "row_count",
        )

    return _union(
        find_column_violations(table, column)
        for table, columns in UNIQUE_KEYS.items()
        for column in columns
    )


def find_foreign_key_violations(
    fact_tables: Mapping[str, DataFrame], dimensions: Dimensions
) -> DataFrame:
    """Return the foreign keys in the fact tables, including nulls, that have no matching dimension row.

    Facts are scanned once and aggregated by key before the join, so a hot key adds only one row to it.
    """
    key_columns = ["column_name", "missing_id"]
    foreign_keys = stack_values(
        {dimension.id: F.col(dimension.id) for dimension in DIMENSIONS}
    )
    fact_keys = _union(
        facts.select(
            F.lit(name).alias("table_name"), "fact_id", foreign_keys.alias(*key_columns)
        )
        for name, facts in fact_tables.items()
    )
    dimension_keys = _union(
        dimensions.members(dim).select(F.lit(dim.id), dim.id).toDF(*key_columns)
        for dim in DIMENSIONS
    )
    counts = fact_keys.groupBy("table_name", *key_columns).agg(
        F.count("*").alias("row_count"), F.min("fact_id").alias("first_fact_id")
    )
    return counts.join(dimension_keys, key_columns, "left_anti").select(*counts.columns)


def _name_validation_rules(column: str) -> dict[str, Column]:
    rule_prefix = column.removesuffix("_name")
    name = F.col(column)
    return {
        f"{rule_prefix}_required": name.isNull() | (name == ""),
        f"{rule_prefix}_too_long": F.length(name) > MAX_NAME_LENGTHS[column],
    }


def _violation_bitmask(rules: Mapping[str, Column]) -> Column:
    return reduce(
        add,
        [
            F.when(is_violated, 1 << bit).otherwise(0)
            for bit, is_violated in enumerate(rules.values())
        ],
    )


def _decode_violations(rules: Iterable[str], bitmask: Column) -> Column:
    return F.filter(
        F.lit(list(rules)), lambda _, bit: F.bit_get(bitmask, bit) == 1
    ).alias("broken_rules")


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
