"""Read the Parquet tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from indicator_mart.mart.fact_log import FactLog
from indicator_mart.model import FACT_TABLE, GROUP_DIM, MART_COLUMNS, mart_schema
from indicator_mart.operators.star import Star
from indicator_mart.workspace import latest_generation_path

SCHEMAS = {
    "wanted_services": "service string",
    "portal_files": "url string, http_status int, content binary",
    "landed_files": "file_name string, landed_at timestamp_ntz, content binary",
    "sheet_rows": "service string, source_year int, row_idx int, headers array<string>, cells array<string>",
    "long_rows": (
        "service string, source_year int, group_name string, indicator string, "
        "period_label string, raw_value string, received_at timestamp_ntz"
    ),
    "staged_facts": mart_schema(FACT_TABLE),
    "staged_groups": mart_schema(GROUP_DIM.table),
    **{table: mart_schema(table) for table in MART_COLUMNS},
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``: a single file, an optionally partitioned directory, or a mart table."""
    schema = StructType.fromDDL(SCHEMAS[table])
    path = f"{data_dir}/{table}.parquet"
    generation_path = (
        latest_generation_path(spark, path) if table in MART_COLUMNS else None
    )
    if generation_path and table == FACT_TABLE:
        return FactLog(spark, path).read()
    return (
        spark.read.schema(schema).parquet(generation_path or path).select(*schema.names)
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema tables from a data directory."""
    return Star(*[read_table(spark, data_dir, table) for table in MART_COLUMNS])
