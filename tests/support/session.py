"""Local SparkSession tuned for many small jobs. Failed tasks are retried, as on a cluster."""

from pathlib import Path

from pyspark.sql import SparkSession

from indicator_mart.session import build_session

# Test time is dominated by query planning, not execution, so the JVM's optimizing compiler is not worth its overhead.
_JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=1g -XX:MetaspaceSize=1g"


def start_session(temp_dir: Path) -> SparkSession:
    spark = build_session(
        "local[*, 2]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
