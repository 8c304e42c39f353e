"""Replay a stored table through a streaming job, for backfills or restart testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from indicator_mart.streaming.triggers import run_available_now
from indicator_mart.workspace import (
    list_child_names,
    make_folder,
    move_folder,
    new_folder,
)

REPLAY_BATCHES = 3
# With this session setting, a task keeps one file open per replay batch instead of sorting its rows by batch.
CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(REPLAY_BATCHES + 1)
}
_BYTES_PER_TRIGGER = 256 * 2**30


def split_into_batches(
    df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches by row hash, ignoring time and key order."""
    batch_index = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    return [df.filter(batch_index == i) for i in range(num_batches)]


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Stream ``df`` in batches through a new input directory, stopping the job from ``build_writer`` after each.

    Rows are assigned round-robin, which breaks up time order, source batches and consecutive duplicates.
    """
    spark = df.sparkSession
    staging_dir = new_folder(spark, "waves")
    input_dir = new_folder(spark, "inbox")
    df.withColumn(
        "wave", F.monotonically_increasing_id() % num_batches
    ).write.partitionBy("wave").parquet(staging_dir)
    make_folder(spark, input_dir)
    reader = spark.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", _BYTES_PER_TRIGGER
    )
    writer = build_writer(reader.parquet(input_dir, recursiveFileLookup=True))
    for name in sorted(list_child_names(spark, staging_dir)):
        if name.startswith("wave="):
            move_folder(
                spark,
                f"{staging_dir}/{name}",
                f"{input_dir}/{name.removeprefix('wave=')}",
            )
            run_available_now(writer)
