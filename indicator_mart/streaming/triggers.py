"""Helpers for running batch logic on each micro-batch of a stream.

The jobs in this package return a ``DataStreamWriter``. Call ``start()`` on it to keep the job
running, or pass it to ``run_available_now`` to process the available data and stop. Spark retries
an interrupted micro-batch, so every job writes idempotently.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from indicator_mart.workspace import materialize, temporary_tables


def foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> DataStreamWriter:
    """Call ``handler(batch_df, batch_id)`` on each micro-batch, materialized so that it can be read repeatedly."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(spark):
            # Read in the caller's session: the stream's session may have adaptive query execution disabled.
            handler(materialize(batch_df, spark), batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def trigger_id(checkpoint_dir: str, batch_id: int) -> str:
    """Return a load ID that is stable across retries of a micro-batch and unique across streams."""
    return f"{uuid.uuid5(uuid.NAMESPACE_URL, checkpoint_dir).hex}-{batch_id}"


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a streaming job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
