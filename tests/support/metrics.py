"""Use the Spark event log to count the rows read, shuffled and written by jobs in a ``with`` block."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with ``read``, ``shuffled`` and ``written`` row counts when the block exits.

    ``largest_task`` is the maximum shuffle records read by any task, and ``memory`` is the highest peak execution
    memory of any task, in bytes. ``largest_sort`` is ``largest_task`` restricted to tasks that ran a sort.
    """
    context = spark._jsc.sc()
    jvm = spark._jvm
    counts = Counter()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield counts
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in Path(log_dir, "events").read_bytes().splitlines():
            event = json.loads(line)
            if metrics := event.get("Task Metrics"):
                counts["read"] += metrics["Input Metrics"]["Records Read"]
                counts["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                counts["written"] += metrics["Output Metrics"]["Records Written"]
                counts["largest_task"] = max(
                    counts["largest_task"],
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                )
                counts["memory"] = max(
                    counts["memory"], metrics["Peak Execution Memory"]
                )
                if any(
                    metric.get("Name") == "sort time"
                    for metric in event["Task Info"]["Accumulables"]
                ):
                    shuffle_records_read = metrics["Shuffle Read Metrics"][
                        "Total Records Read"
                    ]
                    counts["largest_sort"] = max(
                        counts["largest_sort"], shuffle_records_read
                    )
