"""Append-only fact table storage, organized as a log of atomically committed loads.

Each load is one directory under the table's latest generation::

    through=<id high-water mark>/part=facts/shard=<n>/   facts written by the load, sorted by service
    through=<id high-water mark>/part=replaced/          tombstones for the batches it replaces

A load is written to a staging directory and committed by a rename. Stored files are immutable, so write
cost is proportional to the size of the load, and a crash at any point leaves earlier loads intact.
"""

import uuid
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicator_mart.model import FACT_TABLE, MART_COLUMNS, STORED_BATCH_KEY, mart_schema
from indicator_mart.partitioning import with_lookup_join_hint, repartition_by_range
from indicator_mart.session import clone_session
from indicator_mart.workspace import (
    make_folder,
    glob_paths,
    move_folder,
    latest_generation_path,
    next_generation_path,
)

SERVICES_PER_SHARD = 131_072
WRITTEN_SCHEMA = f"{mart_schema(FACT_TABLE)}, load bigint"
REPLACED_SCHEMA = "service_id bigint, source_year int, load bigint"

# New ids are assigned in this order, so an observation's most recently received fact gets the highest id.
_ID_ORDER = ["service_id", "group_id", "indicator", "period_id", "received_at", "value"]
_PRUNING_RANGES = 32
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class FactLog:
    """The fact table stored in ``folder``. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def create(self) -> None:
        """Initialize the table with an empty load if it does not exist."""
        if not latest_generation_path(self.spark, self.folder):
            make_folder(
                self.spark,
                f"{next_generation_path(self.spark, self.folder)}/through=0/part=facts",
            )

    def pattern(self, part: str) -> str:
        """Return a glob pattern that matches ``part`` across all loads."""
        return (
            f"{latest_generation_path(self.spark, self.folder)}/through=*/part={part}"
        )

    def has_replacements(self) -> bool:
        """Return whether any load contains tombstones for replaced batches."""
        return bool(glob_paths(self.spark, self.pattern("replaced")))

    def last_id(self) -> int:
        """Return the fact id high-water mark, or 0 before the first load, without opening any file."""
        load_paths = glob_paths(self.spark, self.pattern("facts"))
        return max(
            int(path.split("/")[-2].removeprefix("through=")) for path in load_paths
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current facts. Later loads are not visible in it."""
        return self._current(F.lit(True))

    def read_batches(self, batches: DataFrame) -> DataFrame:
        """Read the facts of ``batches``, pruning shards, row groups and pages by service id range."""
        shard_bounds = batches.groupBy(_shard()).agg(
            F.min("service_id").alias("low"), F.max("service_id").alias("high")
        )
        ranges = (
            shard_bounds.withColumn(
                "range", F.ntile(_PRUNING_RANGES).over(Window.orderBy("shard"))
            )
            .groupBy("range")
            .agg(F.min("shard"), F.max("shard"), F.min("low"), F.max("high"))
            .collect()
        )
        shard_filter = reduce(
            or_, [F.col("shard").between(*row[1:3]) for row in ranges], F.lit(False)
        )
        service_filter = reduce(
            or_, [F.col("service_id").between(*row[3:]) for row in ranges], F.lit(False)
        )
        return self._current(shard_filter & service_filter).join(
            with_lookup_join_hint(batches), STORED_BATCH_KEY, "left_semi"
        )

    def commit(
        self,
        facts: DataFrame,
        replaced: DataFrame | None = None,
        row_count: int | None = None,
    ) -> None:
        """Commit ``facts``, superseding all stored facts of the ``replaced`` batches. Missing ids are generated."""
        staging_path, load_name = self._stage(facts, replaced, row_count)
        move_folder(
            self.spark,
            staging_path,
            f"{latest_generation_path(self.spark, self.folder)}/{load_name}",
        )

    def start_afresh(self, facts: DataFrame) -> None:
        """Write ``facts`` as the only load of a new generation. Earlier generations are no longer read."""
        (staging_path, load_name), generation_path = (
            self._stage(facts, None),
            self._staging_folder(),
        )
        make_folder(self.spark, generation_path)
        move_folder(self.spark, staging_path, f"{generation_path}/{load_name}")
        move_folder(
            self.spark, generation_path, next_generation_path(self.spark, self.folder)
        )

    def _current(self, predicate: Column) -> DataFrame:
        part_paths = glob_paths(self.spark, self.pattern("*"))
        generation_path = part_paths[0].rsplit("/", 2)[0]
        reader = self.spark.read.schema(f"{WRITTEN_SCHEMA}, shard bigint").option(
            "basePath", generation_path
        )
        facts = reader.parquet(
            *[path for path in part_paths if path.endswith("=facts")]
        ).filter(predicate)
        if tombstone_paths := [
            path for path in part_paths if path.endswith("=replaced")
        ]:
            tombstones = with_lookup_join_hint(
                self.spark.read.schema(REPLACED_SCHEMA).parquet(*tombstone_paths)
            )
            is_superseded = [
                *[facts[key] == tombstones[key] for key in STORED_BATCH_KEY],
                facts["load"] < tombstones["load"],
            ]
            facts = facts.join(tombstones, is_superseded, "left_anti")
        return facts.select(*MART_COLUMNS[FACT_TABLE])

    def _stage(
        self, facts: DataFrame, replaced: DataFrame | None, row_count: int | None = None
    ) -> tuple[str, str]:
        """Stage a load, invisible to readers, and return its staging path and final directory name."""
        staging_path = self._staging_folder()
        load_number = self.last_id() + 1
        load_col = F.lit(load_number).cast("long").alias("load")
        missing_cols = {
            name: F.lit(None).cast("long")
            for name in ("fact_id", "received_at")
            if name not in facts.columns
        }
        rows = facts.withColumns({**missing_cols, "origin": F.spark_partition_id()})
        # Each write task assigns ids from its own range. No shuffle follows, so a retried
        # task regenerates its whole range and ids never collide.
        # shard is monotonic in service_id, so sorting by it first preserves the order and avoids a sort in the writer.
        facts_with_ids = (
            repartition_by_range(
                rows,
                facts.count() if row_count is None else row_count,
                *_ID_ORDER,
                "origin",
            )
            .withColumn("shard", _shard())
            .sortWithinPartitions("shard", *_ID_ORDER)
            .withColumn(
                "fact_id",
                F.coalesce("fact_id", F.monotonically_increasing_id() + load_number),
            )
        )
        facts_with_ids.select(
            *MART_COLUMNS[FACT_TABLE], load_col, "shard"
        ).write.parquet(f"{staging_path}/part=facts", None, "shard")
        if replaced is not None:
            replaced.select(*STORED_BATCH_KEY, load_col).write.parquet(
                f"{staging_path}/part=replaced"
            )
        written_ids = self._footer_session.read.schema("fact_id bigint").parquet(
            f"{staging_path}/part=facts"
        )
        return (
            staging_path,
            f"through={max(load_number, written_ids.agg(F.max('fact_id')).first()[0] or 0)}",
        )

    def _staging_folder(self) -> str:
        return f"{self.folder}/staging/{uuid.uuid4().hex}"

    @cached_property
    def _footer_session(self) -> SparkSession:
        return clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONF)


def _shard() -> Column:
    return F.expr(f"service_id div {SERVICES_PER_SHARD}").alias("shard")
