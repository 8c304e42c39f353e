"""Storage layout and write operations for a mart's tables.

A mart is a single-writer directory of Parquet tables. Members are appended to the dimensions,
and facts are committed as loads to a ``FactLog``. Rewriting a table creates a new generation alongside
the old one, so readers always see one complete version.
"""

import random
import uuid
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicator_mart.functions.text import quote_identifier, quote_literal
from indicator_mart.mart.fact_log import REPLACED_SCHEMA, WRITTEN_SCHEMA, FactLog
from indicator_mart.model import (
    BATCH_KEY,
    DIMENSIONS,
    FACT_TABLE,
    MART_COLUMNS,
    Dimension,
    mart_schema,
)
from indicator_mart.operators.star import Dimensions, Star
from indicator_mart.session import run_concurrently
from indicator_mart.workspace import (
    absolute_path,
    list_child_names,
    make_folder,
    move_folder,
    latest_generation_path,
    next_generation_path,
)

TABLE_COMMENTS = {
    "dim_service": "Lines of business, each in one area",
    "dim_group": "Company groups; every spelling is a member of its own",
    "dim_period": "The dates for which values are reported",
    "fact_indicator": "Indicator values by service, group and period",
}
COLUMN_COMMENTS = {
    "service": "Name of the service, as in the name of its workbook",
    "group_name": "Name of the group, exactly as published",
    "period": "Date in the header of the column, usually the first day of a month",
    "indicator": "Name of what was measured, exactly as published",
    "value": "The measurement, rounded to three places",
}

# Audit tables stored alongside the star schema, partitioned by ``load_id``.
AUDIT_SCHEMAS = {
    "quarantine": (
        "service string, source_year int, group_name string, indicator string, period date, "
        "raw_value string, broken_rules array<string>"
    ),
    "staged_verdicts": (
        "service_id bigint, source_year int, row_count bigint, invalid_count bigint, "
        "broken_rules array<string>, status string"
    ),
    "load_log": (
        "service string, source_year int, load_status string, long_count bigint, fact_count bigint, "
        "reason string, logged_at timestamp, file_name string, reading string, repairs array<string>"
    ),
    "retired_groups": "group_id bigint, group_name string, survivor_id bigint, survivor_name string",
}
# Id prefix for loads whose batches are recorded in the load log.
LOGGED_LOAD_PREFIX = "workbooks-"

# Once a batch has been replaced, the catalog exposes the fact table as a view over these two tables.
_WRITTEN = "written_facts"
_REPLACED = "replaced_batches"


@dataclass(frozen=True)
class Mart:
    """A star schema stored under ``location`` and, if ``namespace`` is set, registered in the catalog."""

    spark: SparkSession
    location: str
    namespace: str | None = None

    def create(self) -> "Mart":
        """Create any missing tables. Existing data under ``location`` is preserved and visible in them."""
        for table in MART_COLUMNS:
            if not self._generation(table) and list_child_names(
                self.spark, self.path(table)
            ):
                raise ValueError(
                    f"{self.path(table)} is not a mart's table. Copy it into a new mart with fill()."
                )
        self._facts.create()
        for table in (dimension.table for dimension in DIMENSIONS):
            make_folder(
                self.spark,
                self._generation(table)
                or next_generation_path(self.spark, self.path(table)),
            )
        for table in AUDIT_SCHEMAS:
            make_folder(self.spark, self.path(table))
        if self.namespace:
            location = quote_literal(absolute_path(self.spark, self.location))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(self.namespace)} LOCATION {location}"
            )
            for table in MART_COLUMNS:
                self._register(table)
        return self

    def fill(self, star: Star) -> "Mart":
        """Copy a star schema into this empty mart, preserving ids."""
        self.fill_dimensions(star)
        self.commit_facts(star.facts)
        return self

    def fill_dimensions(self, dimensions: Dimensions) -> "Mart":
        """Copy only the dimensions into this empty mart, preserving ids."""
        run_concurrently(
            self.spark,
            *[
                partial(self.append_members, d, dimensions.tables[d.table])
                for d in DIMENSIONS
            ],
        )
        return self

    def path(self, table: str) -> str:
        """Return a table's directory, named so that ``location`` can be used as a query's data directory."""
        return f"{self.location}/{table}.parquet"

    def name(self, table: str) -> str:
        """Return the qualified catalog name of a table or view."""
        if not self.namespace:
            raise ValueError(
                f"The mart at {self.location} has no namespace in the catalog."
            )
        return f"{quote_identifier(self.namespace)}.{quote_identifier(table)}"

    def dimensions(self) -> Dimensions:
        """Return a snapshot of the dimensions. Unlike ``star``, this does not list the fact files."""
        tables = [dimension.table for dimension in DIMENSIONS]
        return Dimensions(
            *[
                self.spark.read.schema(mart_schema(t)).parquet(self._generation(t))
                for t in tables
            ]
        )

    def star(self) -> Star:
        """Return a snapshot of all four tables. Later writes are not visible in it."""
        facts = self._facts.read()
        return Star(*self.dimensions().tables.values(), facts)

    def facts_of(self, batches: DataFrame) -> DataFrame:
        """Read the facts of the given (service_id, source_year) batches, pruning the scan by service id range."""
        return self._facts.read_batches(batches)

    def last_fact_id(self) -> int:
        """Return the fact id high-water mark, which all new ids will exceed, or 0 before the first load."""
        return self._facts.last_id()

    def append_members(self, dimension: Dimension, members: DataFrame) -> None:
        """Append members with preassigned surrogate keys to a dimension."""
        writer = members.select(*MART_COLUMNS[dimension.table]).write
        # Appends share a staging directory by default, so this write would also commit any files
        # left there by a killed job. A unique attempt id isolates it from them.
        writer.option(
            "mapreduce.job.application.attempt.id",
            random.SystemRandom().randrange(1, 2**31),
        )
        writer.parquet(self._generation(dimension.table), "append")
        self._refresh(dimension.table)

    def rewrite_members(self, dimension: Dimension, members: DataFrame) -> None:
        """Overwrite a dimension with ``members``, which must include every member referenced by a fact."""
        staging_path = f"{self.path(dimension.table)}/staging/{uuid.uuid4().hex}"
        members.select(*MART_COLUMNS[dimension.table]).write.parquet(staging_path)
        move_folder(
            self.spark,
            staging_path,
            next_generation_path(self.spark, self.path(dimension.table)),
        )
        self._register(dimension.table)

    def append_facts(self, facts: DataFrame, row_count: int | None = None) -> None:
        """Append facts with newly generated ids, greater than all existing ids."""
        self.commit_facts(facts.drop("fact_id"), row_count=row_count)

    def commit_facts(
        self,
        facts: DataFrame,
        replaced: DataFrame | None = None,
        row_count: int | None = None,
    ) -> None:
        """Atomically commit ``facts`` and supersede all earlier facts of the ``replaced`` batches.

        Facts without a ``fact_id`` are assigned one, in ``received_at`` order if that column is present.
        Rows are counted to size the write tasks; pass ``row_count``, exact or an upper bound, to skip the count.
        """
        was_view = self._facts.has_replacements()
        self._facts.commit(facts, replaced, row_count)
        if replaced is not None and not was_view:
            self._register(FACT_TABLE)
        else:
            self._refresh(*([_WRITTEN, _REPLACED] if was_view else [FACT_TABLE]))

    def rewrite_facts(self, facts: DataFrame) -> None:
        """Overwrite the fact table with ``facts``, as a compacted generation with no tombstones."""
        self._facts.start_afresh(facts)
        self._register(FACT_TABLE)

    def record(self, table: str, rows: DataFrame, load_id: str) -> None:
        """Write a load's partition of a table in ``AUDIT_SCHEMAS``. A rerun overwrites only that partition."""
        writer = rows.withColumn("load_id", F.lit(load_id)).write.partitionBy("load_id")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path(table), "overwrite"
        )

    def records(self, table: str) -> DataFrame:
        """Read a table in ``AUDIT_SCHEMAS``."""
        return self.spark.read.schema(
            f"{AUDIT_SCHEMAS[table]}, load_id string"
        ).parquet(self.path(table))

    def latest_entries(self) -> DataFrame:
        """Return the latest load log entry for each batch."""
        load_log = self.records("load_log")
        latest_entry = F.max_by(
            F.struct(*load_log.drop(*BATCH_KEY).columns), "logged_at"
        )
        return (
            load_log.groupBy(*BATCH_KEY)
            .agg(latest_entry.alias("entry"))
            .select(*BATCH_KEY, "entry.*")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows, keeping only those of the latest load attempt for each workbook."""
        rows = self.records("quarantine")
        is_logged = F.col("load_id").startswith(LOGGED_LOAD_PREFIX)
        latest_rows = rows.filter(is_logged).join(
            self.latest_entries(), [*BATCH_KEY, "load_id"], "left_semi"
        )
        return rows.filter(~is_logged).unionByName(latest_rows)

    @cached_property
    def _facts(self) -> FactLog:
        return FactLog(self.spark, self.path(FACT_TABLE))

    def _generation(self, table: str) -> str | None:
        return latest_generation_path(self.spark, self.path(table))

    def _refresh(self, *tables: str) -> None:
        if self.namespace:
            for table in tables:
                self.spark.catalog.refreshTable(self.name(table))

    def _register(self, table: str) -> None:
        """Register the table in the catalog, pointing at its current files."""
        if not self.namespace:
            return
        columns = MART_COLUMNS[table]
        table_comment = f"COMMENT {quote_literal(TABLE_COMMENTS[table])}"
        column_comments = {
            name: f" COMMENT {quote_literal(text)}"
            for name, text in COLUMN_COMMENTS.items()
        }
        if table != FACT_TABLE or not self._facts.has_replacements():
            schema = ", ".join(
                f"{name} {data_type}{column_comments.get(name, '')}"
                for name, data_type in columns.items()
            )
            location = (
                self._facts.pattern("facts")
                if table == FACT_TABLE
                else self._generation(table)
            )
            self._define_table(table, schema, location, table_comment)
            return
        self._define_table(_WRITTEN, WRITTEN_SCHEMA, self._facts.pattern("facts"))
        self._define_table(_REPLACED, REPLACED_SCHEMA, self._facts.pattern("replaced"))
        self._unregister(table)
        self.spark.sql(
            f"CREATE VIEW {self.name(table)} ({', '.join(name + column_comments.get(name, '') for name in columns)}) {table_comment} "
            f"AS SELECT {', '.join(columns)} FROM {self.name(_WRITTEN)} f ANTI JOIN {self.name(_REPLACED)} r "
            "ON f.service_id = r.service_id AND f.source_year = r.source_year AND f.load < r.load"
        )

    def _define_table(
        self, table: str, schema: str, location: str, comment: str = ""
    ) -> None:
        self._unregister(table)
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({schema}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"{comment} LOCATION {quote_literal(absolute_path(self.spark, location))}"
        )

    def _unregister(self, table: str) -> None:
        """Drop a view or external table. Raise for a managed table, as dropping it deletes data the mart doesn't own."""
        if self.spark.catalog.tableExists(self.name(table)):
            table_type = self.spark.catalog.getTable(self.name(table)).tableType
            if table_type not in ("VIEW", "EXTERNAL"):
                raise ValueError(
                    f"{self.name(table)} is a managed table; give the mart another namespace."
                )
            self.spark.sql(
                f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {self.name(table)}"
            )
