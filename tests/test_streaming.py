"""Tests for the state that streaming jobs persist between triggers, including late data and replayed micro-batches."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from indicator_mart.mart.store import Mart
from indicator_mart.model import FACT_TABLE, mart_schema
from indicator_mart.sources.tables import SCHEMAS
from indicator_mart.streaming import changelog
from indicator_mart.streaming.loads import load_row_stream
from indicator_mart.streaming.monitors import CurrentValues, DropAlerts
from indicator_mart.streaming.report import IncrementalReport
from indicator_mart.streaming.triggers import run_available_now
from tests.support.compare import make_dataframe, collect_tuples
from tests.support.marts import (
    GROUP_IDS,
    SMALL_RATES,
    SMALL_REPORT,
    make_fact_rows,
    long_rows,
    parse_report_rows,
    make_star_schema,
)


@pytest.fixture(autouse=True)
def short_generations(monkeypatch):
    monkeypatch.setattr(changelog, "EPOCHS_PER_GENERATION", 2)


class StreamHarness:
    """Feeds input batches to a streaming job that keeps its checkpoint under ``base_dir``."""

    def __init__(self, spark, base_dir, table, build_job):
        self._inbox = base_dir / "inbox"
        self._commits = base_dir / "progress/commits"
        self._inbox.mkdir()
        self._job = build_job(
            spark.readStream.schema(SCHEMAS[table]).parquet(str(self._inbox))
        )

    def deliver(self, df):
        df.coalesce(1).write.parquet(str(self._inbox), "append")
        run_available_now(self._job)

    def forget_last_commit(self):
        """Delete the last commit to simulate a crash after writing output. The next run replays that micro-batch."""
        last_batch_id = max(int(path.name) for path in self._commits.glob("[0-9]"))
        for path in self._commits.glob(f"*{last_batch_id}*"):
            path.unlink()


def test_load_is_idempotent_for_redelivered_rows_and_replayed_batches(spark, tmp_path):
    mart = Mart(spark, str(tmp_path / "mart")).create()
    harness = StreamHarness(
        spark,
        tmp_path,
        "long_rows",
        lambda df: load_row_stream(mart, df, str(tmp_path / "progress")),
    )
    harness.deliver(long_rows(spark, [("S", "G", 1, "7"), ("S", "G", 2, "-")]))
    harness.forget_last_commit()
    harness.deliver(long_rows(spark, [("S", "G", 1, "7.0"), ("S", "G", 1, "8")], day=2))

    facts = collect_tuples(mart.star().facts, "fact_id", "value")
    assert [value for _, value in sorted(facts)] == [7, 8]
    assert len(dict(facts)) == 2
    assert collect_tuples(mart.records("quarantine"), "raw_value") == [("-",)]


def test_out_of_order_delivery_is_counted_without_overwriting_latest_value(
    spark, tmp_path
):
    current_values = CurrentValues(spark, str(tmp_path))
    harness = StreamHarness(spark, tmp_path, "long_rows", current_values.follow)
    harness.deliver(long_rows(spark, [("S", "G", 1, "5"), ("S", "G", 1, "6")], day=9))
    harness.forget_last_commit()
    harness.deliver(
        long_rows(spark, [("S", "G", 1, "99")], day=2).union(
            long_rows(spark, [("S", "G", 1, "5")], day=9)
        )
    )
    assert collect_tuples(
        current_values.read(), "value", "last_received_at", "delivery_count"
    ) == [(6, datetime(2016, 1, 9), 2)]


def test_superseded_deliveries_are_deduplicated_without_state_store(spark, tmp_path):
    current_values = CurrentValues(spark, str(tmp_path))
    harness = StreamHarness(spark, tmp_path, "long_rows", current_values.follow)
    for day, raw_value in [(2, "9"), (5, "3"), (2, "9"), (5, "4"), (2, "8")]:
        harness.deliver(long_rows(spark, [("S", "G", 1, raw_value)], day))
    assert collect_tuples(
        current_values.read(), "value", "last_received_at", "delivery_count"
    ) == [(4, datetime(2016, 1, 5), 2)]
    assert not (tmp_path / "progress/state").exists()


def test_late_and_revised_rows_insert_update_and_retract_alerts(spark, tmp_path):
    alerts = DropAlerts(spark, str(tmp_path))
    harness = StreamHarness(spark, tmp_path, "long_rows", alerts.follow)
    rate_drops = [
        ("S", group, *cell)
        for group in ("KEPT", "REVISED", "EASED")
        for cell in [(1, "100"), (3, "70")]
    ]

    def get_active_alerts():
        return sorted(
            collect_tuples(alerts.read(), "group_name", "previous_value", "value")
        )

    harness.deliver(long_rows(spark, [*rate_drops, ("S", "LATE", 2, "40")]))
    assert get_active_alerts() == [
        ("EASED", 100, 70),
        ("KEPT", 100, 70),
        ("REVISED", 100, 70),
    ]
    harness.deliver(
        long_rows(
            spark,
            [
                ("S", "REVISED", 3, "80"),
                ("S", "EASED", 2, "85"),
                ("S", "LATE", 1, "50"),
            ],
            day=2,
        )
    )
    harness.forget_last_commit()
    harness.deliver(long_rows(spark, []))
    assert get_active_alerts() == [
        ("KEPT", 100, 70),
        ("LATE", 50, 40),
        ("REVISED", 100, 80),
    ]
    harness.deliver(long_rows(spark, [("S", "KEPT", 1, "70")], day=3))
    assert get_active_alerts() == [("LATE", 50, 40), ("REVISED", 100, 80)]


def test_late_facts_restate_incremental_report(spark, tmp_path):
    star = make_star_schema(spark, SMALL_RATES)
    report = IncrementalReport(
        str(tmp_path), star.groups, star.periods, list(GROUP_IDS)
    )
    harness = StreamHarness(spark, tmp_path, FACT_TABLE, report.follow)
    harness.deliver(
        make_dataframe(
            spark, mart_schema(FACT_TABLE), make_fact_rows(SMALL_RATES[1::2])
        )
    )
    assert [row[1] for row in collect_tuples(report.read())] != [
        row[1] for row in SMALL_REPORT[1:]
    ]
    harness.forget_last_commit()
    harness.deliver(
        make_dataframe(
            spark,
            mart_schema(FACT_TABLE),
            make_fact_rows(SMALL_RATES[::2], first_id=100),
        )
    )
    assert collect_tuples(report.read()) == SMALL_REPORT


def test_changelog_reads_only_latest_generation(spark, tmp_path):
    table = changelog.Changelog(spark, str(tmp_path), "key string, number int", ["key"])
    updates = [[("a", 0), ("b", 0)], [("a", 1)], [], [("c", 3)], [("b", 4)]]
    for epoch in [*range(len(updates)), 4]:
        table.write(make_dataframe(spark, table.schema, updates[epoch]), epoch)
    (tmp_path / "3").mkdir()

    assert sorted(collect_tuples(table.current())) == [("a", 1), ("b", 4), ("c", 3)]
    assert all(f"{tmp_path}/2/" in path for path in table.current().inputFiles())


def corrupt_other_buckets(table_dir, key_columns, key):
    """Corrupt every bucket that does not contain ``key``, so a micro-batch fails if it reads one."""
    files = list(table_dir.glob("**/*.parquet"))
    matching_buckets = {
        path.parent.name
        for path in files
        if key in pq.ParquetFile(path).read(key_columns).to_pylist()
    }
    files_to_corrupt = [
        path for path in files if path.parent.name not in matching_buckets
    ]
    assert files_to_corrupt and len(matching_buckets) == 1
    for path in files_to_corrupt:
        path.write_bytes(bytes(path.stat().st_size))


def test_incremental_report_prunes_unaffected_buckets_for_small_late_batch(
    spark, tmp_path
):
    star = make_star_schema(spark, SMALL_RATES)
    report = IncrementalReport(
        str(tmp_path), star.groups, star.periods, list(GROUP_IDS)
    )
    harness = StreamHarness(spark, tmp_path, FACT_TABLE, report.follow)
    harness.deliver(star.facts)
    corrupt_other_buckets(
        tmp_path / "facts",
        ["group_id", "period"],
        {"group_id": 4, "period": date(2015, 1, 1)},
    )
    corrupt_other_buckets(tmp_path / "cells", ["group_id"], {"group_id": 4})
    harness.deliver(
        make_dataframe(
            spark,
            mart_schema(FACT_TABLE),
            make_fact_rows([(1, "ALVURA", 1, 40)], first_id=100),
        )
    )
    assert collect_tuples(report.read()) == [
        *parse_report_rows("25 75 -25 -25 -"),
        *SMALL_REPORT[1:],
    ]


def test_drop_alerts_prune_unaffected_buckets_for_small_late_batch(spark, tmp_path):
    alerts = DropAlerts(spark, str(tmp_path))
    harness = StreamHarness(spark, tmp_path, "long_rows", alerts.follow)
    harness.deliver(long_rows(spark, [("S", f"G{i}", 5, "50") for i in range(20)]))
    corrupt_other_buckets(tmp_path / "steps", ["group_name"], {"group_name": "G7"})
    harness.deliver(long_rows(spark, [("S", "G7", 1, "100")]))
    assert collect_tuples(alerts.read(), "group_name", "previous_value", "value") == [
        ("G7", 100, 50)
    ]


def test_changelog_rejects_mismatched_bucket_count(spark, tmp_path):
    df = make_dataframe(spark, "key string", [("a",)])
    changelog.Changelog(spark, str(tmp_path), "key string", (), ["key"], 4).write(df, 0)
    with pytest.raises(ValueError, match="8 buckets"):
        changelog.Changelog(spark, str(tmp_path), "key string", (), ["key"], 8).write(
            df, 1
        )
