"""Tests for creating, loading and maintaining a stored mart."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from indicator_mart.mart import fact_log, loads
from indicator_mart.mart.merges import merge_members
from indicator_mart.mart.store import Mart
from indicator_mart.mart.stored_report import StoredReport
from indicator_mart.model import FACT_TABLE, GROUP_DIM, OBSERVATION_KEY, mart_schema
from indicator_mart.operators import variation
from indicator_mart.operators.checks import validate_rows, filter_valid_rows
from indicator_mart.operators.revisions import latest_value_agg
from indicator_mart.operators.star import denormalize_facts
from indicator_mart.sources.tables import read_star, read_table
from tests.support.compare import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    read_table_rows,
    collect_tuples,
)
from tests.support.marts import SMALL_RATES, make_fact_rows, long_rows, make_star_schema

OTHER_SHARD_SERVICE_ID = 5 * fact_log.SERVICES_PER_SHARD


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "mart")).create()


def load(mart, rows, mode="append"):
    return loads.load_batches(mart, validate_rows(long_rows(mart.spark, rows)), mode)


def shard_files(mart, shard):
    return set(
        Path(mart.path(FACT_TABLE)).glob(f"generation=*/*/*/shard={shard}/*.parquet")
    )


def validate_and_get_values(mart):
    """Assert that path and catalog reads match the mart's facts, then return the sorted (value, service) pairs."""
    facts = sorted(collect_tuples(mart.star().facts))
    assert sorted(collect_tuples(read_star(mart.spark, mart.location).facts)) == facts
    assert (
        not mart.namespace
        or sorted(collect_tuples(mart.spark.table(mart.name(FACT_TABLE)))) == facts
    )
    return sorted(collect_tuples(denormalize_facts(mart.star()), "value", "service"))


def assert_is_fresh(report):
    star = report.mart.star()
    lagged_df = variation.with_previous_value(
        variation.filter_facts_by_indicator(star.facts, star.periods)
    )
    expected_df = variation.compute_fact_changes(lagged_df, star.groups)
    assert_same_rows(
        collect_tuples(report.changes(), *expected_df.columns),
        collect_tuples(expected_df),
    )
    assert_same_rows(
        collect_tuples(report.means()),
        collect_tuples(
            variation.compute_period_means(variation.summarize_cells(lagged_df))
        ),
    )


def test_create_rejects_directory_with_non_mart_tables(spark, tmp_path):
    pq.write_table(
        make_arrow_table(mart_schema(FACT_TABLE), make_fact_rows(SMALL_RATES)),
        tmp_path / f"{FACT_TABLE}.parquet",
    )
    with pytest.raises(ValueError, match="not a mart's table"):
        Mart(spark, str(tmp_path)).create()


def test_rejected_batch_is_not_loaded_and_repeated_append_duplicates_only_facts(mart):
    valid_batch = [
        ("A", "OLVUNA", 1, "1.0005"),
        ("A", "DUVRAL", 1, "1e2"),
        ("A", "OLVUNA", 2, None),
    ]
    statuses_df = load(
        mart, [*valid_batch, ("B", "UNSEEN", 7, "1"), ("B", "", 7, "85,5")]
    )
    load(mart, [*valid_batch, ("C", "Olvuna", 1, "2"), ("C", "ALVURA", 1, "3")])

    assert dict(collect_tuples(statuses_df, "service", "status")) == {
        "A": "accepted",
        "B": "rejected",
    }
    assert collect_tuples(mart.records("quarantine"), "service", "broken_rules") == [
        ("B", ["group_required", "not_numeric"])
    ]
    star = mart.star()
    assert sorted(collect_tuples(star.groups)) == [
        (1, "DUVRAL"),
        (2, "OLVUNA"),
        (3, "ALVURA"),
        (4, "Olvuna"),
    ]
    assert sorted(collect_tuples(star.services)) == [(1, "A"), (2, "C")]
    assert collect_tuples(star.periods) == [(1, 2015, 1, date(2015, 1, 1))]
    assert sorted(dict(collect_tuples(star.facts, "fact_id", "value")).values()) == [
        *[Decimal("1.001")] * 2,
        2,
        3,
        100,
        100,
    ]


def test_replace_load_preserves_existing_files(spark, tmp_path):
    mart = Mart(spark, str(tmp_path), "replaced").create()
    mart.fill(
        make_star_schema(
            spark,
            [
                (1, "OLVUNA", 1, 10),
                (2, "OLVUNA", 1, 20),
                (OTHER_SHARD_SERVICE_ID, "OLVUNA", 1, 30),
            ],
        )
    )
    first_shard_files = shard_files(mart, 0)
    other_shard_files = shard_files(mart, 5)

    load(
        mart,
        [
            ("S1", "OLVUNA", 2, "11"),
            ("NEW", "OLVUNA", 2, "40"),
            ("S2", "OLVUNA", 2, "-"),
        ],
        "replace",
    )

    other_values = [(20, "S2"), (30, f"S{OTHER_SHARD_SERVICE_ID}"), (40, "NEW")]
    assert validate_and_get_values(mart) == [(11, "S1"), *other_values]
    assert first_shard_files < shard_files(mart, 0)
    assert other_shard_files < shard_files(mart, 5)

    load(mart, [("S1", "OLVUNA", 2, "12")], "replace")
    load(mart, [("S1", "OLVUNA", 2, "13")])
    assert validate_and_get_values(mart) == [(12, "S1"), (13, "S1"), *other_values]
    loads.compact(mart, whole=True)
    assert validate_and_get_values(mart) == [(13, "S1"), *other_values]
    assert spark.read.parquet(*mart.star().facts.inputFiles()).count() == 4
    assert spark.catalog.getTable(mart.name(FACT_TABLE)).tableType == "EXTERNAL"


def test_replace_load_is_atomic_when_interrupted_at_any_write(spark, mart, monkeypatch):
    mart.fill(
        make_star_schema(
            spark, [(1, "OLVUNA", 1, 10), (1, "OLVUNA", 2, 11), (2, "OLVUNA", 1, 20)]
        )
    )
    before = validate_and_get_values(mart)
    after = [(12, "S1"), (13, "S1"), (20, "S2")]

    def inject_failure(func, call_counter, fail_at):
        def wrapper(*args, **kwargs):
            func(*args, **kwargs)
            if next(call_counter) == fail_at:
                raise InterruptedError

        return wrapper

    for fail_at in count():
        with monkeypatch.context() as patch:
            call_counter = count()
            patch.setattr(
                DataFrameWriter,
                "parquet",
                inject_failure(DataFrameWriter.parquet, call_counter, fail_at),
            )
            patch.setattr(
                fact_log,
                "move_folder",
                inject_failure(fact_log.move_folder, call_counter, fail_at),
            )
            try:
                load(
                    mart,
                    [("S1", "OLVUNA", 1, "12"), ("S1", "OLVUNA", 3, "13")],
                    "replace",
                )
                break
            except InterruptedError:
                assert validate_and_get_values(mart) in (before, after)
    assert fail_at > 5
    assert validate_and_get_values(mart) == after


def test_latest_revision_of_observation_gets_highest_fact_id(spark, mart, data_dirs):
    staged_df = loads.stage_rows(read_table(spark, data_dirs["larger"], "long_rows"))
    loads.load_valid_rows(mart, staged_df)
    latest_df = (
        filter_valid_rows(staged_df).groupBy(*OBSERVATION_KEY).agg(latest_value_agg())
    )
    max_id_df = (
        denormalize_facts(mart.star())
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max_by("value", "fact_id"))
    )
    assert max_id_df.subtract(latest_df).isEmpty()


def test_interrupted_merge_leaves_no_orphan_facts_and_retired_ids_are_not_reused(
    spark, mart, monkeypatch
):
    groups_df = make_dataframe(
        spark,
        mart_schema(GROUP_DIM.table),
        [(2, "OLVUNA"), (4, " Olvúna"), (1, "TEZUVA")],
    )
    star = make_star_schema(
        spark, [(1, "OLVUNA", 1, 10), (2, "ALVURA", 1, 20), (2, "ALVURA", 2, 21)]
    )
    mart.fill(replace(star, groups=groups_df))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Mart, "rewrite_members", lambda *_: 1 / 0)
        merge_members(mart)
    assert sorted(
        collect_tuples(denormalize_facts(mart.star()), "fact_id", "group_name")
    ) == [(n, "OLVUNA") for n in (1, 2, 3)]

    merge_members(mart)
    load(mart, [("S1", "NEW", 1, "5")])
    assert sorted(collect_tuples(mart.star().groups)) == [
        (1, "TEZUVA"),
        (2, "OLVUNA"),
        (5, "NEW"),
    ]
    assert collect_tuples(mart.records("retired_groups").drop("load_id")) == [
        (4, " Olvúna", 2, "OLVUNA")
    ]


def test_compaction_skips_clean_shards_and_is_idempotent(spark, mart):
    mart.fill(
        make_star_schema(
            spark,
            [
                (1, "OLVUNA", 1, 10),
                (1, "OLVUNA", 1, 5),
                (OTHER_SHARD_SERVICE_ID, "OLVUNA", 1, 30),
            ],
        )
    )
    clean_shard_files = shard_files(mart, 5)
    assert collect_tuples(loads.compact(mart)) == [(2, 1)]
    assert collect_tuples(loads.compact(mart)) == []
    assert sorted(collect_tuples(mart.star().facts, "fact_id", "value")) == [
        (2, 5),
        (3, 30),
    ]
    assert shard_files(mart, 5) == clean_shard_files


def test_append_does_not_publish_stale_staging_files(spark, mart):
    stale_dir = Path(mart.path(FACT_TABLE), "staging/killed/part=facts/shard=0")
    stale_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(
            mart_schema(FACT_TABLE), make_fact_rows([(1, "OLVUNA", 1, 10)])
        ),
        stale_dir / "part-0.parquet",
    )
    mart.append_facts(
        make_dataframe(
            spark, mart_schema(FACT_TABLE), make_fact_rows([(1, "OLVUNA", 1, 20)])
        )
    )
    assert collect_tuples(mart.star().facts, "value") == [(20,)]


def test_refresh_matches_full_recompute_and_skips_unaffected_partitions(
    spark, mart, tmp_path
):
    report = StoredReport(
        mart.fill(make_star_schema(spark, SMALL_RATES)), str(tmp_path / "report")
    ).store()
    unaffected_files = set(tmp_path.glob("report/changes/period=2015-0[14]-01/*"))
    mart.append_facts(
        make_dataframe(
            spark,
            mart_schema(FACT_TABLE),
            make_fact_rows([(1, "OLVUNA", 2, 45), (1, "TEZUVA", 6, 60)]),
        )
    )

    counts = [
        row[1:]
        for row in sorted(
            collect_tuples(report.refresh(), "period", "added_count", "restated_count")
        )
    ]

    assert counts == [(0, 0), (1, 0), (0, 1), (0, 0), (1, 0)]
    assert unaffected_files and all(path.exists() for path in unaffected_files)
    assert set(collect_tuples(report.refresh(), "added_count", "restated_count")) == {
        (0, 0)
    }
    assert_is_fresh(report)


def test_refresh_after_replace_or_compaction_matches_full_recompute(
    spark, mart, tmp_path, monkeypatch
):
    extra_rates = [(2, "OLVUNA", month, 70 + month) for month in (1, 2, 5, 7)]
    report = StoredReport(
        mart.fill(make_star_schema(spark, SMALL_RATES + extra_rates)),
        str(tmp_path / "report"),
    ).store()

    load(mart, [("S2", "OLVUNA", 1, "40"), ("S2", "OLVUNA", 7, "50")], "replace")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredReport, "_write_means", lambda *_: 1 / 0)
        report.refresh()
    report.refresh()
    assert_is_fresh(report)

    load(mart, [("S1", "ALVURA", 2, "20"), ("S1", "ALVURA", 5, "30")])
    report.refresh()
    loads.compact(mart)
    assert (
        sum(
            restated
            for (restated,) in collect_tuples(report.refresh(), "restated_count")
        )
        == 1
    )
    assert_is_fresh(report)
