"""Tests for the storage location and cleanup of intermediate tables."""

from types import SimpleNamespace

import pytest

from indicator_mart.session import run_concurrently
from indicator_mart.workspace import materialize, shared_root, temporary_tables


def fake_cluster_session(conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_temporary_tables_removes_only_tables_created_in_context(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("indicator_mart.workspace.shared_root", lambda _: str(tmp_path))
    retained_df = materialize(spark.range(3))
    with temporary_tables(spark):
        run_concurrently(spark, lambda: materialize(spark.range(2)))
        assert len(list(tmp_path.glob("temporary-*/table-*"))) == 1
    assert len(list(tmp_path.iterdir())) == 1
    assert retained_df.count() == 3
