"""Tests for jobs whose tasks fail partway through and are retried."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from indicator_mart.mart import loads
from indicator_mart.operators.checks import validate_rows
from indicator_mart.sources.portal import fetch, source_manifest
from tests.support.compare import make_dataframe, collect_tuples
from tests.support.marts import long_rows


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_file_saved_by_failed_task_attempt_is_reported_as_fetched(spark, tmp_path):
    def flaky_portal(sources_df):
        return fail_first_task_attempt(
            sources_df.withColumns(
                {"http_status": F.lit(200), "content": F.lit(b"body")}
            )
        )

    manifest_df = source_manifest(
        make_dataframe(spark, "service string", [("A",)]),
        [2015, 2016],
        "{service}{year}",
    )
    assert (
        collect_tuples(fetch(manifest_df, str(tmp_path), flaky_portal), "status")
        == [("fetched",)] * 2
    )
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "A2015.ods": b"body",
        "A2016.ods": b"body",
    }
