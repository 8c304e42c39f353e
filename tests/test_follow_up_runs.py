"""Tests for reloading republished workbooks and salvaging rejected ones, checked against the pure-Python reference."""

import re

from indicator_mart.plans import runs
from tests.support import plain
from tests.support.cases import parametrize_query
from tests.support.compare import assert_same_rows, read_table_rows, collect_tuples


@parametrize_query(runs.reload_republished_sources, "larger", "odd", "empty")
def test_reloaded_report_uses_latest_valid_workbook_versions(result, data_dir):
    responses = {
        url: body or b""
        for url, code, body in read_table_rows(data_dir, "portal_files")
        if code and code < 400
    }
    statuses, facts = plain.run_reference_pipeline(data_dir)
    new_batches = {
        (service, year): plain.load(
            service, year, responses.get(f"{plain.BASE_URL}{service}{year}.ods", b"")
        )[2]
        for service, year, *_ in statuses
    }
    reloaded = [fact for fact in facts if not new_batches[fact[:2]]] + [
        fact for batch in new_batches.values() for fact in batch
    ]
    old_cells = plain.cells(facts)
    new_cells = plain.cells(reloaded)
    null_cell = (None, None, None)
    assert_same_rows(
        collect_tuples(result),
        [
            (*key, *old_cells.get(key, null_cell), *new_cells.get(key, null_cell))
            for key in old_cells | new_cells
        ],
    )


@parametrize_query(runs.salvage_rejected_workbooks, "larger", "odd", "empty")
def test_salvage_loads_each_repaired_file_once(result, data_dir):
    expected = []
    for name, _, content in read_table_rows(data_dir, "landed_files"):
        match = re.fullmatch(r"(.+)([0-9]{4})\.ods", name)
        if match and not plain.load(match[1], int(match[2]), content)[2]:
            expected += plain.load(
                match[1], int(match[2]), content, plain.repaired_rows
            )[2]
    assert_same_rows(collect_tuples(result.drop_columns("fact_id")), expected)
    assert len(set(result["fact_id"].drop_null().to_pylist())) == len(expected)
