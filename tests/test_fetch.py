"""Tests for downloads and the raw folder. File URLs and a stub opener avoid any network access."""

import io
from urllib.error import HTTPError

import pytest

from indicator_mart.sources.portal import fetch, http_portal, source_manifest
from indicator_mart.sources.transfer import Folder, download
from tests.support.compare import make_dataframe, collect_tuples


class FakeResponse(io.BytesIO):
    status = 200


def make_http_error(code):
    return HTTPError("address", code, "refused", {}, None)


@pytest.mark.parametrize(
    ("answers", "expected"),
    [
        ([b"body"], (200, b"body")),
        ([make_http_error(404)], (404, None)),
        ([make_http_error(503), TimeoutError(), b"body"], (200, b"body")),
        (
            [make_http_error(429), make_http_error(500), make_http_error(503)],
            (503, None),
        ),
        (
            [make_http_error(500), ConnectionResetError(), ConnectionRefusedError()],
            (None, None),
        ),
    ],
)
def test_download_retries_only_transient_failures(answers, expected):
    calls = []

    def open_url(url, timeout):
        calls.append((url, timeout))
        if isinstance(response := answers[len(calls) - 1], Exception):
            raise response
        return FakeResponse(response)

    assert (
        download(
            "https://portal.example/TV é.ods", open_url, timeout=9, attempts=3, pause=0
        )
        == expected
    )
    assert calls == [("https://portal.example/TV%20%C3%A9.ods", 9)] * len(answers)


def test_folder_prevents_overwrites_and_path_traversal(tmp_path):
    folder = Folder(tmp_path.as_uri())
    folder.add("a.ods", b"first")
    folder.add("a.ods", b"second")
    with pytest.raises(ValueError, match="cannot name a file"):
        folder.add("../b.ods", b"")
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "a.ods": b"first"
    }


def test_fetch_keeps_cached_files_saves_new_files_and_writes_nothing_on_failure(
    spark, tmp_path
):
    portal_dir = tmp_path / "portal"
    raw_dir = tmp_path / "raw files"
    (portal_dir / "SUB").mkdir(parents=True)
    raw_dir.mkdir()
    for name in ("LANDED", "NEW é", "SUB/FOLDER"):
        (portal_dir / f"{name}2015.ods").write_bytes(b"served")
    (raw_dir / "LANDED2015.ods").write_bytes(b"")
    services_df = make_dataframe(
        spark,
        "service string",
        [("LANDED",), ("NEW é",), ("NEW é",), ("ABSENT",), ("SUB/FOLDER",)],
    )
    manifest_df = source_manifest(
        services_df, [2015], portal_dir.as_uri() + "/{service}{year}.ods"
    )

    statuses = dict(
        collect_tuples(
            fetch(manifest_df, str(raw_dir), http_portal(connections=2, pause=0)),
            "service",
            "status",
        )
    )

    assert statuses == {
        "LANDED": "cached",
        "NEW é": "fetched",
        "ABSENT": "failed",
        "SUB/FOLDER": "failed",
    }
    files = {path.name: path.read_bytes() for path in raw_dir.iterdir()}
    assert files == {"LANDED2015.ods": b"", "NEW é2015.ods": b"served"}


@pytest.mark.parametrize(
    ("years", "template"), [([15], "{service}{year}"), ([2015], "{service}.ods")]
)
def test_manifest_rejects_ambiguous_years_and_templates(spark, years, template):
    with pytest.raises(ValueError, match="must"):
        source_manifest(make_dataframe(spark, "service string", []), years, template)
