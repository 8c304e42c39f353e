"""Download the requested workbooks from the publisher's portal to the raw directory."""

from collections.abc import Callable, Iterable, Iterator
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicator_mart.sources.raw_files import (
    read_named_files,
    repartition_files,
    workbook_name,
)
from indicator_mart.sources.transfer import Folder, download, get_content_to_save
from indicator_mart.workspace import absolute_uri, make_folder, materialize

MANIFEST_COLUMNS = ["service", "source_year", "file_name", "url"]
_MANIFEST_SCHEMA = "service string, source_year int, file_name string, url string"
_RESPONSE_COLUMNS = ["file_name", "http_status", "content"]
_FINGERPRINT = "struct<size_bytes: bigint, sha256: string>"

# A portal maps manifest rows to responses by adding ``http_status`` (null if unreachable) and ``content``.
Portal = Callable[[DataFrame], DataFrame]


def source_manifest(
    services_df: DataFrame, years: Iterable[int], url_template: str
) -> DataFrame:
    """Build one row per distinct service and year. ``url_template`` must contain ``{service}`` and ``{year}``."""
    years = sorted(set(years))
    if not all(1000 <= year <= 9999 for year in years):
        raise ValueError(f"Years must have four digits: {years}")
    if "{service}" not in url_template or "{year}" not in url_template:
        raise ValueError(
            f"The address template must hold {{service}} and {{year}}: {url_template}"
        )
    service = F.col("service")
    year = F.col("source_year")
    url = F.replace(
        F.replace(F.lit(url_template), F.lit("{year}"), year.cast("string")),
        F.lit("{service}"),
        service,
    )
    return (
        services_df.select("service")
        .dropna()
        .distinct()
        .withColumn("source_year", F.explode(F.lit(years).cast("array<int>")))
        .withColumns({"file_name": workbook_name(service, year), "url": url})
    )


def http_portal(
    connections: int = 16,
    timeout: float = 60,
    attempts: int = 3,
    pause: float = 2,
    open_url: Callable = urlopen,
) -> Portal:
    """Create a portal that downloads on the executors, with at most ``connections`` concurrent requests."""

    def download_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, url in enumerate(batch["url"].to_pylist()):
                status, content = download(url, open_url, timeout, attempts, pause)
                source = batch.slice(row_idx, 1).append_column(
                    "http_status", pa.array([status], pa.int32())
                )
                yield source.append_column("content", pa.array([content], pa.binary()))

    def fetch_responses(sources_df: DataFrame) -> DataFrame:
        repartitioned_df = sources_df.select(*MANIFEST_COLUMNS).repartition(
            connections, "url"
        )
        return repartitioned_df.mapInArrow(
            download_partition, f"{_MANIFEST_SCHEMA}, http_status int, content binary"
        )

    return fetch_responses


def recorded_portal(responses_df: DataFrame) -> Portal:
    """Create a portal that replays responses from a (url, http_status, content) table, such as a crawl or mirror."""
    return lambda sources_df: sources_df.join(
        responses_df.select("url", "http_status", "content"), "url", "left"
    )


def fetch(manifest_df: DataFrame, raw_dir: str, portal: Portal) -> DataFrame:
    """Download and save the sources that have no file yet. A failed request does not affect other sources.

    Adds ``status`` ('cached', 'fetched' or 'failed') and the portal's ``http_status``, plus ``size_bytes``
    and ``sha256`` for fetched files.
    """
    make_folder(manifest_df.sparkSession, raw_dir)
    uri = absolute_uri(manifest_df.sparkSession, raw_dir)

    def check_exists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for batch in batches:
            exists = [folder.holds(name) for name in batch["file_name"].to_pylist()]
            yield batch.append_column("landed", pa.array(exists, pa.bool_()))

    def save_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for batch in batches:
            results = [
                folder.add_answer(**response)
                for response in batch.select(_RESPONSE_COLUMNS).to_pylist()
            ]
            fingerprints = pa.array(
                results, pa.struct({"size_bytes": pa.int64(), "sha256": pa.string()})
            )
            yield batch.drop_columns("content").append_column(
                "fingerprint", fingerprints
            )

    # Materialize the existence check first so that a retried task doesn't mistake its own output for a cached file.
    sources_df = repartition_files(manifest_df.select(*MANIFEST_COLUMNS))
    checked_df = materialize(
        sources_df.mapInArrow(check_exists, f"{_MANIFEST_SCHEMA}, landed boolean")
    )
    responses_df = portal(checked_df.filter(~F.col("landed")).drop("landed")).select(
        *MANIFEST_COLUMNS, "http_status", "content"
    )
    saved_df = materialize(
        responses_df.mapInArrow(
            save_responses,
            f"{_MANIFEST_SCHEMA}, http_status int, fingerprint {_FINGERPRINT}",
        )
    )
    status = F.when(F.col("fingerprint").isNull(), "failed").otherwise("fetched")
    requested_df = saved_df.select(
        *MANIFEST_COLUMNS, status.alias("status"), "http_status", "fingerprint.*"
    )
    cached_df = checked_df.filter("landed").select(
        *MANIFEST_COLUMNS, F.lit("cached").alias("status")
    )
    return requested_df.unionByName(cached_df, allowMissingColumns=True)


def fetch_versions(manifest_df: DataFrame, raw_dir: str, portal: Portal) -> DataFrame:
    """Download all sources, saving a new version whenever the content differs from the latest stored version.

    Returns the ``file_name`` of the latest version of every source that has one, even if its request failed.
    """
    make_folder(manifest_df.sparkSession, raw_dir)
    uri = absolute_uri(manifest_df.sparkSession, raw_dir)

    def save_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for batch in batches:
            latest_names = [
                folder.add_edition(row["file_name"], get_content_to_save(**row))
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                {"file_name": pa.array(latest_names, pa.string()).drop_null()}
            )

    responses_df = portal(
        repartition_files(manifest_df.select(*MANIFEST_COLUMNS))
    ).select(*_RESPONSE_COLUMNS)
    return materialize(responses_df.mapInArrow(save_versions, "file_name string"))


def with_fingerprints(sources_df: DataFrame, raw_dir: str) -> DataFrame:
    """Fill in ``size_bytes`` and ``sha256`` for the cached files in the result of ``fetch``."""
    is_cached = F.col("status") == "cached"
    fingerprints_df = read_named_files(sources_df.filter(is_cached), raw_dir).select(
        "file_name",
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )
    cached_df = (
        sources_df.filter(is_cached)
        .drop("size_bytes", "sha256")
        .join(fingerprints_df, "file_name")
    )
    return sources_df.filter(~is_cached).unionByName(cached_df)
