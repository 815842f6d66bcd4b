"""Ingest archive files into bronze and parse them into silver.

The positions load and the daily gold load both consume these two tables incrementally. Each file is
downloaded, stored and parsed only once, regardless of which load requests it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length, when

from wakeline import schemas
from wakeline.functions.file_names import layer_key
from wakeline.parallel import run_concurrently
from wakeline.plans.download import failed_requests, landed_files
from wakeline.scratch import cached, materialize
from wakeline.sources.archive import (
    REQUEST_COLUMNS,
    Archive,
    RetryingArchive,
    is_download_successful,
    raise_on_failure,
)
from wakeline.sources.index_pages import pending_files
from wakeline.sources.lake import Lake
from wakeline.sources.sinks import insert_missing_into, upsert_into
from wakeline.sources.snapshots import (
    TimePolicy,
    read_snapshots,
    silver_records,
    snapshot_files,
    split_malformed,
)
from wakeline.sources.table import Table, TableSpec

BRONZE = TableSpec("bronze/snapshots", by="batch_day", schema=schemas.LANDED_FILES)
SILVER = TableSpec("silver/snapshot_records", by="batch_day")
QUARANTINE = TableSpec("quarantine/snapshots", by="batch_day")
FAILED_DOWNLOADS = TableSpec("failures/snapshots", by="batch_day")


def write_bronze(
    archive: Archive, requests: DataFrame, lake: Lake, strict: bool = False
) -> None:
    """Download files, append them to `BRONZE` and upsert each URL's latest failure into `FAILED_DOWNLOADS`.

    In `strict` mode, a failed download raises OSError before anything is written.
    """
    responses = archive.fetch(
        materialize(requests.select(*REQUEST_COLUMNS), "requests")
    )
    if strict:
        raise_on_failure(responses)
    _store(lake, landed_files(responses), failed_requests(responses))


def retry_failed_downloads(
    archive: Archive,
    lake: Lake,
    days: Sequence[date] | None = None,
    retries: int = 1,
    wait_seconds: float = 5,
    stored_elsewhere: DataFrame | None = None,
) -> DataFrame:
    """Backfill `BRONZE` by downloading only the snapshot files that are missing or empty.

    Failed requests are retried up to `retries` times. Persistent failures are recorded without aborting the run.
    `stored_elsewhere` is an external lake listing (`schemas.LAKE_OBJECTS`) whose bronze files count as present.
    Returns one row per requested URL with `n_attempts`, the final `status`, a `landed` flag and `n_bytes`.
    """
    existing = lake.open(BRONZE).read(days)
    pending = pending_files(
        archive.snapshot_urls(days), existing.filter("size_bytes > 0"), "url"
    )
    if stored_elsewhere is not None:
        with_object_key = pending.withColumn(
            "object_key", layer_key("bronze", "feed", "batch_day", "file_name")
        )
        pending = pending_files(
            with_object_key, stored_elsewhere.filter("size_bytes > 0"), "object_key"
        )
    requests = materialize(pending.select(*REQUEST_COLUMNS), "requests")
    responses = RetryingArchive(archive, retries, wait_seconds).fetch(requests)
    landed = landed_files(responses)
    new_empty_files = pending_files(
        landed.filter("size_bytes = 0"), existing.filter("size_bytes = 0"), "url"
    )
    _store(
        lake,
        landed.filter("size_bytes > 0").union(new_empty_files),
        failed_requests(responses),
    )
    n_bytes = when(
        is_download_successful(),
        coalesce(octet_length("content"), lit(0)).cast("bigint"),
    ).alias("n_bytes")
    return responses.select(
        *REQUEST_COLUMNS,
        "n_attempts",
        "status",
        is_download_successful().alias("landed"),
        n_bytes,
    )


def convert_new_files(lake: Lake, strict: bool = False) -> Table:
    """Parse bronze files added since the last run, append their records to `SILVER` and return that table.

    `ts` is the record timestamp, falling back to the file timestamp. Each row also includes the file's `now`
    (0 if missing) and `has_envelope` (false for a top-level JSON array).
    """
    bronze = lake.open(BRONZE)
    silver = lake.open(SILVER)
    if silver.days_behind(bronze):
        files = snapshot_files(lake.spark, bronze.read(since=silver.progress(bronze)))
        with cached(read_snapshots(files)) as snapshots:
            valid, rejected = split_malformed(snapshots, strict)
            insert_missing_into(
                lake.open(QUARANTINE), rejected, ["file_path", "verdict"]
            )
            with_defaults = valid.fillna({"now": 0.0, "has_envelope": False})
            silver.append(
                silver_records(
                    with_defaults, TimePolicy.RECORD, ["now", "has_envelope"]
                ),
                follows=bronze,
            )
    return silver


def _store(lake: Lake, landed: DataFrame, failed: DataFrame) -> None:
    run_concurrently(
        lambda: lake.open(BRONZE).append(landed),
        lambda: upsert_into(lake.open(FAILED_DOWNLOADS), failed, ["url"]),
    )
