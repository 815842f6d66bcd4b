"""Download full days of snapshot files from a manifest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    current_timestamp,
    lit,
    octet_length,
    sort_array,
)

from wakeline.operators.frames import union_batches
from wakeline.parallel import run_concurrently
from wakeline.plans.quarantine import covered_days
from wakeline.sources.archive import (
    REQUEST_COLUMNS,
    Archive,
    is_download_successful,
    manifest_size,
    snapshot_manifest,
)
from wakeline.sources.index_pages import FOLDER_KEY
from wakeline.sources.lake import Lake
from wakeline.sources.table import TableSpec

RAW = TableSpec("raw/snapshots", by="batch_day")
FAILED_DOWNLOADS = TableSpec("failures/download", by="batch_day")


def download_day(
    archive: Archive,
    lake: Lake,
    days: Sequence[date] | None = None,
    file_limit: int | None = None,
) -> DataFrame:
    """Request every five-second snapshot file from each feed, and overwrite those days in the raw layer.

    Failed downloads are recorded without aborting the job. Returns the `ingest_report`.
    """
    folders = archive.folders(days)
    target_days = covered_days(folders, days)
    responses = archive.fetch_manifest(days, snapshot_manifest(lake.spark, file_limit))
    raw = lake.open(RAW)
    failures = lake.open(FAILED_DOWNLOADS)
    run_concurrently(
        lambda: raw.replace_days(landed_files(responses), target_days),
        lambda: failures.replace_days(failed_requests(responses), target_days),
    )
    return ingest_report(
        folders,
        raw.read(target_days),
        failures.read(target_days),
        manifest_size(file_limit),
    )


def landed_files(responses: DataFrame) -> DataFrame:
    """Return downloaded payloads unmodified, one per row. Using a table avoids 17,280 small files per feed and day."""
    content = coalesce("content", lit(b""))
    size_bytes = octet_length(content).cast("bigint")
    file_cols = [
        current_timestamp().alias("stored_at"),
        size_bytes.alias("size_bytes"),
        content.alias("content"),
    ]
    return responses.filter(is_download_successful()).select(
        *REQUEST_COLUMNS, *file_cols
    )


def failed_requests(responses: DataFrame) -> DataFrame:
    return responses.filter(~is_download_successful()).select(
        *REQUEST_COLUMNS, "status", "error"
    )


def ingest_report(
    folders: DataFrame, landed_df: DataFrame, failed_df: DataFrame, n_requested: int
) -> DataFrame:
    """Report, per feed and day, which of the `n_requested` files were stored and how many failed or do not exist."""
    outcomes = union_batches(
        folders,
        landed_df.select(*FOLDER_KEY, "file_name", "size_bytes"),
        failed_df.select(*FOLDER_KEY, "url"),
    )
    return outcomes.groupBy(*FOLDER_KEY).agg(
        count("file_name").alias("n_files"),
        coalesce(F.sum("size_bytes"), lit(0)).alias("n_bytes"),
        sort_array(collect_list("file_name")).alias("files"),
        count("url").alias("n_failed"),
        (n_requested - count("file_name") - count("url")).alias("n_absent"),
    )
