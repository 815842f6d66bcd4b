"""Quarantine invalid snapshot files. Validation rules differ by job, so each has its own quarantine table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from wakeline.operators.frames import distinct_days
from wakeline.reports.snapshots import verdict_summary
from wakeline.scratch import cached
from wakeline.sources.documents import is_gzip
from wakeline.sources.lake import Lake
from wakeline.sources.snapshots import (
    FILE_COLUMNS,
    read_snapshots,
    snapshot_files,
    split_malformed,
)
from wakeline.sources.table import Days, Table, TableSpec

AUDIT_QUARANTINE = TableSpec("quarantine/audit", by="batch_day")
FILE_AUDIT_RESULTS = TableSpec("audit/file_verdicts", by="batch_day")
FILE_AUDIT_SUMMARY = TableSpec("audit/file_summary", by="batch_day")


@contextmanager
def screened(
    snapshots: DataFrame, quarantine: Table, days: Days | None, strict: bool = False
) -> Iterator[DataFrame]:
    """Cache the `read_snapshots` output to avoid reparsing, quarantine invalid files and yield the valid ones.

    Overwrites the quarantine partitions for `days` and for undated files, so corrected files are removed from
    quarantine. If `days` is None, the entire table is overwritten.
    """
    with cached(snapshots):
        valid, rejected = split_malformed(snapshots, strict)
        if days is None:
            quarantine.overwrite(rejected)
        else:
            quarantine.replace_days(rejected, {*days, None})
        yield valid


def covered_days(files: DataFrame, days: Sequence[date] | None) -> set[date]:
    """Return the days to process: `days` if provided, otherwise the distinct batch days in `files`."""
    return distinct_days(files, "batch_day") if days is None else set(days)


def audit_snapshot_files(
    source: DataFrame | str, lake: Lake, days: Sequence[date] | None = None
) -> DataFrame:
    """Validate downloaded files, quarantine invalid ones and write a summary per feed and day."""
    files = snapshot_files(lake.spark, source, days)
    days = None if days is None else [*days, None]
    results_table = lake.open(FILE_AUDIT_RESULTS)
    previous_version = results_table.version
    results = read_snapshots(
        files.withColumn("gzipped", is_gzip("content")), fields=[]
    ).drop("records")
    with cached(results):
        results_table.replace_days(
            results.select(*FILE_COLUMNS, "gzipped", "verdict", "n_records"), days
        )
        audited_days = (
            results_table.days(since=previous_version) if days is None else days
        )
        lake.open(AUDIT_QUARANTINE).replace_days(
            split_malformed(results)[1], audited_days
        )
    lake.open(FILE_AUDIT_SUMMARY).replace_days(
        verdict_summary(results_table.read(audited_days)), audited_days
    )
    return results_table.read(audited_days)
