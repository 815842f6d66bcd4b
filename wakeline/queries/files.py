"""Inventory, backlog and content queries for archive and lake files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.quarantine import audit_snapshot_files
from wakeline.reports import inventory, snapshots
from wakeline.sources import index_pages
from wakeline.sources.dataset import Dataset
from wakeline.sources.lake import Lake

ARCHIVE_URL = "https://archive.example"
TARGET_DATE_RANGE = (date(2023, 11, 20), date(2024, 3, 5))


def index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract snapshot links from each index page as absolute URLs in page order."""
    return index_pages.index_links(Dataset(spark, data_dir).documents("index_pages"))


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the next 100 files to download per feed and day under both limit policies."""
    dataset = Dataset(spark, data_dir)
    return inventory.pending_downloads(
        dataset.documents("index_pages"), dataset.table("lake_objects")
    )


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the snapshot file sequence for each downloaded day."""
    return inventory.missing_snapshots(Dataset(spark, data_dir).table("raw_snapshots"))


def months_to_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in `TARGET_DATE_RANGE` with no bronze data for each feed."""
    pages, objects = Dataset(spark, data_dir).tables("index_pages", "lake_objects")
    return inventory.months_to_backfill(pages, objects, *TARGET_DATE_RANGE, ARCHIVE_URL)


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute object counts and total bytes per layer, feed and day."""
    return inventory.lake_inventory(
        spark, Dataset(spark, data_dir).table("lake_objects")
    )


def silver_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bronze files whose silver output is missing, empty or stale."""
    return inventory.silver_backlog(Dataset(spark, data_dir).table("lake_objects"))


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each archive response."""
    audit_results = audit_snapshot_files(
        Dataset(spark, data_dir).documents("source_files"), Lake.scratch(spark)
    )
    return audit_results.withColumnRenamed("file_path", "url").select(
        "url", "gzipped", "verdict", "n_records"
    )


def snapshot_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geographic centroid of each snapshot file."""
    return snapshots.snapshot_centroid(
        Dataset(spark, data_dir).documents("raw_snapshots")
    )


def snapshot_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and JSON types in each day's records to track schema drift."""
    return snapshots.snapshot_field_drift(
        Dataset(spark, data_dir).documents("raw_snapshots")
    )


def repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshot files that duplicate an earlier file's timestamp and are therefore double-counted."""
    return snapshots.repeated_snapshots(
        Dataset(spark, data_dir).documents("raw_snapshots")
    )
