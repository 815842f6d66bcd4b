"""Queries that run each source-reading step in isolation to inspect its output on a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from wakeline.functions import days, file_names, numbers, telemetry, text
from wakeline.queries.files import ARCHIVE_URL
from wakeline.reports.inventory import FILES_PER_RUN
from wakeline.schemas import REGISTRY_ATTRIBUTES
from wakeline.sources import archive, index_pages, registry, snapshots
from wakeline.sources.dataset import Dataset
from wakeline.sources.documents import with_document


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file names expected in a full day, with the number of feed-days each is available in the archive."""
    available_files = (
        Dataset(spark, data_dir)
        .table("source_files")
        .filter(archive.is_download_successful())
    )
    counts = available_files.groupBy("file_name").agg(count("*").alias("n_served"))
    manifest = archive.snapshot_manifest(spark)
    return (
        manifest.join(counts, "file_name", "left")
        .select("slot", "file_name", "n_served")
        .fillna(0)
    )


def resolve_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the index page links to each distinct URL."""
    links = index_pages.snapshot_links(
        Dataset(spark, data_dir).documents("index_pages")
    )
    return links.groupBy("url", "file_name").agg(count("*").alias("n_links"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed files that are not yet in the bronze layer."""
    data = Dataset(spark, data_dir)
    listed_files = index_pages.listed_files(data.documents("index_pages"))
    keyed_files = listed_files.select(
        *archive.REQUEST_COLUMNS, file_names.bronze_key("url").alias("object_key")
    )
    return index_pages.pending_files(
        keyed_files, data.table("lake_objects"), "object_key"
    )


def first_n_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 listed files per feed and day, ordered by name."""
    listed_files = index_pages.listed_files(
        Dataset(spark, data_dir).documents("index_pages")
    )
    first_files = index_pages.first_n_files(
        listed_files, FILES_PER_RUN, index_pages.NAME_ORDER
    )
    return first_files.select(*archive.REQUEST_COLUMNS, "queue_no")


def source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source day and its index page URL for each feed and month in which reports were received."""
    received_day = days.utc_day(unix_seconds("received_at"))
    months = (
        Dataset(spark, data_dir)
        .table("observations")
        .select("feed", days.source_day(received_day).alias("day"))
    )
    return months.distinct().withColumns(
        {
            "date_path": days.day_path("day"),
            "url": file_names.index_url(ARCHIVE_URL, "feed", "day"),
        }
    )


def layer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze and silver object keys for each archive file."""
    files = Dataset(spark, data_dir).table("source_files")
    keys = files.select("url", file_names.bronze_key("url").alias("bronze_key"))
    return keys.withColumn("silver_key", file_names.silver_key("bronze_key"))


def filter_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw files whose names match the snapshot naming pattern."""
    files = Dataset(spark, data_dir).table("raw_snapshots")
    return snapshots.filter_snapshot_files(files).select(*snapshots.FILE_COLUMNS)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and record count of each usable archive file, gzipped or uncompressed."""
    parsed = snapshots.read_snapshots(
        Dataset(spark, data_dir).documents("source_files"), fields=[]
    )
    return parsed.filter(snapshots.is_usable()).select("url", "now", "n_records")


def normalize_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's record count and whether its records are wrapped in an envelope object."""
    documents = with_document(
        Dataset(spark, data_dir).documents("raw_snapshots"), "body"
    )
    return snapshots.normalize_envelope(documents).select(
        "file_path", "has_envelope", "now", "n_records"
    )


def split_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed raw files with their rejection reasons."""
    return snapshots.split_malformed(_read_raw_snapshots(spark, data_dir))[1].drop(
        "content"
    )


def explode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the raw files into one row per record, with the fields used by the reports."""
    fields = ["hex", "r", "t", "flight", "alt_baro", "gs", "emergency", "lat", "lon"]
    records = snapshots.explode_snapshots(_read_raw_snapshots(spark, data_dir, *fields))
    return records.select("file_path", "pos", "ts", *fields)


def resolve_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and timestamp range per raw file and timestamp source."""
    records = snapshots.explode_snapshots(
        _read_raw_snapshots(spark, data_dir), snapshots.TimePolicy.RECORD_OR_SEEN
    )
    return records.groupBy("file_path", "ts_source").agg(
        count("*").alias("n_records"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def normalize_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the valid lines of the new registry dumps into registry entries."""
    return registry.normalize_registry(_read_registry_lines(spark, data_dir))


def drop_blank_icao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the new registry dumps that have a non-blank ICAO address."""
    return registry.drop_blank_icao(_read_registry_lines(spark, data_dir)).select(
        "line_id", "dump_day", "icao"
    )


def blank_if_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry history with null attributes replaced by empty strings."""
    history = Dataset(spark, data_dir).table("registry_history")
    return history.withColumns(
        {name: text.blank_if_null(name) for name in REGISTRY_ATTRIBUTES}
    )


def to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw altitude string with its parsed numeric value."""
    return _count_reports_by(spark, data_dir, "alt_baro").withColumn(
        "altitude", numbers.to_number("alt_baro")
    )


def null_if_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw speed string with its value cast to double, replacing NaN with null."""
    speeds = _count_reports_by(spark, data_dir, "gs")
    return speeds.withColumn(
        "cast_speed", numbers.null_if_nan(col("gs").try_cast("double"))
    )


def is_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw emergency status and whether it counts as an emergency."""
    statuses = _count_reports_by(spark, data_dir, "emergency")
    return statuses.withColumn("is_emergency", telemetry.is_emergency("emergency"))


def clean_icao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw ICAO address with its value normalized to the registry format."""
    return _count_reports_by(spark, data_dir, "hex").withColumn(
        "icao", telemetry.clean_icao("hex")
    )


def parse_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct requested day string with its parsed date and range in epoch seconds."""
    counts = (
        Dataset(spark, data_dir)
        .table("api_requests")
        .groupBy("day_text")
        .agg(count("*").alias("n_requests"))
    )
    start_epoch = days.day_start("day")
    return counts.withColumn("day", days.parse_day("day_text")).withColumns(
        {"start_epoch": start_epoch, "end_epoch": start_epoch + days.DAY_SECONDS}
    )


def _read_raw_snapshots(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return snapshots.read_snapshots(
        Dataset(spark, data_dir).documents("raw_snapshots"), fields
    )


def _read_registry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.parse_registry_lines(
        Dataset(spark, data_dir).documents("registry_lines")
    )


def _count_reports_by(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        Dataset(spark, data_dir)
        .table("observations")
        .groupBy(column)
        .agg(count("*").alias("n_reports"))
    )
