"""Load, reprocess and export positions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.functions.days import (
    DAY_SECONDS,
    day_literal,
    day_start,
    first_days,
    utc_day,
)
from wakeline.functions.file_names import bronze_key
from wakeline.functions.telemetry import position_id_day
from wakeline.operators.ordering import number_in_blocks
from wakeline.plans import landing
from wakeline.reports.positions import (
    select_positions_with_id,
    deduplicate_reports,
    select_positions,
    sort_positions,
)
from wakeline.scratch import cached
from wakeline.sources.archive import Archive
from wakeline.sources.index_pages import (
    PAGE_ORDER,
    first_n_files,
    listed_files,
    pending_files,
)
from wakeline.sources.lake import TRACK_SORT_COLUMNS, POSITIONS, Lake
from wakeline.sources.sinks import upsert_into
from wakeline.sources.table import Table, TableSpec

# Positions without IDs, partitioned by event date so that a date range can be reprocessed.
POSITION_DAYS = TableSpec(
    "serving/position_days",
    by="event_day",
    schema="event_day date, icao string, ts double, lat double, lon double",
    sorted_by=TRACK_SORT_COLUMNS,
)
EXPORT = TableSpec("exports/positions", format="csv")


def load_positions(
    archive: Archive,
    lake: Lake,
    months: Sequence[date] | None = None,
    file_limit: int | None = None,
    stored_elsewhere: DataFrame | None = None,
    strict: bool = False,
) -> None:
    """Ingest listed files missing from bronze, convert them to silver and upsert their positions.

    Each step processes all upstream data written since its last run, so an interrupted load resumes on
    the next run. `file_limit` caps the number of new files per feed and day, in page order.
    `stored_elsewhere` is an external lake listing (`schemas.LAKE_OBJECTS`) whose bronze files are skipped.
    """
    listed = listed_files(archive.index_pages(first_days(months)))
    pending = _exclude_stored_elsewhere(
        pending_files(listed, lake.open(landing.BRONZE).read(), "url"),
        "url",
        stored_elsewhere,
    )
    landing.write_bronze(
        archive, first_n_files(pending, file_limit, PAGE_ORDER), lake, strict
    )
    serve_positions(landing.convert_new_files(lake, strict), lake, stored_elsewhere)


def serve_positions(
    silver: Table, lake: Lake, stored_elsewhere: DataFrame | None = None
) -> None:
    """Upsert positions from new silver records, rewriting only the table parts that contain matching IDs."""
    (positions,) = lake.ensure_tables([POSITIONS])
    if positions.days_behind(silver):
        records = _exclude_stored_elsewhere(
            silver.read(since=positions.progress(silver)), "file_path", stored_elsewhere
        )
        with cached(
            select_positions_with_id(
                records, "file_path", "pos", utc_day("ts").alias("id_day")
            )
        ) as incoming:
            upsert_into(
                positions, incoming, ["id"], order=["file_path", "pos"], follows=silver
            )


def import_positions(positions: DataFrame, lake: Lake) -> None:
    """Overwrite the positions serving table with `schemas.POSITIONS` rows, e.g. from a legacy system."""
    lake.open(POSITIONS).overwrite(
        positions.withColumn("id_day", position_id_day("id"))
    )


def import_position_days(positions: DataFrame, lake: Lake) -> None:
    """Overwrite `POSITION_DAYS` with rows containing `icao`, `ts`, `lat` and `lon`."""
    lake.open(POSITION_DAYS).overwrite(_with_event_day(positions))


def replace_position_days(
    observations: DataFrame, lake: Lake, start_date: date, end_date: date
) -> None:
    """Overwrite `POSITION_DAYS` partitions in an inclusive date range. Days without observations are cleared."""
    if end_date < start_date:
        raise ValueError(f"The range from {start_date} to {end_date} is empty.")
    ts = col("ts")
    in_range = (ts >= day_start(day_literal(start_date))) & (
        ts < day_start(day_literal(end_date)) + DAY_SECONDS
    )
    positions = _with_event_day(
        deduplicate_reports(observations.filter(in_range), "lat", "lon")
    )
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    lake.open(POSITION_DAYS).replace_days(positions, days)


def export_sorted_positions(observations: DataFrame, lake: Lake) -> str:
    """Overwrite the CSV export of all positions and return its path. Rows are sorted across files in name order."""
    export = lake.open(EXPORT)
    export.overwrite(
        sort_positions(select_positions(observations.filter(col("hex") != "")))
    )
    return export.folders()[0]


def read_position_export(lake: Lake) -> DataFrame:
    """Read the export and add `row_no`, each row's ordinal position across the files."""
    block_columns = [col("_metadata.file_name"), col("_metadata.file_block_start")]
    return number_in_blocks(lake.read(EXPORT), block_columns)[0]


def _exclude_stored_elsewhere(
    df: DataFrame, url_column: str, stored_elsewhere: DataFrame | None
) -> DataFrame:
    if stored_elsewhere is None:
        return df
    return pending_files(
        df.withColumn("object_key", bronze_key(url_column)),
        stored_elsewhere,
        "object_key",
    )


def _with_event_day(positions: DataFrame) -> DataFrame:
    return positions.select(
        utc_day("ts").alias("event_day"), "icao", "ts", "lat", "lon"
    )
