"""Streaming jobs that ingest snapshot files, reports and registry lines into keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from wakeline.functions.days import utc_day
from wakeline.functions.telemetry import has_observation_key, position_id
from wakeline.reports.positions import POSITION_KEY, select_positions_with_id
from wakeline.schemas import REGISTRY_ATTRIBUTES
from wakeline.scratch import cached
from wakeline.sources.lake import TRACK_SORT_COLUMNS, Lake
from wakeline.sources.registry import (
    normalize_for_comparison,
    drop_blank_icao,
    parse_registry_lines,
    skipped_lines,
)
from wakeline.sources.sinks import insert_missing_into, upsert_latest_into
from wakeline.sources.snapshots import (
    TimePolicy,
    explode_snapshots,
    read_snapshots,
    split_malformed,
)
from wakeline.sources.table import TableSpec
from wakeline.streaming.runner import StreamJob

SNAPSHOT_POSITIONS = TableSpec(
    "live/snapshot_positions",
    by="event_day",
    timed_by="ts",
    sorted_by=TRACK_SORT_COLUMNS,
)
DEDUPLICATED_POSITIONS = TableSpec(
    "live/positions", by="event_day", timed_by="ts", sorted_by=TRACK_SORT_COLUMNS
)
CURRENT_REGISTRY = TableSpec("live/registry")

QUARANTINED_SNAPSHOTS = TableSpec("quarantine/live_snapshots", by="batch_day")
QUARANTINED_POSITIONS = TableSpec("quarantine/live_positions", by="batch_day")
QUARANTINED_REGISTRY_LINES = TableSpec("quarantine/live_registry", by="dump_day")


def ingest_new_snapshots(files: DataFrame, lake: Lake) -> StreamJob:
    """Upsert positions from a stream of snapshot files.

    For duplicate ids, keep the record with the highest (`file_path`, `pos`), regardless of arrival order.
    """

    def apply_batch(batch_df: DataFrame) -> None:
        with cached(read_snapshots(batch_df, ["hex", "lat", "lon"])) as snapshots_df:
            valid_df, malformed_df = split_malformed(snapshots_df)
            insert_missing_into(
                lake.open(QUARANTINED_SNAPSHOTS), malformed_df, ["file_path"]
            )
            records_df = explode_snapshots(valid_df, TimePolicy.RECORD)
            positions_df = select_positions_with_id(
                records_df, "file_path", "pos", utc_day("ts").alias("event_day")
            )
            upsert_latest_into(
                lake.open(SNAPSHOT_POSITIONS),
                positions_df,
                POSITION_KEY,
                ["file_path", "pos"],
            )

    return StreamJob(
        lake, SNAPSHOT_POSITIONS, files, apply_batch, [QUARANTINED_SNAPSHOTS]
    )


def deduplicate_positions(observations: DataFrame, lake: Lake) -> StreamJob:
    """Append each position exactly once, regardless of duplicate or late delivery."""
    columns = ["icao", "ts", "obs_id", "feed", "lat", "lon"]

    def apply_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            deduped_df = (
                batch_df.filter(isnull("keyless"))
                .select(*columns)
                .dropDuplicates(POSITION_KEY)
            )
            positions_df = deduped_df.select(
                position_id("icao", "ts").alias("id"),
                *columns,
                utc_day("ts").alias("event_day"),
            )
            insert_missing_into(
                lake.open(DEDUPLICATED_POSITIONS), positions_df, POSITION_KEY
            )
            missing_key_df = batch_df.filter(isnotnull("keyless")).select("keyless.*")
            insert_missing_into(
                lake.open(QUARANTINED_POSITIONS), missing_key_df, ["obs_id"]
            )

    # Spark cannot prune a micro-batch's columns, so keep the full row only for quarantined records.
    quarantine_row = when(~has_observation_key(), struct(*observations.columns)).alias(
        "keyless"
    )
    reports_df = observations.withColumn("icao", col("hex")).select(
        *columns, quarantine_row
    )
    return StreamJob(
        lake, DEDUPLICATED_POSITIONS, reports_df, apply_batch, [QUARANTINED_POSITIONS]
    )


def update_registry(lines: DataFrame, lake: Lake) -> StreamJob:
    """Upsert the latest valid registry line per ICAO address. Late-arriving lines never overwrite newer ones."""
    order_cols = ["dump_day", "line_id"]

    def apply_batch(batch_df: DataFrame) -> None:
        with cached(parse_registry_lines(batch_df)) as parsed_df:
            insert_missing_into(
                lake.open(QUARANTINED_REGISTRY_LINES),
                skipped_lines(parsed_df),
                ["line_id"],
            )
            entries_df = normalize_for_comparison(drop_blank_icao(parsed_df)).select(
                "icao", *order_cols, *REGISTRY_ATTRIBUTES
            )
            upsert_latest_into(
                lake.open(CURRENT_REGISTRY), entries_df, ["icao"], order_cols
            )

    return StreamJob(
        lake, CURRENT_REGISTRY, lines, apply_batch, [QUARANTINED_REGISTRY_LINES]
    )
