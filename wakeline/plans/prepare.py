"""Build the aircraft, positions and statistics tables directly from raw snapshot files.

`source` is a directory of files, or a table such as `schemas.RAW_SNAPSHOTS` or the lake's raw layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from wakeline.functions.columns import nulls_last
from wakeline.functions.days import utc_day
from wakeline.operators.frames import union_batches
from wakeline.operators.keyed import ensure_unique_keys
from wakeline.parallel import run_concurrently
from wakeline.plans.quarantine import covered_days, screened
from wakeline.reports import fleet
from wakeline.reports.positions import (
    select_positions_with_id,
    measurement_columns,
    select_positions,
    sort_positions,
)
from wakeline.sources.lake import AIRCRAFT, POSITIONS, STATISTICS, Lake
from wakeline.sources.sinks import full_refresh
from wakeline.sources.snapshots import (
    ARRIVAL_ORDER,
    ValidationLevel,
    TimePolicy,
    UnusableFileError,
    explode_snapshots,
    file_names,
    read_snapshots,
    silver_records,
    snapshot_files,
)
from wakeline.sources.table import TableSpec

PREPARED_AIRCRAFT = TableSpec("prepared/aircraft_info", by="batch_day", format="csv")
PREPARED_POSITIONS = TableSpec("prepared/positions", by="batch_day", format="csv")
PREPARED_STATISTICS = TableSpec("prepared/statistics", by="batch_day", format="csv")
SILVER_RECORDS = TableSpec("silver/records", by="batch_day")

PREPARE_QUARANTINE = TableSpec("quarantine/prepare", by="batch_day")
REFRESH_QUARANTINE = TableSpec("quarantine/refresh", by="batch_day")
SILVER_QUARANTINE = TableSpec("quarantine/silver", by="batch_day")

_FIELDS = ["hex", "r", "t", "lat", "lon", "alt_baro", "gs", "emergency"]


def prepare_day(
    source: DataFrame | str,
    lake: Lake,
    days: Sequence[date] | None = None,
    strict: bool = False,
) -> None:
    """Overwrite each day's three prepared CSV tables. Rows are sorted across a day's files in name order."""
    files = snapshot_files(lake.spark, source, days)
    target_days = covered_days(file_names(lake.spark, source, days), days)
    parsed = read_snapshots(files, _FIELDS, ValidationLevel.NOW)
    with screened(
        parsed, lake.open(PREPARE_QUARANTINE), target_days, strict
    ) as snapshots:
        records = _extract_records(snapshots)
        aircraft = fleet.distinct_aircraft(records, "batch_day")
        outputs = {
            PREPARED_AIRCRAFT: aircraft.orderBy(
                "batch_day", *nulls_last(*fleet.IDENTITY_COLUMNS)
            ),
            PREPARED_POSITIONS: sort_positions(
                select_positions(records, "batch_day"), "batch_day"
            ),
            PREPARED_STATISTICS: fleet.aircraft_stats(records, "batch_day"),
        }
        run_concurrently(
            *(
                partial(lake.open(spec).replace_days, df, target_days)
                for spec, df in outputs.items()
            )
        )


def prepared_aircraft(lake: Lake) -> DataFrame:
    """Return the aircraft identities across all prepared days."""
    return fleet.union_aircraft(lake.read(PREPARED_AIRCRAFT))


def prepared_positions(lake: Lake) -> DataFrame:
    return lake.read(PREPARED_POSITIONS).drop("batch_day")


def prepared_statistics(lake: Lake) -> DataFrame:
    """Aggregate statistics per aircraft across all prepared days."""
    return (
        lake.read(PREPARED_STATISTICS)
        .groupBy("icao")
        .agg(*fleet.statistics_aggregates())
    )


def prepared_summary(lake: Lake, days: Sequence[date] | None = None) -> DataFrame:
    """Summarize the prepared tables with identity counts, position counts and statistics per day and aircraft."""
    group_keys = ["batch_day", "icao"]
    combined = union_batches(
        lake.read(PREPARED_AIRCRAFT, days).select(
            *group_keys, lit(1).alias("identity")
        ),
        lake.read(PREPARED_POSITIONS, days).select(
            *group_keys, lit(1).alias("position")
        ),
        lake.read(PREPARED_STATISTICS, days),
    )
    return combined.groupBy(*group_keys).agg(
        count("identity").alias("n_identities"),
        count("position").alias("n_positions"),
        *fleet.statistics_aggregates(),
    )


def refresh_serving_tables(
    source: DataFrame | str, lake: Lake, strict: bool = False
) -> None:
    """Fully refresh the aircraft, positions and statistics serving tables. A failure leaves all three unchanged.

    Raises `UnusableFileError` if a directory has only undated snapshots, which suggests an incorrect path.
    """
    aircraft, positions, statistics = map(lake.open, [AIRCRAFT, POSITIONS, STATISTICS])
    parsed = read_snapshots(
        snapshot_files(lake.spark, source), _FIELDS, ValidationLevel.NOW
    )
    with screened(parsed, lake.open(REFRESH_QUARANTINE), None, strict) as snapshots:
        if (
            "is_dated" in parsed.columns
            and snapshots.isEmpty()
            and not parsed.filter("verdict = 'undated'").isEmpty()
        ):
            raise UnusableFileError(f"{source} has only undated snapshots.")
        records = _extract_records(snapshots)
        reports = select_positions_with_id(
            records, *measurement_columns(), *ARRIVAL_ORDER
        )
        latest_reports = ensure_unique_keys(reports, ["id"], ARRIVAL_ORDER).drop(
            *ARRIVAL_ORDER
        )
        full_refresh(
            {
                aircraft: ensure_unique_keys(
                    fleet.first_seen_aircraft(records, ARRIVAL_ORDER), ["icao"]
                ),
                positions: latest_reports.withColumn("id_day", utc_day("ts")),
                statistics: ensure_unique_keys(fleet.aircraft_stats(records), ["icao"]),
            }
        )


def serving_summary(lake: Lake) -> DataFrame:
    """Return each aircraft in the serving layer with its position count and statistics."""
    position_counts = (
        lake.read(POSITIONS).groupBy("icao").agg(count("*").alias("n_positions"))
    )
    return (
        lake.read(AIRCRAFT)
        .select(*fleet.IDENTITY_COLUMNS)
        .join(position_counts, "icao")
        .join(lake.read(STATISTICS), "icao")
    )


def bronze_to_silver(
    source: DataFrame | str,
    lake: Lake,
    days: Sequence[date] | None = None,
    strict: bool = False,
) -> None:
    """Overwrite daily partitions of the silver table with one typed row per record from each valid file."""
    files = snapshot_files(lake.spark, source, days)
    target_days = covered_days(file_names(lake.spark, source, days), days)
    with screened(
        read_snapshots(files), lake.open(SILVER_QUARANTINE), target_days, strict
    ) as snapshots:
        lake.open(SILVER_RECORDS).replace_days(
            silver_records(snapshots, TimePolicy.RECORD_OR_SEEN), target_days
        )


def _extract_records(snapshots: DataFrame) -> DataFrame:
    return explode_snapshots(snapshots).filter(col("hex") != "")
