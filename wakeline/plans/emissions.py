"""End-to-end pipeline from raw files to the daily CO2 table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from wakeline.functions.days import utc_day
from wakeline.operators.keyed import last_per_key
from wakeline.parallel import run_concurrently
from wakeline.plans.fuel import load_fuel_rates
from wakeline.plans.quarantine import screened
from wakeline.reports.emissions import (
    attach_type_and_fuel_rate,
    position_counts,
    with_emissions,
)
from wakeline.reports.fleet import first_seen_aircraft
from wakeline.reports.positions import POSITION_KEY, select_positions
from wakeline.sources.lake import FUEL_RATES, Lake
from wakeline.sources.snapshots import (
    ValidationLevel,
    explode_snapshots,
    read_snapshots,
    snapshot_files,
)
from wakeline.sources.table import TableSpec

POSITIONS = TableSpec("emissions/positions", by="event_day")
AIRCRAFT = TableSpec("emissions/aircraft")
DAILY_CO2 = TableSpec("emissions/daily_co2", by="event_day")
QUARANTINE = TableSpec("quarantine/emissions", by="batch_day")

_FIELDS = ["hex", "r", "t", "lat", "lon"]
_FILE_ORDER = ["file_path", "pos"]


def raw_to_co2(
    snapshots: DataFrame | str,
    fuel_documents: DataFrame | Mapping[date, str],
    lake: Lake,
) -> DataFrame:
    """Populate an empty lake with positions, aircraft, fuel rates, and daily flight hours and CO2 per aircraft.

    Each aircraft uses its first reported type. Existing tables are treated as complete, so an
    interrupted run resumes where it left off; use a new lake for new input.
    """
    co2_table = lake.open(DAILY_CO2)
    if not co2_table.exists:
        run_concurrently(
            lambda: _store_flights(snapshots, lake),
            lambda: load_fuel_rates(fuel_documents, lake),
        )
        enriched_df = attach_type_and_fuel_rate(
            position_counts(lake.read(POSITIONS)),
            lake.read(AIRCRAFT),
            lake.read(FUEL_RATES),
        )
        co2_table.overwrite(
            with_emissions(enriched_df).select(
                "icao", "event_day", "type", "hours_flown", "co2"
            )
        )
    return co2_table.read()


def _store_flights(source: DataFrame | str, lake: Lake) -> None:
    stages = {
        lake.open(POSITIONS): _extract_positions,
        lake.open(AIRCRAFT): _extract_aircraft,
    }
    pending_stages = {
        table: transform for table, transform in stages.items() if not table.exists
    }
    if not pending_stages:
        return
    parsed_df = read_snapshots(
        snapshot_files(lake.spark, source), _FIELDS, ValidationLevel.RUNNING_CLOCK
    )
    with screened(parsed_df, lake.open(QUARANTINE), None) as snapshots:
        records = explode_snapshots(snapshots)
        run_concurrently(
            *(
                partial(table.overwrite, transform(records))
                for table, transform in pending_stages.items()
            )
        )


def _extract_positions(records: DataFrame) -> DataFrame:
    positions = select_positions(records, *_FILE_ORDER)
    return (
        last_per_key(positions, POSITION_KEY, _FILE_ORDER)
        .drop(*_FILE_ORDER)
        .withColumn("event_day", utc_day("ts"))
    )


def _extract_aircraft(records: DataFrame) -> DataFrame:
    return first_seen_aircraft(records, ["ts", *_FILE_ORDER])
