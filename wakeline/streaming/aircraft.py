"""Streaming jobs for per-aircraft state, emergency alerts and emissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wakeline.functions.days import utc_day
from wakeline.functions.file_names import SNAPSHOT_SECONDS
from wakeline.functions.geo import has_valid_coordinates
from wakeline.functions.telemetry import is_emergency
from wakeline.operators.bitmaps import count_new_values, build_step_bitmaps
from wakeline.operators.frames import union_batches
from wakeline.reports.emissions import daily_co2
from wakeline.reports.fleet import (
    STATISTICS_COLUMNS,
    statistics_aggregates,
    observation_statistics_columns,
)
from wakeline.reports.positions import select_keyed_reports
from wakeline.sources.lake import Lake
from wakeline.sources.sinks import replace_groups_in
from wakeline.sources.table import Table, TableSpec
from wakeline.streaming.runner import StreamJob, build_aggregate_job, build_ledger_job

AIRCRAFT_STATE = TableSpec("live/aircraft_state")
EMERGENCY_ALERTS = TableSpec("live/emergency_alerts", by="event_day")
DAILY_CO2 = TableSpec(
    "live/daily_co2",
    by="event_day",
    schema="icao string, event_day date, n_positions bigint, hours_flown double, co2 double",
)


def track_aircraft_state(observations: DataFrame, lake: Lake) -> StreamJob:
    """Maintain one row per aircraft with its latest valid position, running min/max values and emergency flag."""
    position = when(
        has_valid_coordinates(),
        struct(col("ts").alias("position_ts"), "obs_id", "lat", "lon"),
    )
    time_bounds = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    states_df = (
        select_keyed_reports(
            observations, position.alias("fix"), *observation_statistics_columns()
        )
        .groupBy("icao")
        .agg(*time_bounds, F.max("fix").alias("fix"), *statistics_aggregates())
        .select(
            "icao",
            "first_ts",
            "last_ts",
            "fix.position_ts",
            "fix.lat",
            "fix.lon",
            *STATISTICS_COLUMNS,
        )
    )
    return build_aggregate_job(lake, AIRCRAFT_STATE, states_df, ["icao"])


def raise_emergency_alerts(
    observations: DataFrame, aircraft: DataFrame, lake: Lake
) -> StreamJob:
    """Maintain one alert per aircraft, emergency type and day. Late reports update the existing alert."""
    keys = ["icao", "emergency", "event_day"]
    alarm = struct(col("ts").alias("first_ts"), "obs_id", "squawk", "lat", "lon")
    alerts_df = (
        select_keyed_reports(
            observations.filter(is_emergency("emergency")),
            "emergency",
            alarm.alias("alarm"),
        )
        .withColumn("event_day", utc_day("ts"))
        .groupBy(*keys)
        .agg(F.min("alarm").alias("first"), F.max("ts").alias("last_ts"))
        .select(
            *keys, "first.first_ts", "last_ts", "first.squawk", "first.lat", "first.lon"
        )
    )
    details_df = aircraft.select("icao", "registration", "type", "owner")
    return build_aggregate_job(
        lake, EMERGENCY_ALERTS, alerts_df.join(details_df, "icao", "left"), keys
    )


def update_daily_co2(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame, lake: Lake
) -> StreamJob:
    """Incrementally update each aircraft's daily flight hours and CO2 from previously unseen timestamps.

    The ledger stores timestamps as bitmaps, which keeps it small and prevents double counting.
    """
    keys = ["icao", "event_day"]

    def append_bitmaps(ledger: Table, batch_df: DataFrame) -> None:
        ledger.append(build_step_bitmaps(batch_df, keys, "ts", SNAPSHOT_SECONDS))

    def update_result(result: Table, ledger: Table) -> None:
        processed_version = result.progress(ledger)
        new_df = ledger.read(since=processed_version)
        counts_df = count_new_values(
            new_df,
            ledger.read_near(new_df, until=processed_version),
            keys,
            "n_positions",
        )
        if result.parts():
            combined_df = union_batches(
                counts_df.withColumn("is_new", lit(True)),
                result.read(result.days_behind(ledger)),
            )
            totals_df = combined_df.groupBy(*keys).agg(
                F.sum("n_positions").alias("n_positions"),
                F.max("is_new").alias("is_new"),
            )
            counts_df = totals_df.filter("is_new").drop("is_new")
        replace_groups_in(
            result, daily_co2(counts_df, aircraft, fuel_rates), keys, follows=ledger
        )

    timestamps_df = select_keyed_reports(observations, utc_day("ts").alias("event_day"))
    return build_ledger_job(
        lake, DAILY_CO2, timestamps_df, append_bitmaps, update_result, time="first"
    )
