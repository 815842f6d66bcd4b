"""Streaming jobs that track per-feed traffic in event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    try_multiply,
)

from wakeline.functions.days import utc_day
from wakeline.functions.geo import has_valid_coordinates
from wakeline.functions.telemetry import is_emergency
from wakeline.operators.keyed import split_by_keys
from wakeline.operators.lookup import prefilter_by_keys
from wakeline.reports.positions import select_keyed_reports
from wakeline.reports.traffic import NEARBY_SECONDS, traffic_near
from wakeline.sources.lake import Lake
from wakeline.sources.sinks import replace_groups_in
from wakeline.sources.table import Table, TableSpec
from wakeline.streaming.runner import (
    StreamJob,
    build_ledger_job,
    make_deduplicating_writer,
)

WINDOW_SECONDS = 300
SLIDE_SECONDS = 60
SESSION_GAP_SECONDS = 30

TRAFFIC_WINDOWS = TableSpec(
    "live/traffic_windows", by="start_day", timed_by="window_start"
)
CONTACT_SESSIONS = TableSpec(
    "live/contact_sessions",
    by="end_day",
    timed_by="end_ts",
    schema="feed string, icao string, start_ts double, end_ts double, n_snapshots bigint, end_day date",
)
TRAFFIC_NEAR_EMERGENCY = TableSpec("live/traffic_near_emergency")

_CONTACT_KEYS = ["feed", "icao"]


def count_traffic_windows(observations: DataFrame, lake: Lake) -> StreamJob:
    """Maintain exact report and aircraft counts per feed over five-minute windows with a one-minute slide.

    Distinct counts are not additive, so every window affected by a batch is recomputed.
    """
    keys = ["feed", "window_start"]

    def update_result(result: Table, ledger: Table) -> None:
        processed_version = result.progress(ledger)
        new_df = ledger.read(since=processed_version)
        if ledger.parts(until=processed_version):
            windows_df = (
                new_df.select("feed", "minute")
                .distinct()
                .select("feed", _explode_window_starts("minute"))
                .distinct()
            )
            minutes_df = windows_df.select(
                "feed", _explode_window_minutes(col("window_start")).alias("minute")
            )
            counts_df = _count_reports_per_window(
                prefilter_by_keys(ledger.read_near(new_df, WINDOW_SECONDS), minutes_df)
            ).join(windows_df, keys)
        else:
            counts_df = _count_reports_per_window(new_df)
        replace_groups_in(
            result,
            counts_df.withColumn("start_day", utc_day("window_start")),
            keys,
            follows=ledger,
        )

    minute = try_multiply(floor(col("ts") / SLIDE_SECONDS), lit(SLIDE_SECONDS)).alias(
        "minute"
    )
    reports_df = _build_ledger_entries(
        observations, "obs_id", _is_alarm(), minute
    ).drop("ts")
    return build_ledger_job(
        lake,
        TRAFFIC_WINDOWS,
        reports_df,
        make_deduplicating_writer("obs_id"),
        update_result,
        time="minute",
    )


def track_contact_sessions(observations: DataFrame, lake: Lake) -> StreamJob:
    """Sessionize reports by feed and aircraft. A late report may merge two sessions.

    Sessions are partitioned by end hour, because a report can only affect sessions that end near or
    after its timestamp. Within those partitions, only parts containing a key from the batch are rewritten.
    """

    def update_result(result: Table, ledger: Table) -> None:
        new_df = ledger.read(since=result.progress(ledger))
        candidate_parts = result.parts_from(new_df, col("ts") - SESSION_GAP_SECONDS - 1)
        parts = result.parts_holding(new_df, _CONTACT_KEYS, among=candidate_parts)
        affected_df, unchanged_df = split_by_keys(
            result.read_parts(parts),
            new_df.select(*_CONTACT_KEYS).distinct(),
            _CONTACT_KEYS,
        )
        merged_df = _merge_sessions(
            affected_df.drop("end_day").unionByName(_build_partial_sessions(new_df))
        )
        result.revise_parts(
            parts,
            unchanged_df,
            merged_df.withColumn("end_day", utc_day("end_ts")),
            follows=ledger,
        )

    return build_ledger_job(
        lake,
        CONTACT_SESSIONS,
        _build_ledger_entries(observations),
        make_deduplicating_writer(*_CONTACT_KEYS, "ts"),
        update_result,
    )


def match_traffic_near_emergency(observations: DataFrame, lake: Lake) -> StreamJob:
    """Join emergency reports to nearby traffic, appending each pair as soon as both reports have arrived."""

    def update_result(result: Table, ledger: Table) -> None:
        processed_version = result.progress(ledger)
        new_df = ledger.read(since=processed_version)
        existing_df = ledger.read_near(
            new_df, NEARBY_SECONDS + 1, until=processed_version
        )
        pairs_df = traffic_near(new_df.filter("is_alarm"), new_df.union(existing_df))
        if ledger.parts(until=processed_version):
            pairs_df = pairs_df.union(
                traffic_near(existing_df.filter("is_alarm"), new_df)
            )
        result.append(pairs_df, follows=ledger)

    reports_df = _build_ledger_entries(
        observations.filter(has_valid_coordinates()),
        "obs_id",
        "lat",
        "lon",
        _is_alarm(),
    )
    return build_ledger_job(
        lake,
        TRAFFIC_NEAR_EMERGENCY,
        reports_df,
        make_deduplicating_writer("obs_id"),
        update_result,
    )


def _build_ledger_entries(observations: DataFrame, *columns: Column | str) -> DataFrame:
    return select_keyed_reports(
        observations, "feed", *columns, utc_day("ts").alias("event_day")
    )


def _is_alarm() -> Column:
    return is_emergency("emergency").alias("is_alarm")


def _explode_window_minutes(start: Column) -> Column:
    return explode(
        sequence(start, start + (WINDOW_SECONDS - SLIDE_SECONDS), lit(SLIDE_SECONDS))
    )


def _explode_window_starts(minute_col: str) -> Column:
    return _explode_window_minutes(
        col(minute_col) - (WINDOW_SECONDS - SLIDE_SECONDS)
    ).alias("window_start")


def _count_reports_per_window(reports_df: DataFrame) -> DataFrame:
    """Count traffic per window, pre-aggregating by aircraft and minute so only counts explode into five windows."""
    return (
        reports_df.groupBy("feed", "minute", "icao")
        .agg(count("*").alias("n_reports"), F.max("is_alarm").alias("is_alarm"))
        .select("*", _explode_window_starts("minute"))
        .groupBy("feed", "window_start", "icao")
        .agg(F.sum("n_reports").alias("n_reports"), F.max("is_alarm").alias("is_alarm"))
        .groupBy("feed", "window_start")
        .agg(
            F.sum("n_reports").alias("n_reports"),
            count("*").alias("n_aircraft"),
            count_if("is_alarm").alias("n_emergency_aircraft"),
        )
    )


def _build_partial_sessions(timestamps_df: DataFrame) -> DataFrame:
    """Aggregate timestamps into gap-sized buckets. Rows in a bucket always share a session, so no sort is needed."""
    time_bucket = floor(col("ts") / SESSION_GAP_SECONDS).alias("tick")
    return (
        timestamps_df.groupBy(*_CONTACT_KEYS, time_bucket)
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_snapshots"),
        )
        .drop("tick")
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge sessions that overlap or are within the session gap. Each key has at most two per time bucket."""
    window_spec = Window.partitionBy(*_CONTACT_KEYS).orderBy("start_ts")
    prev_max_end_ts = F.max("end_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "opens", col("start_ts") - prev_max_end_ts > SESSION_GAP_SECONDS
        )
        .withColumn("session_no", count_if("opens").over(window_spec))
        .groupBy(*_CONTACT_KEYS, "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_snapshots").alias("n_snapshots"),
        )
        .drop("session_no")
    )
