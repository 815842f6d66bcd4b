"""Aircraft position selection, deduplication and reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from wakeline.functions.columns import nulls_last
from wakeline.functions.days import DAY_SECONDS, day_literal, day_start, utc_day
from wakeline.functions.file_names import SNAPSHOT_SECONDS
from wakeline.functions.geo import has_valid_coordinates
from wakeline.functions.numbers import to_number
from wakeline.functions.telemetry import has_observation_key, position_id
from wakeline.operators.bitmaps import count_distinct_steps
from wakeline.operators.keyed import last_per_key
from wakeline.operators.ordering import salted_sort
from wakeline.operators.sequences import TimeSlicePartitioner

# `ts` comes first because reports arrive nearly in time order, which makes sorting by this key cheap.
POSITION_KEY = ["ts", "icao"]
TRACK_ORDER = ["ts", "lat", "lon"]

# Partition columns that hold the UTC day of a position.
_DAY_COLUMNS = ("event_day", "id_day")

# Map marker labels and their source fields.
_MARKER_LABELS = {
    "flight": "flight",
    "altitude": "alt_baro",
    "speed": "gs",
    "type": "t",
}


def select_keyed_reports(observations: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `icao`, `ts` and `columns` from observations that have both an address and a timestamp."""
    return observations.filter(has_observation_key()).select(
        col("hex").alias("icao"), "ts", *columns
    )


def count_daily_timestamps(
    reports: DataFrame, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Count distinct timestamps as `n_positions` and compute `aggregates`, per `icao` and `event_day`.

    `reports` is the output of `select_keyed_reports`.
    """
    with_day = reports.withColumn("event_day", utc_day("ts"))
    return count_distinct_steps(
        with_day,
        ["icao", "event_day"],
        "ts",
        SNAPSHOT_SECONDS,
        "n_positions",
        aggregates,
    )


def deduplicate_reports(
    observations: DataFrame,
    *columns: Column | str,
    slicing: TimeSlicePartitioner | None = None,
) -> DataFrame:
    """Apply `select_keyed_reports` and keep the last report to arrive for each aircraft and timestamp.

    If `slicing` is given, deduplication reuses its shuffle, so downstream track operations need no second one.
    """
    reports = select_keyed_reports(
        observations, col("obs_id").alias("_arrival"), *columns
    )
    if slicing is None:
        return last_per_key(reports, POSITION_KEY, ["_arrival"]).drop("_arrival")
    skewed_reports = last_per_key(
        reports.filter(slicing.is_crowded), POSITION_KEY, ["_arrival"]
    )
    # Adding zero normalizes -0.0 to 0.0, as grouping by `ts` does.
    other_reports = reports.filter(~slicing.is_crowded).withColumn("ts", col("ts") + 0)
    sliced = slicing.shuffle(other_reports.unionByName(skewed_reports))
    return last_per_key(sliced, ["ts"], ["_arrival"], within=["icao", "_slice"]).drop(
        "_arrival"
    )


def track_points(
    observations: DataFrame,
    *columns: Column | str,
    slicing: TimeSlicePartitioner | None = None,
) -> DataFrame:
    """Filter to observations with valid coordinates, then apply `deduplicate_reports`."""
    return deduplicate_reports(
        observations.filter(has_valid_coordinates()),
        "lat",
        "lon",
        *columns,
        slicing=slicing,
    )


def select_positions(observations: DataFrame, *columns: Column | str) -> DataFrame:
    """Select every keyed observation as a position, keeping duplicates and rows without coordinates."""
    return select_keyed_reports(observations, "lat", "lon", *columns)


def select_positions_with_id(
    observations: DataFrame, *columns: Column | str
) -> DataFrame:
    """Apply `select_positions` and add the `id` that serving tables are keyed by."""
    return select_positions(observations, *columns).select(
        position_id("icao", "ts").alias("id"), "*"
    )


def measurement_columns() -> list[Column]:
    """Return an observation's altitude and speed columns, aliased to match `schemas.POSITIONS`."""
    return [
        to_number("alt_baro").alias("altitude_baro"),
        to_number("gs").alias("ground_speed"),
    ]


def sort_positions(positions: DataFrame, *leading_columns: str) -> DataFrame:
    """Sort by `leading_columns`, then by address and timestamp, with coordinates as tie-breakers."""
    return salted_sort(positions, [*leading_columns, *nulls_last("icao", *TRACK_ORDER)])


def filter_aircraft(df: DataFrame, icao: str) -> DataFrame:
    return df.filter(col("icao") == icao)


def filter_day(positions: DataFrame, day: date) -> DataFrame:
    """Filter positions to one UTC day, pruning the partitions of other days."""
    start = day_start(day_literal(day))
    for partition_column in set(_DAY_COLUMNS) & set(positions.columns):
        positions = positions.filter(
            (col(partition_column) == day_literal(day)) | isnull(partition_column)
        )
    return positions.filter((col("ts") >= start) & (col("ts") < start + DAY_SECONDS))


def flight_map_markers(observations: DataFrame) -> DataFrame:
    """Return one labelled marker for each report that has both coordinates. Null labels default to 'N/A'."""
    labels = [
        coalesce(field, lit("N/A")).alias(label)
        for label, field in _MARKER_LABELS.items()
    ]
    with_coordinates = observations.filter(isnotnull("lat") & isnotnull("lon"))
    return with_coordinates.select(
        "obs_id", "feed", "ts", "lat", "lon", *labels
    ).distinct()


def last_known_positions(observations: DataFrame) -> DataFrame:
    """Return each aircraft's last report timestamp and latest position fix.

    A report without valid coordinates may repeat an older, 'stale' fix. Each fix is backdated by its
    age, so a stale one can still be the latest.
    """

    def build_fix(kind: str, prefix: str) -> Column:
        lat, lon, age = (col(prefix + name) for name in ("lat", "lon", "seen_pos"))
        fix_ts = (col("ts") - coalesce(age, lit(0.0))).alias("fix_ts")
        fields = struct(
            fix_ts,
            "obs_id",
            lat.alias("lat"),
            lon.alias("lon"),
            lit(kind).alias("fix_kind"),
        )
        return when(has_valid_coordinates(lat, lon), fields)

    return (
        select_keyed_reports(
            observations,
            coalesce(
                build_fix("fresh", ""), build_fix("stale", "last_position.")
            ).alias("fix"),
        )
        .groupBy("icao")
        .agg(F.max("ts").alias("last_seen_ts"), F.max("fix").alias("fix"))
        .select(
            "icao", "last_seen_ts", "fix.fix_ts", "fix.lat", "fix.lon", "fix.fix_kind"
        )
    )
