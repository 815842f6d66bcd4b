"""Track geometry: distance flown, position jump detection, resampling and simplification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    sequence,
    signum,
    try_multiply,
    when,
)

from wakeline.functions.days import HOUR_SECONDS, utc_day
from wakeline.functions.file_names import SNAPSHOT_SECONDS
from wakeline.functions.geo import distance_nm, has_valid_coordinates
from wakeline.operators.keyed import last_per_key
from wakeline.operators.sequences import (
    TimeSlicePartitioner,
    with_adjacent_points,
    with_neighbours,
)
from wakeline.operators.simplify import simplify_lines
from wakeline.reports.flights import MAX_CONTACT_GAP_SECONDS
from wakeline.reports.positions import (
    POSITION_KEY,
    select_keyed_reports,
    select_positions,
    track_points,
)

# Maximum plausible speed. Steps shorter than MIN_JUMP_NM are treated as noise regardless of speed.
MAX_KNOTS = 1_200
MIN_JUMP_NM = 1

MAP_TOLERANCE_DEGREES = 0.001


def distance_flown(observations: DataFrame) -> DataFrame:
    """Sum the nautical miles tracked per aircraft and day, excluding reception gaps and position jumps."""
    step_nm = col("step_nm")
    valid_step_nm = when(step_nm <= _max_distance_nm("previous", "point"), step_nm)
    partitioner = TimeSlicePartitioner(
        select_keyed_reports(observations), "icao", lend_seconds=MAX_CONTACT_GAP_SECONDS
    )
    return (
        with_adjacent_points(
            track_points(observations, slicing=partitioner),
            "icao",
            MAX_CONTACT_GAP_SECONDS,
        )
        .withColumn("step_nm", distance_nm("previous", "point"))
        .select("icao", utc_day("ts").alias("event_day"), valid_step_nm.alias("flown"))
        .groupBy("icao", "event_day")
        .agg(
            count("*").alias("n_points"),
            count("flown").alias("n_steps"),
            coalesce(F.sum("flown"), lit(0.0)).alias("distance_nm"),
        )
    )


def position_jumps(observations: DataFrame) -> DataFrame:
    """Find points that cannot be reached from the previous point at a plausible speed.

    `is_spike` is true if the track then returns to a plausible position, which suggests a single bad
    position fix rather than a second transmitter with the same address.
    """

    def is_jump(start: str, end: str) -> Column:
        return distance_nm(start, end) > greatest(
            _max_distance_nm(start, end), lit(MIN_JUMP_NM)
        )

    is_spike = (
        isnotnull("next") & is_jump("point", "next") & ~is_jump("previous", "next")
    )
    return (
        with_neighbours(track_points(observations, "obs_id"), "icao")
        .filter(is_jump("previous", "point"))
        .select(
            "obs_id",
            "icao",
            col("previous.obs_id").alias("previous_obs_id"),
            distance_nm("previous", "point").alias("distance_nm"),
            is_spike.alias("is_spike"),
        )
    )


def resample_tracks(observations: DataFrame) -> DataFrame:
    """Resample tracks to a common five-second grid, interpolating across short gaps but never extrapolating."""
    tick = col("ts") / SNAPSHOT_SECONDS
    first_tick = ceil(tick)
    last_tick = coalesce(ceil(col("next.ts") / SNAPSHOT_SECONDS) - 1, floor(tick))
    is_interpolated = col("grid_ts") != col("ts")
    fraction = (col("grid_ts") - col("ts")) / (col("next.ts") - col("ts"))

    lon_delta = col("next.lon") - col("lon")
    wrapped_lon_delta = when(
        F.abs(lon_delta) > 180, lon_delta - 360 * signum(lon_delta)
    ).otherwise(lon_delta)
    lon = col("lon") + fraction * wrapped_lon_delta
    grid_coords = {
        "lat": col("lat") + fraction * (col("next.lat") - col("lat")),
        "lon": when(lon >= 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon),
    }
    return (
        with_adjacent_points(
            track_points(observations), "icao", MAX_CONTACT_GAP_SECONDS
        )
        .withColumn(
            "tick",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .withColumn("grid_ts", try_multiply("tick", lit(SNAPSHOT_SECONDS)))
        .select(
            "icao",
            "grid_ts",
            *(
                when(is_interpolated, value).otherwise(col(axis)).alias(axis)
                for axis, value in grid_coords.items()
            ),
            is_interpolated.alias("interpolated"),
        )
    )


def simplify_tracks(
    observations: DataFrame, tolerance: float = MAP_TOLERANCE_DEGREES
) -> DataFrame:
    """Simplify the track for each feed, aircraft and day to within `tolerance` degrees."""
    valid_positions = select_positions(
        observations.filter(has_valid_coordinates()), "feed", "obs_id"
    )
    points = last_per_key(
        valid_positions, ["feed", *POSITION_KEY], ["obs_id"]
    ).withColumn("event_day", utc_day("ts"))
    simplified = simplify_lines(points, ["feed", "icao", "event_day"], tolerance)
    return simplified.select("obs_id", "feed", "icao", "ts", "lat", "lon")


def _max_distance_nm(start: str, end: str) -> Column:
    return (col(f"{end}.ts") - col(f"{start}.ts")) * MAX_KNOTS / HOUR_SECONDS
