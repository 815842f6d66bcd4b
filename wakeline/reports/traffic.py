"""Traffic density and aircraft proximity reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
)

from wakeline.functions.days import utc_day
from wakeline.functions.file_names import SNAPSHOT_SECONDS
from wakeline.functions.geo import has_valid_coordinates
from wakeline.functions.numbers import to_number
from wakeline.operators.keyed import last_per_key
from wakeline.operators.lookup import prefilter_by_keys
from wakeline.operators.proximity import find_pairs_within_radius
from wakeline.reports.positions import select_positions, track_points
from wakeline.scratch import materialize

ZOOM_LEVELS = (2, 5, 8, 11)

# Loss of separation: two aircraft at or above this speed violate both the horizontal and vertical minima.
MIN_FLYING_KNOTS = 50
SEPARATION_NM = 3
SEPARATION_FEET = 1_000

# Search radius and time window around an emergency report.
NEARBY_NM = 10
NEARBY_SECONDS = 10


def traffic_density_tiles(
    observations: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count positions and distinct aircraft per day and map tile. A tile is 180 / 2^zoom degrees square."""
    max_zoom = max(zoom_levels)

    def to_max_zoom_tile(axis: str, half_span: int) -> Column:
        tile_size = 180 / 2**max_zoom
        return least(
            floor((col(axis) + half_span) / tile_size),
            lit(round(2 * half_span / tile_size) - 1),
        )

    def roll_up_tile(tile: str) -> Column:
        return call_function("shiftright", tile, max_zoom - col("zoom")).cast("int")

    return (
        track_points(observations)
        .withColumns(
            {
                "event_day": utc_day("ts"),
                "x": to_max_zoom_tile("lon", 180),
                "y": to_max_zoom_tile("lat", 90),
            }
        )
        .groupBy("event_day", "icao", "x", "y")
        .count()
        .withColumn("zoom", explode(lit(list(zoom_levels))))
        .groupBy(
            "event_day",
            "zoom",
            roll_up_tile("x").alias("tile_x"),
            roll_up_tile("y").alias("tile_y"),
        )
        .agg(
            F.sum("count").alias("n_positions"),
            count_distinct("icao").alias("n_aircraft"),
        )
    )


def close_encounters(observations: DataFrame) -> DataFrame:
    """Find each day's pairs of airborne aircraft that lost separation in any five-second slot, across all feeds."""
    reports = select_positions(
        observations.filter(
            has_valid_coordinates() & (to_number("gs") >= MIN_FLYING_KNOTS)
        ),
        "obs_id",
        to_number("alt_baro").alias("altitude"),
        floor(col("ts") / SNAPSHOT_SECONDS).alias("slot"),
    )
    airborne = (
        reports.filter(isnotnull("altitude"))
        .withColumn("icao", lower("icao"))
        .drop("ts")
    )
    points = materialize(
        last_per_key(airborne, ["slot", "icao"], ["obs_id"]).drop("obs_id"),
        "flying-points",
    )

    # The lower aircraft of each pair is the probe side, so only buckets up to SEPARATION_FEET above it are searched.
    def to_altitude_bucket(offset_feet: int) -> Column:
        return floor((col("altitude") + offset_feet) / (2 * SEPARATION_FEET))

    probes = points.withColumn(
        "layer",
        explode(sequence(to_altitude_bucket(0), to_altitude_bucket(SEPARATION_FEET))),
    )
    pairs = find_pairs_within_radius(
        probes,
        points.withColumn("layer", to_altitude_bucket(0)),
        SEPARATION_NM,
        ["slot", "layer"],
    )
    altitude_diff = col("target.altitude") - col("probe.altitude")
    is_above = (altitude_diff > 0) | (
        (altitude_diff == 0) & (col("target.icao") > col("probe.icao"))
    )
    return (
        pairs.filter(
            is_above
            & (altitude_diff < SEPARATION_FEET)
            & (col("distance_nm") < SEPARATION_NM)
        )
        .groupBy(
            utc_day(col("slot").cast("double") * SNAPSHOT_SECONDS).alias("event_day"),
            least("probe.icao", "target.icao").alias("icao_a"),
            greatest("probe.icao", "target.icao").alias("icao_b"),
        )
        .agg(
            count("*").alias("n_slots"),
            F.min("slot").alias("first_slot"),
            F.min("distance_nm").alias("min_distance_nm"),
            F.min(altitude_diff).alias("min_vertical_ft"),
        )
    )


def traffic_near(alarms: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each alarm to same-feed reports of other aircraft within `NEARBY_NM` and `NEARBY_SECONDS`.

    Both inputs require a unique `obs_id`, plus `feed`, `icao`, `ts` and valid `lat` and `lon`.
    """

    def to_time_bucket(offset_seconds: int) -> Column:
        return floor((col("ts") + offset_seconds) / NEARBY_SECONDS)

    columns = ["obs_id", "feed", "icao", "ts", "lat", "lon"]
    time_buckets = explode(
        sequence(to_time_bucket(-NEARBY_SECONDS), to_time_bucket(NEARBY_SECONDS))
    )
    join_keys = ["feed", "period"]
    probes = alarms.select(*columns, time_buckets.alias("period"))
    targets = prefilter_by_keys(
        reports.select(*columns, to_time_bucket(0).alias("period")),
        probes.select(*join_keys),
    )
    pairs = find_pairs_within_radius(probes, targets, NEARBY_NM, join_keys)
    is_other_aircraft = lower("probe.icao") != lower("target.icao")
    return pairs.filter(
        is_other_aircraft
        & (F.abs(col("probe.ts") - col("target.ts")) <= NEARBY_SECONDS)
    ).select(
        col("probe.obs_id").alias("alarm_obs_id"),
        col("target.obs_id").alias("other_obs_id"),
        col("probe.icao").alias("icao"),
        col("target.icao").alias("other_icao"),
        "distance_nm",
    )
