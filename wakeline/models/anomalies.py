"""Anomaly scoring of flights against their peer groups.

A flight is split into segments, one for each area and altitude band that it passes through. A segment's
speed, climb rate, turn rate and path rarity are each compared with those of other flights' segments using
robust z-scores. Every flight counts once in a peer baseline, however many reports it has.

Path rarity is measured in bits: a path's corridors, each a small grid cell crossed along one axis,
are used by one in 2^path of the area's flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    max_by,
    percentile_approx,
    pmod,
    rint,
    sqrt,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.geo import grid_cell, has_valid_coordinates
from wakeline.functions.numbers import to_number
from wakeline.functions.text import null_if_blank
from wakeline.operators.lookup import Lookup
from wakeline.reports.flights import MAX_CONTACT_GAP_SECONDS, leg_points
from wakeline.reports.tracks import MAX_KNOTS
from wakeline.scratch import materialize

AREA_DEGREES = 5
CORRIDOR_CELLS_PER_DEGREE = 2
CORRIDOR_AXES = 4

# Altitude bands double in height from this one upwards.
LOWEST_BAND_FEET = 1_500

# Use the first of these groupings that has enough segments, falling back to all segments.
PEER_GROUPS = [["type", "area", "band"], ["type", "band"], ["band"]]
MIN_PEERS = 10

# Lower bound on each metric's spread, in knots, feet per minute, degrees per second and bits respectively.
MIN_SPREAD = {"speed": 10.0, "climb": 400.0, "turn": 0.2, "path": 1.0}

# Cap turns at the standard rate (degrees per second) so that one sharp turn is not mistaken for circling.
STANDARD_TURN_RATE = 3

# Shrink the scores of flights with few points. At this point count, the score is halved.
SHRINKAGE_POINTS = 8

REVIEW_THRESHOLD = 3.5

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_FLIGHT_KEY = ["icao", "leg_no"]


def score_flight_anomalies(observations: DataFrame) -> DataFrame:
    """Score every flight leg. `main_reason` names the metric with the largest deviation."""
    corridor_stats = materialize(
        _aggregate_by_corridor(observations), "corridor-passages"
    )
    segments = materialize(
        _aggregate_segments(_with_path_rarity(corridor_stats)), "flight-stretches"
    )
    weight = col("n_points")

    def rms_deviation(metric: str) -> Column:
        return sqrt(_point_weighted_mean(_deviation(metric) ** 2))

    flights = (
        _with_peer_quartiles(segments)
        .groupBy(*_FLIGHT_KEY)
        .agg(
            max_by("type", when(isnotnull("type"), struct("n_points", "type"))).alias(
                "type"
            ),
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_points").alias("n_points"),
            *(
                F.round(rms_deviation(name), 3).alias(f"{name}_deviation")
                for name in MIN_SPREAD
            ),
        )
    )
    max_deviation = greatest(
        *(
            struct(col(f"{name}_deviation").alias("size"), lit(name).alias("measure"))
            for name in MIN_SPREAD
        )
    )
    score = (
        coalesce(max_deviation["size"], lit(0.0)) * weight / (weight + SHRINKAGE_POINTS)
    )
    return flights.withColumns(
        {
            "main_reason": when(max_deviation["size"] > 0, max_deviation["measure"]),
            "score": F.round(score, 3),
        }
    ).withColumn("needs_review", col("score") >= REVIEW_THRESHOLD)


def _aggregate_by_corridor(observations: DataFrame) -> DataFrame:
    """Aggregate observations to one row per flight segment and corridor."""
    speed = to_number("gs")
    area = grid_cell("lat", 1 / AREA_DEGREES) * 1_000 + grid_cell(
        "lon", 1 / AREA_DEGREES
    )
    axis = pmod(rint(col("track") * (CORRIDOR_AXES / 180)), CORRIDOR_AXES)
    corridor = xxhash64(
        *(grid_cell(name, CORRIDOR_CELLS_PER_DEGREE) for name in ("lat", "lon")), axis
    )
    points = leg_points(
        observations,
        null_if_blank("t").alias("type"),
        when(has_valid_coordinates(), area).alias("area"),
        when(has_valid_coordinates() & isnotnull("track"), corridor).alias("corridor"),
        when(speed.between(0, MAX_KNOTS), speed).alias("speed"),
        F.abs("baro_rate").alias("climb"),
        "track",
    )
    elapsed_seconds = col("ts") - col("previous.ts")
    is_continuous_flight = isnotnull("previous.altitude") & (
        elapsed_seconds <= MAX_CONTACT_GAP_SECONDS
    )
    angle = F.abs(pmod(col("track") - col("previous.track") + 180, 360) - 180)
    capped_angle = when(
        is_continuous_flight & angle.isNotNull(),
        least(angle, elapsed_seconds * STANDARD_TURN_RATE),
    )
    band = ceil(log2(greatest(col("altitude") / LOWEST_BAND_FEET, lit(1))))
    return points.groupBy(
        *_FLIGHT_KEY, "type", "area", band.alias("band"), "corridor"
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_points"),
        avg("speed").alias("speed"),
        avg("climb").alias("climb"),
        (
            F.sum(capped_angle) / F.sum(when(capped_angle.isNotNull(), elapsed_seconds))
        ).alias("turn"),
    )


def _with_path_rarity(corridor_stats: DataFrame) -> DataFrame:
    known_corridors = corridor_stats.filter(isnotnull("corridor"))
    n_flights = count_distinct(*_FLIGHT_KEY)
    rarities = (
        known_corridors.groupBy("area", "corridor")
        .agg(n_flights.alias("in_corridor"))
        .join(known_corridors.groupBy("area").agg(n_flights.alias("in_area")), "area")
        .select(
            "area", "corridor", log2(col("in_area") / col("in_corridor")).alias("path")
        )
    )
    return Lookup(rarities, ["area", "corridor"]).attach_to(corridor_stats, "left")


def _aggregate_segments(corridor_stats: DataFrame) -> DataFrame:
    return corridor_stats.groupBy(*_FLIGHT_KEY, "type", "area", "band").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("n_points").alias("n_points"),
        *(_point_weighted_mean(col(name)).alias(name) for name in MIN_SPREAD),
    )


def _point_weighted_mean(value: Column) -> Column:
    return F.sum(value * col("n_points")) / F.sum(
        when(value.isNotNull(), col("n_points"))
    )


def _with_peer_quartiles(segments: DataFrame) -> DataFrame:
    """Add `norm`, the quartiles of each metric in the segment's most specific peer group with enough rows."""
    quartiles = struct(
        *(percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in MIN_SPREAD)
    )
    peer_quartiles = when(count("*") >= MIN_PEERS, quartiles)
    peer_keys, *fallback_groups = PEER_GROUPS
    baselines = segments.groupBy(*peer_keys).agg(peer_quartiles.alias("norm"))
    for keys in fallback_groups:
        fallback = segments.groupBy(*keys).agg(peer_quartiles.alias("fallback"))
        baselines = baselines.join(fallback, keys, "left").select(
            *peer_keys, coalesce("norm", "fallback").alias("norm")
        )
    # Wrap the keys in a struct to make the join null-safe for a missing type or area.
    join_key = struct(*peer_keys).alias("peers")
    baselines = baselines.select(
        join_key, coalesce("norm", segments.agg(quartiles).scalar()).alias("norm")
    )
    return Lookup(baselines, ["peers"]).attach_to(segments.select("*", join_key))


def _deviation(metric: str) -> Column:
    q1, median, q3 = (col(f"norm.{metric}")[index] for index in range(3))
    spread = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(MIN_SPREAD[metric]))
    z_score = (col(metric) - median) / spread
    # Path rarity is one-sided, as a very common path is not anomalous. The other metrics are two-sided.
    return when(z_score < 0, 0.0).otherwise(z_score) if metric == "path" else z_score
