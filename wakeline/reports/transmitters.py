"""Disambiguate transmitters that share an ICAO address, such as factory defaults and clones.

1. Aggregate position reports into buckets by address, callsign, grid cell and 30-second period.
   This bounds each bucket's neighbour count regardless of the number of feeds and reports.
2. Flag an address as shared for a day if a bucket with positive duration is unreachable from the previous one,
   or if the address repeatedly sends two callsigns at once. Treat every other address as a single transmitter.
3. Link mutually reachable buckets with the same callsign. Each connected component is a track segment.
4. Chain segments across coverage gaps by greedily matching feasible end/start pairs, closest in position,
   time and course first. The same keyed joins are used regardless of the number of segments.

Transmitters that pass within a few miles of each other at the same time can only be distinguished by callsign.
In column and scratch dataset names, `spot` refers to a bucket and `piece` to a track segment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    nvl,
    regexp_extract,
    sequence,
    struct,
    when,
)

from wakeline.functions.columns import most_frequent
from wakeline.functions.days import HOUR_SECONDS, utc_day
from wakeline.functions.emissions import hours_flown
from wakeline.functions.file_names import SNAPSHOT_SECONDS
from wakeline.functions.geo import (
    EARTH_RADIUS_NM,
    distance_nm,
    grid_cell,
    has_valid_coordinates,
)
from wakeline.functions.numbers import to_number
from wakeline.functions.text import blank_if_null, null_if_blank
from wakeline.operators.bitmaps import build_step_bitmaps
from wakeline.operators.components import connected_components
from wakeline.operators.frames import union_batches
from wakeline.operators.lookup import Lookup
from wakeline.operators.matching import greedy_matching
from wakeline.operators.proximity import find_pairs_within_radius
from wakeline.operators.sequences import with_neighbours
from wakeline.reports.emissions import attach_fuel_rate, with_emissions
from wakeline.reports.positions import select_positions
from wakeline.scratch import materialize

TIME_BUCKET_SECONDS = 30
BUCKET_CELLS_PER_DEGREE = 20

# Linked buckets can be at most this many periods apart.
MAX_LINK_PERIODS = 2

# Reachable distance is elapsed time at maximum speed, plus a tolerance for cell size and clock skew between feeds.
MAX_SPEED_KNOTS = 700
DISTANCE_TOLERANCE_NM = 6

# The cost (`width`) of a gap between two segments is their distance, plus DRIFT_KNOTS miles per hour of gap,
# plus OFF_COURSE_WEIGHT miles per mile between the second segment and the first one's extrapolated position.
DRIFT_KNOTS = 100
OFF_COURSE_WEIGHT = 2

# Callsigns change between flights, so a mismatch only adds this penalty to the gap cost.
CALLSIGN_CHANGE_PENALTY_NM = 500

_MAX_GREAT_CIRCLE_NM = math.pi * EARTH_RADIUS_NM

# Gap cost thresholds for successive search passes. The last covers all gaps, so the others do not affect the result.
SEARCH_STEPS_NM = (
    100,
    1_000,
    (1 + OFF_COURSE_WEIGHT) * _MAX_GREAT_CIRCLE_NM
    + 24 * DRIFT_KNOTS
    + CALLSIGN_CHANGE_PENALTY_NM,
)

ADDRESS_DAY_KEY = ["icao", "event_day"]
_FEED_DAY_KEY = [*ADDRESS_DAY_KEY, "feed"]
_CELL_KEY = [*ADDRESS_DAY_KEY, "period", "cell_lat", "cell_lon"]
_BUCKET_KEY = [*_CELL_KEY, "callsign"]


def assign_transmitters(observations: DataFrame) -> DataFrame:
    """Assign a `transmitter` ID to every keyed observation.

    The ID is the address itself, or `<address>/<first obs_id>` if the address `is_shared` that day.
    Outliers and reports without a position fall back to their feed's most frequent transmitter, preferring
    one with the same callsign, or to `<address>/unplaced` if that feed has no located transmitter.
    """
    has_position = has_valid_coordinates() & ((col("lat") != 0) | (col("lon") != 0))
    reports = select_positions(
        observations,
        "obs_id",
        "feed",
        null_if_blank("t").alias("type"),
        blank_if_null(regexp_extract("flight", r"\A *(\w+) *\z", 1)).alias("callsign"),
        # Add 50% to the reported speed to allow for acceleration. A null speed defaults to the maximum.
        least(F.abs(to_number("gs")) * 1.5, lit(MAX_SPEED_KNOTS)).alias("knots"),
        utc_day("ts").alias("event_day"),
        floor(col("ts") / TIME_BUCKET_SECONDS).alias("period"),
        *(
            when(has_position, grid_cell(axis, BUCKET_CELLS_PER_DEGREE)).alias(
                f"cell_{axis}"
            )
            for axis in ("lat", "lon")
        ),
    )
    located_reports = reports.dropna(subset=_BUCKET_KEY).withColumns(
        {"first_ts": col("ts"), "last_ts": col("ts")}
    )
    feed_buckets = materialize(
        _aggregate_buckets(
            located_reports.withColumnRenamed("obs_id", "spot_id"), "feed"
        ),
        "spots-by-feed",
    )
    shared_lookup = Lookup(
        _find_shared_addresses(feed_buckets).withColumn("is_shared", lit(True)),
        ADDRESS_DAY_KEY,
    )
    shared_feed_buckets = shared_lookup.attach_to(feed_buckets, "left_semi")
    buckets = materialize(_aggregate_buckets(shared_feed_buckets), "shared-spots")
    owner_lookup = Lookup(
        _assign_bucket_owners(buckets).select(*_BUCKET_KEY, "owner"), _BUCKET_KEY
    )
    attributed = owner_lookup.attach_to(shared_lookup.attach_to(reports), "left")
    fallbacks = {
        "callsign_owner": [*_FEED_DAY_KEY, "callsign"],
        "feed_owner": _FEED_DAY_KEY,
    }
    for name, keys in fallbacks.items():
        attributed = _most_frequent_owner_lookup(
            owner_lookup.attach_to(shared_feed_buckets), keys, name
        ).attach_to(attributed, "left")
    suffix = coalesce(coalesce("owner", *fallbacks).cast("string"), lit("unplaced"))
    return (
        union_batches(attributed, shared_lookup.attach_to(reports, "left_anti"))
        .fillna(False, "is_shared")
        .withColumn(
            "transmitter", concat_ws("/", "icao", when(col("is_shared"), suffix))
        )
        .select(
            "obs_id",
            *ADDRESS_DAY_KEY,
            "transmitter",
            "is_shared",
            "feed",
            "ts",
            "lat",
            "lon",
            "type",
        )
    )


def split_shared_addresses(observations: DataFrame) -> DataFrame:
    """Return the position count, hours flown and most frequently reported `type` per transmitter and day."""
    transmitter_key = [*ADDRESS_DAY_KEY, "transmitter", "is_shared"]
    reports = assign_transmitters(observations).withColumns(
        {"first_ts": col("ts"), "last_ts": col("ts")}
    )
    time_bounds = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    most_frequent_type = most_frequent("type", "n_positions").alias("type")
    total_positions = F.sum("n_positions").alias("n_positions")
    return (
        build_step_bitmaps(
            reports, [*transmitter_key, "type"], "ts", SNAPSHOT_SECONDS, time_bounds
        )
        .withColumn("n_positions", bit_count("word"))
        # Count each time step once, even if it was reported with multiple types.
        .groupBy(*transmitter_key, "first")
        .agg(
            most_frequent_type,
            *time_bounds,
            bit_count(bit_or("word")).alias("n_positions"),
        )
        .groupBy(*transmitter_key, "type")
        .agg(*time_bounds, total_positions)
        .groupBy(*transmitter_key)
        .agg(most_frequent_type, *time_bounds, total_positions)
        .withColumn("hours_flown", hours_flown("n_positions"))
    )


def transmitter_co2(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    """Compute daily CO2 per transmitter, using the stored aircraft type only for addresses that are not shared."""
    stored_types = aircraft.select("icao", null_if_blank("type").alias("stored_type"))
    transmitters = (
        split_shared_addresses(observations)
        .join(stored_types, "icao", "left")
        .withColumn(
            "type", coalesce(when(~col("is_shared"), col("stored_type")), "type")
        )
    )
    return with_emissions(attach_fuel_rate(transmitters, fuel_rates)).select(
        *ADDRESS_DAY_KEY,
        "transmitter",
        "is_shared",
        "type",
        "n_positions",
        "hours_flown",
        "co2",
    )


def _aggregate_buckets(buckets: DataFrame, *by: str) -> DataFrame:
    aggregations = {
        F.min: ["spot_id", "first_ts"],
        avg: ["ts", "lat", "lon"],
        F.max: ["last_ts", "knots"],
    }
    agg_exprs = [
        agg_func(name).alias(name)
        for agg_func, names in aggregations.items()
        for name in names
    ]
    return buckets.groupBy(*_BUCKET_KEY, *by).agg(*agg_exprs)


def _find_shared_addresses(buckets: DataFrame) -> DataFrame:
    corners = {
        name: struct(agg_func("lat").alias("lat"), agg_func("lon").alias("lon"))
        for name, agg_func in (("south_west", F.min), ("north_east", F.max))
    }
    bounding_boxes = (
        buckets.filter(_has_positive_duration())
        .groupBy("icao", "ts")
        .agg(*(corner.alias(name) for name, corner in corners.items()))
    )
    has_position_conflict = (
        distance_nm("south_west", "north_east") > DISTANCE_TOLERANCE_NM
    )
    max_distance = _max_distance_nm(
        lit(MAX_SPEED_KNOTS), col("ts") - col("previous.ts")
    )
    return (
        with_neighbours(bounding_boxes, "icao")
        .filter(
            has_position_conflict
            | (distance_nm("previous.south_west", "south_west") > max_distance)
        )
        .select("icao", utc_day("ts").alias("event_day"))
        .union(_find_concurrent_callsigns(buckets))
        .distinct()
    )


def _find_concurrent_callsigns(buckets: DataFrame) -> DataFrame:
    """Find address-days with multiple callsigns in several nearby periods. A callsign change affects only one period."""
    by_period = buckets.filter(
        _has_positive_duration() & (col("callsign") != "")
    ).groupBy(*ADDRESS_DAY_KEY, "period")
    mixed_periods = by_period.agg(
        (F.min("callsign") < F.max("callsign")).alias("is_mixed")
    ).filter("is_mixed")
    return (
        mixed_periods.groupBy(*ADDRESS_DAY_KEY, expr("period DIV 4"))
        .count()
        .filter("count > 1")
        .select(*ADDRESS_DAY_KEY)
    )


def _assign_bucket_owners(buckets: DataFrame) -> DataFrame:
    """Return the buckets in track segments of positive duration, each with its `owner`."""
    # Fill missing callsigns from other reports in the same cell, assuming they come from the same transmitter.
    callsign = coalesce(
        null_if_blank("callsign"),
        F.max("callsign").over(Window.partitionBy(*_CELL_KEY)),
    )
    positions = buckets.select(
        *ADDRESS_DAY_KEY,
        "period",
        callsign.alias("callsign"),
        "spot_id",
        "ts",
        "lat",
        "lon",
        "knots",
    )
    probes = positions.withColumn(
        "period", explode(sequence("period", col("period") + MAX_LINK_PERIODS))
    )
    radius = (
        DISTANCE_TOLERANCE_NM
        + MAX_SPEED_KNOTS * (MAX_LINK_PERIODS + 1) * TIME_BUCKET_SECONDS / HOUR_SECONDS
    )
    max_distance = _max_distance_nm(
        greatest("probe.knots", "target.knots"), col("target.ts") - col("probe.ts")
    )
    edges = (
        find_pairs_within_radius(
            probes, positions, radius, [*ADDRESS_DAY_KEY, "period", "callsign"]
        )
        .filter(col("distance_nm") <= max_distance)
        .select(col("probe.spot_id").alias("a"), col("target.spot_id").alias("b"))
    )
    labelled_buckets = buckets.join(
        connected_components(materialize(edges, "spot-links")).toDF("spot_id", "piece"),
        "spot_id",
    )
    sort_key = struct("ts", "spot_id")
    segments = labelled_buckets.groupBy(*ADDRESS_DAY_KEY, "piece").agg(
        F.min("spot_id").alias("first_id"),
        F.max("callsign").alias("callsign"),
        F.min("knots").alias("least_knots"),
        greatest(F.max("ts") - F.min("ts"), lit(TIME_BUCKET_SECONDS)).alias("seconds"),
        min_by(struct("lat", "lon"), sort_key)
        .withField("ts", F.min("first_ts"))
        .alias("start"),
        max_by(struct("lat", "lon"), sort_key)
        .withField("ts", F.max("last_ts"))
        .alias("end"),
    )
    is_moving = (col("least_knots") > 0) | (
        distance_nm("start", "end") > DISTANCE_TOLERANCE_NM
    )
    velocity_columns = {
        "lat_per_second": expr("(end.lat - start.lat) / seconds"),
        "lon_per_second": expr(
            "(pmod(end.lon - start.lon + 180, 360) - 180) / seconds"
        ),
    }
    valid_segments = segments.filter(col("end.ts") > col("start.ts")).withColumns(
        {"moves": is_moving, **velocity_columns}
    )
    return labelled_buckets.join(
        _assign_segment_owners(materialize(valid_segments, "track-pieces")), "piece"
    )


def _most_frequent_owner_lookup(
    assigned_buckets: DataFrame, keys: list[str], name: str
) -> Lookup:
    counts = assigned_buckets.groupBy(*keys, "owner").count()
    return Lookup(
        counts.groupBy(*keys).agg(most_frequent("owner", "count").alias(name)), keys
    )


def _assign_segment_owners(segments: DataFrame) -> DataFrame:
    """Map each segment (`piece`) to its `owner`, the minimum `first_id` in its chain of linked segments."""
    chains = connected_components(_link_segments(segments)).toDF("piece", "chain")
    chained_segments = segments.join(chains, "piece", "left").select(
        "piece", "first_id", nvl("chain", "piece").alias("chain")
    )
    # Segments in a chain do not overlap in time, so the length of a day bounds the window partition size.
    return chained_segments.select(
        "piece", F.min("first_id").over(Window.partitionBy("chain")).alias("owner")
    )


def _link_segments(segments: DataFrame) -> DataFrame:
    """Match the end of segment `a` to the start of segment `b`, one-to-one and lowest gap cost first.

    Stationary beacons that resume at the same position are matched first. The remaining endpoints are searched
    with increasing cost thresholds, so distant segments are compared only when there is no nearby match.
    """
    endpoint_columns = [
        *ADDRESS_DAY_KEY,
        "piece",
        "first_id",
        "callsign",
        "moves",
        "lat_per_second",
        "lon_per_second",
    ]
    ends = segments.select(*endpoint_columns, "end.*")
    starts = segments.select(*endpoint_columns, "start.*")
    stationary_ends = ends.filter("NOT moves")
    stationary_starts = starts.filter("NOT moves")
    matches = [
        greedy_matching(
            _gaps(
                find_pairs_within_radius(
                    stationary_ends,
                    stationary_starts,
                    DISTANCE_TOLERANCE_NM,
                    ADDRESS_DAY_KEY,
                )
            )
        )
    ]
    for max_cost in SEARCH_STEPS_NM:
        ends, starts = _unmatched_endpoints(ends, starts, matches[-1])
        if ends.isEmpty():
            break
        period = floor(col("ts") / (max_cost / DRIFT_KNOTS * HOUR_SECONDS))
        # A stationary beacon cannot change position, so at least one of the two segments must be moving.
        probes = ends.withColumn(
            "kind", explode(array_distinct(array(lit(True), ~col("moves"))))
        )
        probes = probes.withColumn("period", explode(array(period, period + 1)))
        targets = starts.withColumns({"kind": col("moves"), "period": period})
        pairs = find_pairs_within_radius(
            probes,
            targets,
            min(max_cost, _MAX_GREAT_CIRCLE_NM),
            [*ADDRESS_DAY_KEY, "kind", "period"],
        )
        matches.append(
            greedy_matching(_gaps(pairs).filter(col("rank.width") <= max_cost))
        )
    return union_batches(*matches)


def _gaps(pairs: DataFrame) -> DataFrame:
    """Return the end/start pairs that are feasible for a single transmitter, ranked by gap cost."""
    gap_seconds = col("target.ts") - col("probe.ts")
    extrapolated_coords = (
        col(f"probe.{axis}") + col(f"probe.{axis}_per_second") * gap_seconds
        for axis in ("lat", "lon")
    )
    off_course_nm = distance_nm(
        struct(*extrapolated_coords).cast("struct<lat: double, lon: double>"), "target"
    )
    cost = (
        col("distance_nm")
        + DRIFT_KNOTS * gap_seconds / HOUR_SECONDS
        + OFF_COURSE_WEIGHT * off_course_nm
    )
    cost += when(col("probe.callsign") == col("target.callsign"), 0).otherwise(
        CALLSIGN_CHANGE_PENALTY_NM
    )
    tie_breakers = [col(f"{side}.first_id").alias(side) for side in ("probe", "target")]
    feasible_pairs = pairs.filter(
        (gap_seconds > 0)
        & (col("distance_nm") <= _max_distance_nm(lit(MAX_SPEED_KNOTS), gap_seconds))
    )
    return feasible_pairs.select(
        "probe.piece", "target.piece", struct(cost.alias("width"), *tie_breakers)
    ).toDF("a", "b", "rank")


def _unmatched_endpoints(
    ends: DataFrame, starts: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return unmatched ends that precede an unmatched start for the same address and day, along with those starts."""
    unmatched = union_batches(
        ends.join(matches, col("piece") == col("a"), "left_anti").withColumn(
            "is_end", lit(True)
        ),
        starts.join(matches, col("piece") == col("b"), "left_anti").withColumn(
            "is_end", lit(False)
        ),
    )
    bounds = expr("min(if(is_end, ts, NULL)) AS first_end"), expr(
        "max(if(is_end, NULL, ts)) AS last_start"
    )
    with_bounds = Lookup(
        unmatched.groupBy(*ADDRESS_DAY_KEY).agg(*bounds), ADDRESS_DAY_KEY
    ).attach_to(unmatched, row_id="piece")
    candidates = with_bounds.filter(
        "if(is_end, ts < last_start, ts > first_end)"
    ).select(*unmatched.columns)
    candidates = materialize(candidates, "loose-ends")
    return candidates.filter("is_end").drop("is_end"), candidates.filter(
        "NOT is_end"
    ).drop("is_end")


def _has_positive_duration() -> Column:
    return col("last_ts") > col("first_ts")


def _max_distance_nm(knots: Column, seconds: Column) -> Column:
    return DISTANCE_TOLERANCE_NM + knots * F.abs(seconds) / HOUR_SECONDS
