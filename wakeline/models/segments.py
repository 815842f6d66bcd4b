"""K-means clustering of aircraft-days by mean altitude and speed."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    hypot,
    stddev_pop,
    struct,
    transform,
    when,
)

from wakeline.functions.days import utc_day
from wakeline.functions.telemetry import has_observation_key
from wakeline.models.profiles import MIN_REPORTS, motion_reports, with_feature_vector
from wakeline.operators.frames import create_local_df
from wakeline.scratch import cached, materialize
from wakeline.sources.lake import Lake
from wakeline.sources.table import TableSpec

CENTRES = TableSpec(
    "models/flight_profile_centres",
    schema="cluster int, center_altitude double, center_speed double, scale_altitude double, scale_speed double",
)

N_SEGMENTS = 6

# K-means can converge to a poor local optimum. Restart it until at most this fraction of the
# variance is unexplained, and keep the best of up to MAX_STARTS runs.
CLUSTERING_TOLERANCE = 0.15
MAX_STARTS = 10

FEATURE_COLUMNS = ["altitude", "speed"]


def daily_profiles(observations: DataFrame) -> DataFrame:
    """Compute the mean altitude and speed of each aircraft-day with enough reports."""
    keys = col("hex").alias("icao"), utc_day("ts").alias("event_day")
    return (
        motion_reports(observations.filter(has_observation_key()), *keys)
        .groupBy("icao", "event_day")
        .agg(
            count("*").alias("n_reports"),
            *(avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS),
        )
        .filter(col("n_reports") >= MIN_REPORTS)
        .drop("n_reports")
    )


def cluster_flight_profiles(
    observations: DataFrame, lake: Lake, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Fit cluster centres, write them to `CENTRES`, and assign every aircraft-day to the nearest one."""
    profiles = materialize(daily_profiles(observations), "daily-profiles")
    centres_table = lake.open(CENTRES)
    centres_table.overwrite(fit_centres(profiles, n_segments))
    return assign_segments(profiles, centres_table.read())


def fit_centres(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Return k-means centres in feet and knots, numbered by ascending altitude, with their feature scales."""
    n_profiles, *deviations = profiles.agg(
        count("*"), *(_feature_scale(f"mean_{name}") for name in FEATURE_COLUMNS)
    ).first()
    if not n_profiles:
        return create_local_df(profiles.sparkSession, [], CENTRES.schema)
    scales = [deviation or 1.0 for deviation in deviations]
    scaled = profiles.select(
        *(
            (col(f"mean_{name}") / scale).alias(name)
            for name, scale in zip(FEATURE_COLUMNS, scales)
        )
    )
    total_sum_of_squares = n_profiles * sum(map(bool, deviations))
    runs = []
    with cached(with_feature_vector(scaled, FEATURE_COLUMNS)) as train_df:
        for seed in range(MAX_STARTS):
            model = KMeans(k=n_segments, seed=seed, maxIter=50, tol=1e-2).fit(train_df)
            runs.append(
                (
                    model.summary.trainingCost,
                    [(centre * scales).tolist() for centre in model.clusterCenters()],
                )
            )
            if (
                model.summary.trainingCost
                <= CLUSTERING_TOLERANCE * total_sum_of_squares
            ):
                break
    rows = [
        (cluster_id, *centre, *scales)
        for cluster_id, centre in enumerate(sorted(min(runs)[1]))
    ]
    return create_local_df(profiles.sparkSession, rows, CENTRES.schema).coalesce(1)


def assign_segments(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each `daily_profiles` row to the nearest stored centre. Also works for days after the training data."""

    def with_distance(centre: Column) -> Column:
        offsets = [
            (col(f"mean_{name}") - centre[f"center_{name}"]) / centre[f"scale_{name}"]
            for name in FEATURE_COLUMNS
        ]
        return struct(hypot(*offsets).alias("distance"), centre.alias("centre"))

    return (
        profiles.withColumn("centres", centres.agg(collect_list(struct("*"))).scalar())
        .withColumn("nearest", array_min(transform("centres", with_distance)).centre)
        .select(
            *profiles.columns,
            "nearest.cluster",
            "nearest.center_altitude",
            "nearest.center_speed",
        )
    )


def _feature_scale(column: str) -> Column:
    """Return the standard deviation, or the maximum absolute value if squaring an outlier overflows."""
    stddev = stddev_pop(column)
    return when(stddev < math.inf, stddev).otherwise(F.max(F.abs(column)))
