"""Per-aircraft motion features and shared training and evaluation helpers for the supervised models."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    right,
    stddev_pop,
    when,
)

from wakeline.functions.columns import most_frequent
from wakeline.functions.numbers import to_number
from wakeline.functions.text import null_if_blank
from wakeline.operators.frames import evaluate_once
from wakeline.sources.lake import Lake

MIN_REPORTS = 5

# Aircraft whose ICAO address ends in one of these digits (about 25%) are held out from training.
HELD_OUT_DIGITS = ["0", "1", "2", "3"]

# Use fixed-size aggregates so that memory does not grow with an aircraft's report count.
_AGGREGATIONS = {"mean": avg, "spread": stddev_pop, "least": F.min, "most": F.max}
_MEASURES = [
    "altitude",
    "speed",
    "climb",
    "descent",
    "low_level_speed",
    "sea_level_speed",
]
MOTION_FEATURES = [
    f"{measure}_{agg_name}" for measure in _MEASURES for agg_name in _AGGREGATIONS
]

# Values beyond these limits (feet, knots and feet per minute) are treated as outliers.
_MAX_PLAUSIBLE_VALUES = {"altitude": 60_000, "speed": 800, "baro_rate": 20_000}

# Fill value for a measure that an aircraft never reported. Trees can separate it from all real values.
_MISSING_VALUE_SENTINEL = -1e6

_LOW_LEVEL_FEET = 4_000


def filter_valid_motion(observations: DataFrame) -> DataFrame:
    """Parse `altitude` and `speed` and keep the observations where both are numeric."""
    parsed = evaluate_once(
        observations, altitude=to_number("alt_baro"), speed=to_number("gs")
    )
    return parsed.dropna(subset=["altitude", "speed"])


def motion_reports(observations: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `altitude`, `speed` and `columns` for the deduplicated reports that pass `filter_valid_motion`."""
    return (
        filter_valid_motion(observations)
        .select("obs_id", "altitude", "speed", *columns)
        .distinct()
        .drop("obs_id")
    )


def aircraft_profiles(observations: DataFrame) -> DataFrame:
    """Compute `MOTION_FEATURES` and the most frequent emitter `category` for each aircraft with enough reports."""
    reports = motion_reports(
        observations.filter(isnotnull("hex")),
        col("hex").alias("icao"),
        "baro_rate",
        null_if_blank("category").alias("category"),
    )
    altitude, speed, rate = (
        when(F.abs(name) <= limit, col(name))
        for name, limit in _MAX_PLAUSIBLE_VALUES.items()
    )
    measures = {
        "altitude": altitude,
        "speed": speed,
        "climb": when(rate > 0, rate),
        "descent": when(rate < 0, -rate),
        "low_level_speed": when(altitude < _LOW_LEVEL_FEET, speed),
        # Rule of thumb: lower air density adds 2% to true airspeed per 1,000 feet.
        "sea_level_speed": speed / (1 + greatest(altitude, lit(0)) * 2e-5),
    }
    # Round so that floating-point summation order does not move a feature across a tree's split threshold.
    features = [
        F.round(agg_func(measure), 4).alias(f"{measure}_{agg_name}")
        for measure in _MEASURES
        for agg_name, agg_func in _AGGREGATIONS.items()
    ]
    motion = reports.withColumns(measures).groupBy("icao").agg(*features)
    categories = (
        reports.groupBy("icao", "category")
        .count()
        .groupBy("icao")
        .agg(
            most_frequent("category", "count").alias("category"),
            F.sum("count").alias("n_reports"),
        )
        .filter(col("n_reports") >= MIN_REPORTS)
    )
    return motion.join(categories.drop("n_reports"), "icao").fillna(
        _MISSING_VALUE_SENTINEL, MOTION_FEATURES
    )


def role(label_column: str, unlabelled_role: str) -> Column:
    """Assign labelled aircraft to 'train' or 'test' by ICAO address only, so that the split is deterministic."""
    is_held_out = right("icao", lit(1)).isin(HELD_OUT_DIGITS)
    return (
        when(isnull(label_column), unlabelled_role)
        .when(is_held_out, "test")
        .otherwise("train")
    )


def with_feature_vector(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        profiles
    )


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, lake: Lake, name: str
) -> tuple[Model, str]:
    """Fit a model, save it to a unique path in the lake, and return the reloaded model and its path."""
    path = lake.path(f"models/{name}/{uuid.uuid4().hex}")
    model = estimator.fit(train_df)
    model.save(path)
    return type(model).load(path), path


def held_out_report(
    scored: DataFrame, model_path: str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Return a single row with the mean of each metric over the test set."""
    test_df = scored.filter(col("role") == "test").withColumns(dict(metrics))
    means = [avg(name).alias(name) for name in metrics]
    return test_df.agg(
        lit(model_path).alias("model_path"), count("*").alias("n_test"), *means
    )
