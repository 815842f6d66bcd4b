"""Fuel burn imputation for aircraft whose type has no known rate."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log, percentile_approx, when

from wakeline.models.profiles import (
    MOTION_FEATURES,
    aircraft_profiles,
    fit_and_save,
    held_out_report,
    role,
    with_feature_vector,
)
from wakeline.reports.emissions import attach_type_and_fuel_rate
from wakeline.scratch import materialize
from wakeline.sources.lake import Lake
from wakeline.sources.table import TableSpec

EVALUATION = TableSpec("evaluation/fuel_rates")

# The emitter categories of powered aircraft: light, small, large, high vortex, heavy, high performance, rotorcraft.
_CATEGORIES = ["A1", "A2", "A3", "A4", "A5", "A6", "A7"]


def impute_fuel_rates(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame, lake: Lake
) -> DataFrame:
    """Train a regressor on motion features and emitter category, and predict gallons per hour for every aircraft.

    Rates span three orders of magnitude, so the target is log-transformed. Writes the saved model's
    path, its test error and the error of a median baseline to `EVALUATION`.
    """
    known_galph = when(col("galph") > 0, col("galph")).alias("known_galph")
    profiles = aircraft_profiles(observations)
    with_rates = attach_type_and_fuel_rate(
        profiles.withColumnRenamed("category", "emitter"), aircraft, fuel_rates
    )
    labelled = with_rates.select(
        "icao", col("emitter").alias("category"), *MOTION_FEATURES, known_galph
    )
    labelled = materialize(
        labelled.withColumn("role", role("known_galph", "unrated")), "fuel-profiles"
    )
    output_columns = ["icao", "role", "known_galph", "predicted_galph"]

    train_df = labelled.filter(col("role") == "train")
    if train_df.isEmpty():
        return labelled.withColumn("predicted_galph", lit(None).cast("double")).select(
            *output_columns
        )
    regressor = RandomForestRegressor(
        numTrees=20, maxDepth=7, featureSubsetStrategy="0.6", seed=1
    )
    examples = _with_features(train_df).withColumn("label", log("known_galph"))
    model, path = fit_and_save(regressor, examples, lake, "fuel_rates")
    scored = predict_fuel_rates(model, labelled).select(*output_columns)

    predictions = {
        "test_error": col("predicted_galph"),
        "baseline_error": train_df.agg(percentile_approx("known_galph", 0.5)).scalar(),
    }
    errors = {
        name: F.abs(log(prediction / col("known_galph")))
        for name, prediction in predictions.items()
    }
    lake.open(EVALUATION).overwrite(held_out_report(scored, path, errors))
    return scored


def predict_fuel_rates(
    model: RandomForestRegressionModel, profiles: DataFrame
) -> DataFrame:
    """Add `predicted_galph` to the output of `aircraft_profiles`."""
    return model.transform(_with_features(profiles)).select(
        *profiles.columns, exp("prediction").alias("predicted_galph")
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    one_hot_columns = {
        f"is_{name}": col("category").eqNullSafe(name) for name in _CATEGORIES
    }
    return with_feature_vector(
        profiles.withColumns(one_hot_columns), [*MOTION_FEATURES, *one_hot_columns]
    )
