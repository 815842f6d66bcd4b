"""Emitter category (size class) classification for aircraft that do not report one."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, lit

from wakeline.models.profiles import (
    MOTION_FEATURES,
    aircraft_profiles,
    fit_and_save,
    held_out_report,
    role,
    with_feature_vector,
)
from wakeline.scratch import materialize
from wakeline.sources.lake import Lake
from wakeline.sources.table import TableSpec

EVALUATION = TableSpec("evaluation/emitter_category")


def classify_emitter_category(observations: DataFrame, lake: Lake) -> DataFrame:
    """Train a classifier on motion features only and predict the category of every aircraft.

    Writes the saved model's path, its test accuracy and the accuracy of a majority-class baseline
    to `EVALUATION`.
    """
    profiles = aircraft_profiles(observations).withColumnRenamed(
        "category", "known_category"
    )
    labelled = materialize(
        profiles.withColumn("role", role("known_category", "unlabelled")),
        "category-profiles",
    )
    output_columns = ["icao", "role", "known_category", "predicted_category"]

    train_df = labelled.filter(col("role") == "train")
    class_counts = (
        train_df.groupBy("known_category")
        .count()
        .orderBy(desc("count"), "known_category")
    )
    classes = [row.known_category for row in class_counts.collect()]
    if not classes:
        return labelled.withColumn(
            "predicted_category", lit(None).cast("string")
        ).select(*output_columns)
    label = array_position(lit(classes), col("known_category")) - 1
    # The classifier rejects more than 100 classes unless the label metadata specifies the class count.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(classes), 2)}}
    examples = with_feature_vector(train_df, MOTION_FEATURES).select(
        "*", label.alias("label", metadata=label_metadata)
    )
    stages = [
        RandomForestClassifier(
            numTrees=20, maxDepth=7, featureSubsetStrategy="0.5", seed=1
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=classes
        ),
    ]
    model, path = fit_and_save(
        Pipeline(stages=stages), examples, lake, "emitter_category"
    )
    scored = predict_categories(model, labelled).select(*output_columns)

    predictions = {
        "test_accuracy": col("predicted_category"),
        "baseline_accuracy": lit(classes[0]),
    }
    metrics = {
        name: (prediction == col("known_category")).cast("int")
        for name, prediction in predictions.items()
    }
    lake.open(EVALUATION).overwrite(held_out_report(scored, path, metrics))
    return scored


def predict_categories(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Add `predicted_category` to the output of `aircraft_profiles`."""
    scored = model.transform(with_feature_vector(profiles, MOTION_FEATURES))
    return scored.select(*profiles.columns, "predicted_category")
