"""Train and apply a document quality classifier. Scores depend only on the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, isnotnull, struct, xxhash64

from wakeline.filesystem import FileSystem
from wakeline.llm.additive_model import AdditiveModel, Boosting
from wakeline.llm.columnar import map_text_batches
from wakeline.llm.frames import with_struct_fields
from wakeline.llm.text_features import FEATURES, text_features

MAX_TRAINING_ROWS = 50_000

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
MIN_SCORE = 0.3


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the deterministic 20% evaluation holdout. Null ids are never held out."""
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: Boosting = Boosting(),
) -> AdditiveModel:
    """Fit a model on the full `text` of documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    At most `max_training_rows` labels are sampled by id hash, which bounds both the broadcast size and the
    memory used for training. Null ids, other label values and labels without a matching document are
    ignored. A duplicate id counts once per distinct label. With no training examples, every text
    scores 0.5.
    """
    valid_labels = (
        labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "quality").limit(
        max_training_rows
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn(
            "features",
            map_text_batches(_extract_feature_arrays, "array<double>", col("text")),
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(
        features, examples["quality"].to_numpy().astype(float), settings
    )


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that a text is high quality. Null is scored as an empty string."""
    return map_text_batches(
        lambda texts: pa.array(model.probabilities(text_features(texts))),
        "double",
        text,
    )


def classify_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add or replace `score` (never null) and `predicted` (1 if the score is at least `min_score`, else 0).

    Rows are scored independently, so ids, duplicates and other columns do not affect the result.
    """
    scored = with_struct_fields(
        documents.drop("predicted"),
        struct(quality_score(col("text"), model).alias("score")),
    )
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents that score at least `min_score`, with their columns unchanged."""
    return documents.filter(quality_score(col("text"), model) >= min_score)


def save_quality_model(spark: SparkSession, model: AdditiveModel, path: str) -> None:
    """Write a model to a single JSON file, which must not already exist."""
    FileSystem(spark, path).create_text(path, model.to_json())


def load_quality_model(spark: SparkSession, path: str) -> AdditiveModel:
    return AdditiveModel.from_json(FileSystem(spark, path).read_text(path))


def _extract_feature_arrays(texts: pa.Array) -> pa.ListArray:
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, text_features(texts).ravel())
