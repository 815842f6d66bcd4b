"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents`, `labels` and
`benchmark` tables. Every stage except the last filters rows and leaves all columns unchanged, so extra
columns may have any name. All stages treat null text as empty, process texts without truncation, and
return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.frames import read_table, read_texts
from wakeline.llm.packing import split_into_pieces, pack_pieces
from wakeline.llm.quality_classifier import (
    drop_low_quality,
    is_held_out,
    train_quality_model,
)
from wakeline.llm.quality_rules import drop_outliers
from wakeline.llm.simhash import drop_near_duplicates
from wakeline.llm.tokens import Tokenizer
from wakeline.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the non-holdout labels and drop documents scoring below 0.3. Keep all if there are no labels."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out(col("doc_id")))
    return drop_low_quality(docs, train_quality_model(docs, labels))


def keep_usual(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, short or repetitive documents, and outliers per language and source (either may be null)."""
    return drop_outliers(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 1,024-token sequence."""
    return pack_pieces(split_into_pieces(docs, Tokenizer(spark))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_usual),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next to read."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
