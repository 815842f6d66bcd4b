import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, read_table_rows
from wakeline.llm import queries
from wakeline.llm.additive_model import AdditiveModel, Boosting
from wakeline.llm.quality_classifier import (
    classify_quality,
    drop_low_quality,
    load_quality_model,
    save_quality_model,
    train_quality_model,
)
from wakeline.llm.text_features import FEATURES, text_features

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    return generate_prose(seed, 100).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        generate_prose(doc_id, 100) if doc_id % 4 else generate_low_quality_text(doc_id)
        for doc_id in range(200)
    ]
    return documents(spark, texts), create_df(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples)


def test_learns_xor_only_with_pairwise_interactions():
    features = np.random.default_rng(0).random((6_000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def held_out_accuracy(model):
        return np.mean((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:])

    pairwise_model, main_effects_model = (
        AdditiveModel.fit(features[:4_000], labels[:4_000], Boosting(n_pairs=n))
        for n in (1, 0)
    )
    assert (1, 3) in pairwise_model.tables
    assert held_out_accuracy(pairwise_model) > 0.97
    assert held_out_accuracy(main_effects_model) < 0.6


def test_predictions_approximate_true_probabilities():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    true_probs = 1 / (
        1 + np.exp(-(np.sin(2 * features[:, 0]) + features[:, 1] ** 2 - 1))
    )
    model = AdditiveModel.fit(
        features[:15_000], (rng.random(15_000) < true_probs[:15_000]).astype(float)
    )
    assert (
        np.abs(model.probabilities(features[15_000:]) - true_probs[15_000:]).mean()
        < 0.04
    )


def test_batch_features_match_per_text_features():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a a",
        "a b a b",
        "a b a b",
        "x y z x",
        "y z",
        generate_prose(1, 300),
        "end end",
    ]
    per_text_features = np.concatenate(
        [text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert np.array_equal(text_features(pa.array(texts)), per_text_features)


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            text_features(pa.array(["Go go go go!\nStop #1\nStop #1"]))[0],
            strict=True,
        )
    )
    assert features["upper_case"] == 3 / 28
    assert features["doubled_words"] == 2 / 8
    assert features["repeated_words"] == 4 / 8
    assert features["repeated_lines"] == features["lines_ending_a_sentence"] == 1 / 3


def test_held_out_accuracy_on_sample(spark, large_sample_dir):
    scored = {
        row.doc_id: row
        for row in queries.quality_scores(spark, large_sample_dir).collect()
    }
    assert len(scored) == len(read_table_rows(large_sample_dir, "documents"))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        label
        for label in read_table_rows(large_sample_dir, "labels")
        if scored[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                scored[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        > 0.99
    )


def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, sample_dir, sample_documents, tmp_path
):
    def flip_if_held_out(label):
        return label | {
            "quality": label["quality"]
            ^ (zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0)
        }

    modified_documents = [
        row | {"lang": None, "source": "other"} for row in sample_documents
    ]
    pq.write_table(
        pa.Table.from_pylist(modified_documents), tmp_path / "documents.parquet"
    )
    labels = [
        flip_if_held_out(label) for label in read_table_rows(sample_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    actual, expected = (
        queries.quality_scores(spark, str(data_dir)).collect()
        for data_dir in (tmp_path, sample_dir)
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_scores_all_edge_case_rows(spark, model):
    scored = classify_quality(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.3)
        and row.kept == "own kept"
        for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1
    assert classify_quality(documents(spark, []), model).collect() == []


def test_filter_scores_full_text_and_preserves_columns(spark, model):
    df = with_conflicting_columns(
        documents(
            spark,
            [
                generate_prose("a", 120),
                generate_prose("a", 120) + generate_low_quality_text("b") * 500,
            ],
        )
    )
    assert drop_low_quality(df, model).collect() == df.filter("doc_id = 0").collect()


def test_training_ignores_invalid_and_duplicate_rows(spark, examples, model):
    documents_df, labels_df = examples
    invalid_labels_df = create_df(
        spark, LABELS_SCHEMA, [(None, 1), (1, None), (2, 7), (999, 0)]
    )
    retrained = train_quality_model(
        with_conflicting_columns(documents_df.union(documents_df)),
        labels_df.union(labels_df).union(invalid_labels_df),
    )
    assert retrained.to_json() == model.to_json()


@pytest.mark.parametrize(
    ("labels", "lowest", "highest"), [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.7, 1)]
)
def test_model_with_too_few_labels_rejects_no_documents(
    spark, examples, labels, lowest, highest
):
    scored_df = classify_quality(
        examples[0],
        train_quality_model(examples[0], create_df(spark, LABELS_SCHEMA, labels)),
    )
    assert all(lowest <= row.score <= highest for row in scored_df.collect())


def test_respects_max_training_rows(examples):
    assert abs(
        train_quality_model(*examples, max_training_rows=1).intercept
    ) == pytest.approx(np.log(2))


def test_model_save_load_round_trip(spark, model, tmp_path):
    save_quality_model(spark, model, str(tmp_path / "model.json"))
    features = text_features(pa.array([*EDGE_CASE_TEXTS, generate_low_quality_text(1)]))
    loaded = load_quality_model(spark, str(tmp_path / "model.json"))
    assert np.array_equal(loaded.probabilities(features), model.probabilities(features))
