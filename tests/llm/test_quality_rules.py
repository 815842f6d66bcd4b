import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, read_table_rows
from wakeline.llm import queries
from wakeline.llm.quality_rules import (
    STATISTIC_COLUMNS,
    apply_quality_rules,
    drop_outliers,
)
from wakeline.llm.robust_covariance import (
    MinimumCovarianceDeterminant,
    chi_square_quantile,
)


def compute_text_statistics(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        failed,
    )


def fit_multistart_mcd(points, support_fraction, consistency_factor):
    """Run exact concentration steps from random subsets and return the minimum log-determinant and its centre."""
    rng, fits = np.random.default_rng(0), []
    for _ in range(30):
        subset = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(30):
            centred = points - subset.mean(axis=0)
            covariance = consistency_factor * np.cov(subset.T, ddof=0) + np.eye(2)
            distances = np.einsum(
                "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
            )
            subset = points[
                np.argsort(distances)[: math.ceil(support_fraction * len(points))]
            ]
        fits.append((np.linalg.slogdet(covariance)[1], *subset.mean(axis=0)))
    return min(fits)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_square_quantile(0.975, 4) == pytest.approx(11.1433, abs=1e-4)


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0], ids=["broadcast", "salted"])
def test_mcd_is_robust_to_one_third_outliers(spark, max_broadcast_bytes):
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    groups = {
        "cluster": [
            rng.multivariate_normal([0, 0], covariance, 1_000),
            rng.normal([90, -90], 5, (500, 2)),
        ],
        "copies": [
            rng.multivariate_normal([500, 70], covariance, 1_000),
            np.full((500, 2), 300.0),
        ],
    }
    rows = [
        (name, *point)
        for name, parts in groups.items()
        for point in np.concatenate(parts).tolist()
    ]
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    points_df = create_df(
        spark, "row_id bigint, group string, x0 double, x1 double", indexed_rows
    )
    fits = (
        MinimumCovarianceDeterminant(2, 0.6, max_broadcast_bytes)
        .fit(points_df)
        .collect()
    )
    assert len(fits) == 2
    consistency_factor = 0.6 / (1 - 0.4 * (1 - math.log(0.4)))
    for fit in fits:
        log_det, *centre = fit_multistart_mcd(
            np.concatenate(groups[fit.group]), 0.6, consistency_factor
        )
        assert fit.log_det == pytest.approx(log_det, abs=0.02)
        assert [fit.m0, fit.m1] == pytest.approx(centre, abs=1)
        assert -math.log(fit.p0_0 * fit.p1_1 - fit.p0_1**2) == pytest.approx(
            fit.log_det
        )
        assert -fit.p0_1 / math.sqrt(fit.p0_0 * fit.p1_1) == pytest.approx(
            0.75, abs=0.05
        )


def test_computes_statistics_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "A\t", "<é> ", "\n", "a\r\n"]
    rows = [
        *make_edge_case_rows(),
        *((200 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)),
    ]
    result_df = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    actual = result_df.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", "score"
    ).collect()
    assert sort_rows(row[:-2] for row in actual) == sort_rows(
        (doc_id, *compute_text_statistics(text)) for doc_id, text, *_ in rows
    )
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in actual
    )
    assert {row.score for row in actual} == {"own score"}


def test_detects_outliers_per_language_and_source(spark):
    def generate_table_text(seed):
        return generate_prose(seed, 200).replace(" ", " | ")

    inliers = [
        *((doc_id, generate_prose(doc_id, 200), "en", None) for doc_id in range(100)),
        *(
            (doc_id, generate_table_text(doc_id), "en", "tables")
            for doc_id in range(100, 130)
        ),
        (200, generate_prose(200, 200), "en", "tiny"),
        (201, generate_table_text(201), None, "in a language of its own"),
    ]
    outliers = [
        (300, generate_table_text(300), "en", None),
        (301, generate_prose(301, 200), "en", "tables"),
        (302, generate_table_text(302), "en", "tiny"),
    ]
    filtered_df = drop_outliers(
        with_conflicting_columns(documents(spark, inliers + outliers))
    )
    assert sort_rows(filtered_df.collect()) == sort_rows(
        with_conflicting_columns(documents(spark, inliers)).collect()
    )


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(
    spark, large_sample_dir
):
    results_by_id = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, large_sample_dir).collect()
    }
    for document in read_table_rows(large_sample_dir, "documents"):
        *counts, _, failed = compute_text_statistics(document["text"])
        assert results_by_id[document["doc_id"]][1:7] == (*counts, failed)
    labelled = [
        (label["quality"], results_by_id[label["doc_id"]])
        for label in read_table_rows(large_sample_dir, "labels")
    ]
    assert (
        np.mean(
            [row.kept for quality, row in labelled if quality and not row.base_failed]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled
                if not quality and not row.base_failed
            ]
        )
        < 0.02
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
