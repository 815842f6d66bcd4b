"""Compare sketches with exact results and evaluate models on held-out aircraft."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from tests import by_hand
from tests.support import (
    MIDNIGHT,
    assert_rows,
    create_observations_df,
    run_sql,
    collect_sorted,
)
from wakeline import Dataset
from wakeline.models import anomalies, categories, fuel_rates, profiles, segments
from wakeline.queries import estimates, read_query_sql


@pytest.fixture(scope="module", params=["large_sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def reports(folder):
    pdf = pd.read_parquet(f"{folder}/observations.parquet")
    for name, field in (("altitude", "alt_baro"), ("speed", "gs")):
        pdf[name] = pdf[field].map(
            {
                text: by_hand.numeric({field: text}, field)
                for text in pdf[field].unique()
            }
        )
    return pdf


@pytest.fixture(scope="module")
def moving(reports):
    return reports.dropna(subset=["hex", "altitude", "speed"]).drop_duplicates("obs_id")


def test_distinct_aircraft_are_estimated_within_five_percent(spark, folder, reports):
    valid_reports = reports.dropna(subset="hex")
    exact = {("all", None, None): valid_reports.hex.nunique()}
    exact |= {
        ("feed", feed, None): n
        for feed, n in valid_reports.groupby("feed").hex.nunique().items()
    }
    exact |= {
        ("day", None, day): n
        for day, n in valid_reports.groupby("batch_day").hex.nunique().items()
    }
    exact |= {
        ("feed_day", *key): n
        for key, n in valid_reports.groupby(["feed", "batch_day"]).hex.nunique().items()
    }
    estimated = {
        row[:3]: row[3]
        for row in estimates.approx_distinct_aircraft(spark, folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_percentiles_are_within_rank_error_bound(spark, folder, reports):
    estimated = {
        row[:2]: row for row in estimates.approx_type_envelopes(spark, folder).collect()
    }
    values = (
        reports[reports.t != ""]
        .melt("t", ["altitude", "speed"])
        .dropna()
        .groupby(["t", "variable"])
        .value
    )
    assert estimated.keys() == values.groups.keys()
    for key, group in values:
        assert estimated[key].n_values == len(group)
        for quantile, value in zip((0.05, 0.5, 0.99), estimated[key][3:], strict=True):
            ranks = range((group < value).sum() + 1, (group <= value).sum() + 1)
            assert (
                min(abs(rank - quantile * len(group)) for rank in ranks)
                <= 0.005 * len(group) + 1
            )


def test_address_filter_has_no_false_negatives_and_few_false_positives(
    spark, folder, reports
):
    registered = set(
        pd.read_parquet(f"{folder}/registry_history.parquet").icao.str.lower()
    )
    seen = registered & set(reports.hex.dropna().str.lower())
    results = estimates.approx_seen_registry(spark, folder).collect()
    assert sorted(row.icao for row in results if row.maybe_seen is not None) == sorted(
        registered
    )
    maybe_seen = {row.icao for row in results if row.maybe_seen}
    assert seen <= maybe_seen
    assert len(maybe_seen - seen) <= 0.01 * len(registered - seen) + 3


def test_profiles_require_five_reports_and_use_most_frequent_category(
    spark, folder, moving
):
    groups = [
        (icao, group.category)
        for icao, group in moving.groupby("hex")
        if len(group) >= 5
    ]
    profiles_df = profiles.aircraft_profiles(
        Dataset(spark, folder).table("observations")
    ).select("icao", "category")
    assert_rows(
        profiles_df,
        [
            (icao, min(labels[labels != ""].mode(), default=None))
            for icao, labels in groups
        ],
    )


def test_aircraft_days_are_assigned_to_nearest_centroid(spark, folder, moving, lake):
    observations_df = Dataset(spark, folder).table("observations")
    clustered_df = segments.cluster_flight_profiles(observations_df, lake)
    aircraft_days = moving.groupby(["hex", moving.ts.dropna().map(by_hand.utc_day)])
    expected = [
        (*key, group.altitude.mean(), group.speed.mean())
        for key, group in aircraft_days
        if len(group) >= 5
    ]
    assert_rows(
        clustered_df.select("icao", "event_day", "mean_altitude", "mean_speed"),
        expected,
    )

    assignments = clustered_df.toPandas()
    points = assignments[["mean_altitude", "mean_speed"]].to_numpy()
    centroids = np.array(
        [row[1:3] for row in collect_sorted(lake.read(segments.CENTRES))]
    )
    distances = (((points[:, None] - centroids) / points.std(axis=0)) ** 2).sum(axis=2)
    assert len(centroids) == 6 and centroids.tolist() == sorted(centroids.tolist())
    assert (assignments.cluster == distances.argmin(axis=1)).all()
    assert (
        assignments[["center_altitude", "center_speed"]].to_numpy()
        == centroids[assignments.cluster]
    ).all()


def test_six_clusters_explain_most_variance_in_sample_data(spark, sample_dir):
    assignments = estimates.cluster_flight_profiles(spark, sample_dir).toPandas()
    points, centroids = (
        assignments[[f"{prefix}_altitude", f"{prefix}_speed"]].to_numpy()
        for prefix in ("mean", "center")
    )
    assert (((points - centroids) / points.std(axis=0)) ** 2).mean() <= 0.15


def test_imputed_rates_halve_median_baseline_error_and_match_saved_model(
    spark, sample_dir, lake
):
    inputs = Dataset(spark, sample_dir).tables("observations", "aircraft", "fuel_rates")
    scored = fuel_rates.impute_fuel_rates(*inputs, lake).toPandas()
    train, test = (scored[scored.role == role] for role in ("train", "test"))
    assert (
        test.icao.str.contains("[0-3]$").all()
        and not train.icao.str.contains("[0-3]$").any()
    )
    assert (scored.known_galph.isna() == (scored.role == "unrated")).all() and (
        scored.predicted_galph > 0
    ).all()
    error = np.log(test.predicted_galph / test.known_galph).abs().mean()
    assert (
        error <= np.log(train.known_galph.median() / test.known_galph).abs().mean() / 2
    )

    evaluation = lake.read(fuel_rates.EVALUATION).first()
    assert (
        evaluation.test_error == pytest.approx(error)
        and evaluation.baseline_error > 2 * error
    )
    saved_model = RandomForestRegressionModel.load(evaluation.model_path)
    rescored_df = fuel_rates.predict_fuel_rates(
        saved_model, profiles.aircraft_profiles(inputs[0])
    )
    assert_rows(
        rescored_df.select("icao", "predicted_galph"),
        scored[["icao", "predicted_galph"]].itertuples(index=False),
    )


def test_classifier_outperforms_majority_class_baseline(spark, sample_dir, lake):
    scored = categories.classify_emitter_category(
        Dataset(spark, sample_dir).table("observations"), lake
    ).toPandas()
    train, test = (scored[scored.role == role] for role in ("train", "test"))
    accuracy = (test.predicted_category == test.known_category).mean()
    baseline = (test.known_category == train.known_category.mode()[0]).mean()
    assert accuracy >= baseline + 0.3
    assert set(scored.predicted_category) <= set(train.known_category)
    assert lake.read(categories.EVALUATION).first()[1:] == pytest.approx(
        (len(test), accuracy, baseline)
    )


@pytest.mark.parametrize("address, predicted", [("aaaaa0", None), ("aaaaa9", "A7")])
def test_classifier_trains_on_single_aircraft_unless_held_out(
    spark, lake, address, predicted
):
    observations_df = create_observations_df(
        spark, [{"hex": address, "alt_baro": "900", "gs": "80", "category": "A7"}] * 5
    )
    assert (
        categories.classify_emitter_category(observations_df, lake)
        .first()
        .predicted_category
        == predicted
    )


@pytest.mark.parametrize("n_classes", [40, 120])
def test_classifier_trains_on_all_categories(spark, lake, n_classes):
    rows = [
        {
            "hex": f"{class_id:04d}{i}9",
            "alt_baro": str(300 * class_id),
            "gs": str(5 * class_id),
            "category": f"C{class_id:03d}",
        }
        for class_id in range(n_classes)
        for i in range(4)
    ]
    scored = categories.classify_emitter_category(
        create_observations_df(spark, rows * 5), lake
    ).collect()
    assert max(row.predicted_category for row in scored) > f"C{n_classes - 8:03d}"


def test_identical_daily_profiles_form_one_cluster(spark, lake):
    observations_df = create_observations_df(
        spark,
        [{"hex": icao, "ts": 1.0, "alt_baro": "900", "gs": "80"} for icao in "ab" * 5],
    )
    clustered_df = segments.cluster_flight_profiles(observations_df, lake).select(
        "cluster", "center_altitude", "center_speed"
    )
    assert_rows(clustered_df, [(0, 900.0, 80.0)] * 2)


def test_only_injected_anomalies_are_flagged_for_review(spark):
    rng = random.Random(8)

    def make_flight(icao, aircraft_type="C172", speed=110, climb=0, turn=0, lon=8.0):
        base_row = {
            "hex": icao,
            "t": aircraft_type,
            "alt_baro": "4000",
            "lat": 47.0,
            "lon": lon,
        }
        for step in range(30):
            motion = {
                "gs": str(speed + rng.gauss(0, 5)),
                "baro_rate": climb + rng.gauss(0, 60),
            }
            yield {
                **base_row,
                **motion,
                "ts": MIDNIGHT + 5 * step,
                "track": (359 + step * turn + rng.gauss(0, 1)) % 360,
            }

    flights = [make_flight(f"piston{n}") for n in range(20)] + [
        make_flight(f"jet{n}", "B738", 250) for n in range(12)
    ]
    flights += [
        make_flight("fast", speed=250),
        make_flight("diving", climb=-4_000),
        make_flight("circling", turn=45),
    ]
    flights += [make_flight("astray", lon=9.2)]
    scored_df = anomalies.score_flight_anomalies(
        create_observations_df(spark, [row for flight in flights for row in flight])
    )
    assert scored_df.count() == len(flights)
    flagged_df = scored_df.where("needs_review").select("icao", "main_reason")
    assert_rows(
        flagged_df,
        [
            ("fast", "speed"),
            ("diving", "climb"),
            ("circling", "turn"),
            ("astray", "path"),
        ],
    )


def test_every_leg_gets_a_finite_score(spark, data_dir):
    scores = estimates.unusual_flights(spark, data_dir).select("score").toPandas().score
    assert len(scores) == len(run_sql(data_dir, read_query_sql("flight_legs")))
    assert scores.between(0, math.inf, inclusive="left").all()
