"""An extreme but finite value must not fail a job. All observations here are synthetic."""

import shutil

import pytest

from tests.support import MIDNIGHT, assert_rows, create_observations_df, collect_sorted
from wakeline import Dataset
from wakeline.queries.catalog import QUERIES
from wakeline.streaming import aircraft

TIMES = [
    *(MIDNIGHT + 5 * step for step in range(6)),
    MIDNIGHT * 1_000,
    -MIDNIGHT,
    1e300,
    -1e300,
]


@pytest.fixture(scope="module")
def extreme(spark, awkward_dir, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("extreme")
    for name in ("aircraft", "fuel_rates", "stored_positions"):
        shutil.copy(f"{awkward_dir}/{name}.parquet", dataset_dir)
    rows = [
        {
            "hex": icao,
            "ts": ts,
            "alt_baro": altitude,
            "gs": "200",
            "emergency": "general",
            "lat": 1.0,
            "lon": 2.0,
        }
        for ts in TIMES
        for icao, altitude in (("a", "900"), ("b", "1e300"), ("c", "-1e300"))
    ]
    create_observations_df(spark, rows).repartition(2, "obs_id").write.parquet(
        f"{dataset_dir}/observations.parquet"
    )
    return Dataset(spark, dataset_dir)


def test_out_of_range_timestamps_get_null_event_day_in_streaming_and_batch(
    spark, extreme, lake
):
    stream = extreme.stream("observations", files_per_batch=1)
    daily_co2_df = aircraft.update_daily_co2(
        stream, *extreme.tables("aircraft", "fuel_rates"), lake
    ).catch_up()
    assert_rows(
        daily_co2_df, collect_sorted(QUERIES["fleet_co2"](spark, extreme.folder))
    )
    assert_rows(
        daily_co2_df.filter("event_day IS NULL").select("n_positions"), [(3,)] * 3
    )

    alerts_df = aircraft.raise_emergency_alerts(
        stream, extreme.table("aircraft"), lake
    ).catch_up()
    assert_rows(
        alerts_df.filter("event_day IS NULL").select("first_ts", "last_ts"),
        [(-1e300, 1e300)] * 3,
    )


def test_database_round_trips_timestamps_beyond_integer_range(spark, extreme):
    assert (
        QUERIES["database_upsert_positions"](spark, extreme.folder)
        .filter("abs(ts) = 1e300")
        .count()
        == 6
    )


def test_outliers_that_overflow_variance_form_separate_clusters(spark, extreme):
    clustered_df = QUERIES["cluster_flight_profiles"](spark, extreme.folder)
    assert_rows(clustered_df.select("icao", "cluster"), [("c", 0), ("a", 1), ("b", 2)])
