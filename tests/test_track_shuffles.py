"""Test that track reports shuffle each observation about once, regardless of its values. All data is synthetic."""

import random
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import (
    JANUARY,
    MIDNIGHT,
    assert_matches_sql,
    assert_rows,
    create_observations_df,
)
from wakeline.queries import read_query_sql
from wakeline.reports.flights import emergency_episodes, flight_legs
from wakeline.reports.tracks import distance_flown

pytestmark = pytest.mark.usefixtures("many_tasks")

CRUISE_REPORT = {
    "hex": "a",
    "alt_baro": "900",
    "flight": "AB1",
    "lat": 1.0,
    "lon": 2.0,
    "emergency": "none",
}


@pytest.fixture(params=[flight_legs, distance_flown, emergency_episodes])
def report(request):
    return request.param


def count_shuffle_records_read(df):
    def sum_records_read(node):
        records_read = (
            node.metrics().apply("recordsRead").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        if node.nodeName().endswith("QueryStage"):
            return sum_records_read(node.plan())
        return records_read + sum(
            sum_records_read(node.children().apply(i))
            for i in range(node.children().size())
        )

    assert df.collect()
    return sum_records_read(df._jdf.queryExecution().executedPlan().executedPlan())


def make_edge_case_reports():
    """Generate tracks with gaps at each threshold, nulls, conflicting reports per timestamp and duplicate rows."""
    rng = random.Random(4)
    choices_by_column = {
        "alt_baro": ["900", "900", "2500", "-25", "ground", "junk", None],
        "flight": ["AB1  ", "AB1", "AB2", " ", None],
        "lat": [1.0, 1.001, 1.01, 3.0, 91.0, None],
        "lon": [179.999, -179.999, 179.99, None],
        "emergency": ["none", "none", "none", "general", "None", "", None],
        "squawk": ["7700", "1200", None],
    }
    rows = []
    for address in ("a", "A", "", None):
        ts = MIDNIGHT - 6_000
        for _ in range(600):
            ts += rng.choice(
                [0, 0, 0.5, 5, 5, 30, 59.5, 60, 60, 60.5, 299.5, 300, 300.5, 1_800]
            )
            sampled_values = {
                name: rng.choice(choices) for name, choices in choices_by_column.items()
            }
            rows.append(
                {
                    "hex": address,
                    "ts": ts if rng.random() < 0.97 else None,
                    **sampled_values,
                }
            )
    rng.shuffle(rows)
    rows = [{"obs_id": i, **row} for i, row in enumerate(rows)]
    return rows + rows[::10]


def test_each_observation_is_shuffled_about_once(spark, report):
    rows = [{**CRUISE_REPORT, "ts": MIDNIGHT + 5 * step} for step in range(6_000)]
    rows[100]["emergency"] = "general"
    assert count_shuffle_records_read(
        report(create_observations_df(spark, rows))
    ) < 1.15 * len(rows)


@pytest.mark.parametrize("n_instants", [1, 50])
def test_skewed_duplicates_are_dropped_before_shuffle(spark, report, n_instants):
    rows = [
        {**CRUISE_REPORT, "ts": MIDNIGHT + i % n_instants, "emergency": "general"}
        for i in range(6_000)
    ]
    assert (
        count_shuffle_records_read(
            report(create_observations_df(spark, rows).coalesce(4))
        )
        < len(rows) / 10
    )


@pytest.mark.parametrize("n_repeats", [0, 1_000])
def test_edge_cases_match_reference_sql(
    spark, awkward_dir, tmp_path, report, n_repeats
):
    skewed = [
        {**CRUISE_REPORT, "ts": MIDNIGHT - 1, "alt_baro": str(-i), "emergency": "nordo"}
        for i in range(n_repeats)
    ]
    observations_df = create_observations_df(spark, make_edge_case_reports() + skewed)
    data_dir = shutil.copytree(awkward_dir, tmp_path / "tables")
    pq.write_table(observations_df.toArrow(), data_dir / "observations.parquet")
    assert_matches_sql(
        report(observations_df), data_dir, read_query_sql(report.__name__)
    )


@pytest.mark.parametrize(
    "rows", [[], [CRUISE_REPORT, {"ts": MIDNIGHT}, {"hex": "a", "ts": MIDNIGHT}]]
)
def test_returns_no_rows_without_valid_observations(spark, report, rows):
    assert_rows(report(create_observations_df(spark, rows)), [])


def test_leg_with_interleaved_callsigns_preserves_start_and_end(spark):
    track = [
        (0, "ground", "X"),
        (60, "100", "B"),
        (200, "900", "A"),
        (300, "800", None),
        (590, "100", "B"),
    ]
    track += [(650, "ground", "X"), (700, "ground", "Y"), (900, "ground", "X")]
    rows = [
        {"hex": "a", "ts": float(ts), "alt_baro": altitude, "flight": flight}
        for ts, altitude, flight in track
    ]
    assert_rows(
        flight_legs(create_observations_df(spark, rows)),
        [("a", 1, 60.0, 590.0, 4, 900.0, "B", True, True)],
    )


def test_step_across_time_buckets_starts_at_last_received_position(spark):
    track = [(-60, 50.0), (0, 1.1), (-60, 1.0), (-60, None)]
    rows = [
        {"hex": "a", "ts": MIDNIGHT + offset, "lat": lat, "lon": 2.0}
        for offset, lat in track
    ]
    daily_distance_df = distance_flown(create_observations_df(spark, rows))
    expected = [(date(2023, 12, 31), 1, 0, 0.0), (JANUARY, 1, 1, 6.0)]
    assert_rows(
        daily_distance_df.selectExpr(
            "event_day", "n_points", "n_steps", "round(distance_nm, 1)"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("track", "expected"),
    [
        ([(599, "general"), (899, "none")], [(1, 599, 1, True)]),
        ([(300, "general"), (600, "none")], [(1, 300, 1, True)]),
        ([(299, "general"), (600, "none")], [(1, 299, 1, False)]),
        (
            [(590, "general"), (600, "none"), (605, "none"), (610, "")],
            [(1, 590, 1, True), (2, 610, 1, False)],
        ),
        (
            [(590, "general"), (590, "none"), (600, "none"), (610, "general")],
            [(1, 610, 1, False)],
        ),
        (
            [
                (590, "none"),
                (590, "general"),
                (590, None),
                (610, "None"),
                (620, "none"),
            ],
            [(1, 590, 2, True)],
        ),
    ],
)
def test_none_status_overrides_ends_or_clears_emergency_at_bucket_boundary(
    spark, track, expected
):
    rows = [{"hex": "a", "ts": float(ts), "emergency": status} for ts, status in track]
    episodes_df = emergency_episodes(create_observations_df(spark, rows))
    assert_rows(
        episodes_df.select("episode_no", "start_ts", "n_reports", "cleared"), expected
    )
