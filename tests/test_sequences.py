"""Check that time-sliced windows match a single window partitioned by key alone."""

import random

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support import assert_rows, create_df
from wakeline.operators import sequences

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def tracks():
    rng = random.Random(2)
    tracks_by_key = {"single": [(600.0, True)]}
    for key in ("dense", "sparse"):
        ts, tracks_by_key[key] = -5_000.0, []
        for _ in range(600):
            ts += rng.choice(
                [0.5, 5, 59.5, 60, 60.5]
                if key == "dense"
                else [60, 300, 300.5, 600, 9_000]
            )
            tracks_by_key[key].append((ts, rng.random() < 0.9))
    return tracks_by_key


@pytest.fixture
def points(spark, tracks):
    rows = [(key, *point) for key, track in tracks.items() for point in track]
    return create_df(spark, "key string, ts double, up boolean", rows)


def get_adjacent_times(track):
    times = [None, *(ts for ts, _ in track), None]
    return zip(times[1:-1], times[:-2], times[2:], strict=True)


def test_neighbours_are_found_across_any_number_of_slices(points, tracks):
    result = sequences.with_neighbours(points, "key").select(
        "key", "ts", "previous.ts", "next.ts"
    )
    assert_rows(
        result,
        [
            (key, *times)
            for key, track in tracks.items()
            for times in get_adjacent_times(track)
        ],
    )


@pytest.mark.parametrize("reach", [60, 1_000])
def test_adjacent_points_are_null_beyond_max_gap(points, tracks, reach):
    result = sequences.with_adjacent_points(points, "key", reach).select(
        "key", "ts", "previous.ts", "next.ts"
    )
    expected = [
        (
            key,
            ts,
            *(
                (
                    other_ts
                    if other_ts is not None and abs(other_ts - ts) <= reach
                    else None
                )
                for other_ts in adjacent_times
            ),
        )
        for key, track in tracks.items()
        for ts, *adjacent_times in get_adjacent_times(track)
    ]
    assert_rows(result, expected)


def test_run_numbering_continues_across_slices(points, tracks):
    expected = []
    for key, track in tracks.items():
        run_no, was_up = 0, False
        for (ts, previous_ts, next_ts), (_, is_up) in zip(
            get_adjacent_times(track), track, strict=True
        ):
            run_no += is_up and not (was_up and ts - previous_ts <= 300)
            expected += [(key, ts, previous_ts, next_ts, run_no)] * is_up
            was_up = is_up
    result = sequences.with_runs(points, "key", lambda point: point.up, 300)
    assert_rows(
        result.select("key", "ts", "previous.ts", "next.ts", "run_no"), expected
    )


@pytest.mark.parametrize(
    "link",
    [
        sequences.with_neighbours,
        lambda points, key: sequences.with_adjacent_points(points, key, 60),
        lambda points, key: sequences.with_runs(
            points, key, lambda point: point.ts >= 0, 300
        ),
    ],
    ids=["neighbours", "close neighbours", "runs"],
)
def test_skewed_key_is_distributed_across_partitions(spark, link):
    points = spark.range(86_400).select(
        lit("000001").alias("key"), col("id").cast("double").alias("ts")
    )
    partition_sizes = (
        link(points, "key")
        .groupBy(spark_partition_id())
        .agg(count("previous").alias("n"))
    )
    assert max(row.n for row in partition_sizes.collect()) < 86_400 / 4
