import random

import pytest

from tests import by_hand
from tests.support import assert_rows, create_df
from wakeline.operators.proximity import TARGETS_PER_SALT, find_pairs_within_radius
from wakeline.operators.simplify import POINTS_PER_PIECE, simplify_lines

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize(
    "radius, lane_size", [(3, TARGETS_PER_SALT), (10, 4), (2_000, 30)]
)
def test_distance_join_finds_each_pair_once(spark, radius, lane_size):
    rng = random.Random(4)
    centres = [(0, 0), (47, 8), (-33, 180), (75, -180), (89.95, None), (-90, None)]
    rows = []
    for point_id in range(360):
        lat, lon = centres[point_id % len(centres)]
        lon = (
            rng.uniform(-180, 180)
            if lon is None
            else (lon + rng.uniform(-0.2, 0.2) + 180) % 360 - 180
        )
        rows.append(
            (
                point_id,
                rng.randrange(2),
                max(-90.0, min(90.0, lat + rng.uniform(-0.15, 0.15))),
                lon,
            )
        )
    rows += [(360, 0, -33.0, 180.0), (361, 0, -33.0, -180.0)]
    points_df = create_df(spark, "id int, period int, lat double, lon double", rows)
    pairs_df = find_pairs_within_radius(
        points_df, points_df, radius, ["period"], lane_size
    ).select("probe.id", "target.id")
    candidate_pairs = [(a, b) for a in rows for b in rows if a[1] == b[1]]
    assert_rows(
        pairs_df,
        [
            (a[0], b[0])
            for a, b in candidate_pairs
            if by_hand.distance_nm(a[2:], b[2:]) <= radius
        ],
    )


@pytest.mark.parametrize("points_per_piece", [POINTS_PER_PIECE, 100])
def test_line_simplification_is_independent_of_chunk_size(spark, points_per_piece):
    rng = random.Random(5)
    random_walk = [(0.0, 0.0)]
    for _ in range(400):
        random_walk.append(
            (
                random_walk[-1][0] + rng.uniform(-0.5, 1),
                random_walk[-1][1] + rng.uniform(-1, 1),
            )
        )
    lines = {
        "walk": random_walk,
        "loop": [*random_walk[:150], random_walk[0]],
        "straight": [(n * 1.0, n * 2.0) for n in range(200)],
        "plateau": [(0.0, 0.0), *((n * 1.0, 5.0) for n in range(1, 120)), (120.0, 0.0)],
        "parked": [(1.0, 1.0)] * 130,
        "pair": random_walk[:2],
        "single": random_walk[:1],
        **{
            f"short {start}": random_walk[start : start + 9]
            for start in range(0, 400, 10)
        },
    }
    rows = [
        (name, float(ts), lon, lat)
        for name, line in lines.items()
        for ts, (lon, lat) in enumerate(line)
    ]
    points_df = create_df(
        spark,
        "name string, ts double, lon double, lat double",
        rng.sample(rows, len(rows)),
    )
    assert_rows(
        simplify_lines(points_df, ["name"], 0.6, points_per_piece),
        [
            (name, float(ts), *line[ts])
            for name, line in lines.items()
            for ts in by_hand.douglas_peucker(line, 0.6)
        ],
    )
