"""Test individual steps on small tables against hard-coded expected results."""

import pytest

from tests.support import FEBRUARY, JANUARY, MIDNIGHT, assert_rows, create_df
from wakeline import schemas
from wakeline.queries import requests, table_steps

SERVED_AIRCRAFT = [
    ("AB", "OLD", "OLD", "Old owner", "Old maker", "Old model"),
    ("cd", "KEPT", None, "Kept owner", None, None),
]
REGISTRY_ENTRIES = [
    (9, JANUARY, "AB", "N1", "C172", "Cessna", "172", "First owner", ""),
    (1, FEBRUARY, "ab", "N2", "", "Cessna", "", "Second owner", "rarely set"),
    (2, FEBRUARY, "EF", "N3", "B738", "Boeing", "737", "An airline", None),
]
POSITIONS = [
    ("late", "a", MIDNIGHT + 86_399.5),
    ("other", "A", MIDNIGHT),
    ("tied 2", "a", MIDNIGHT),
    ("untimed", "a", None),
    ("tied 1", "a", MIDNIGHT),
    ("unnamed", None, MIDNIGHT),
    ("next day", "a", MIDNIGHT + 86_400),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("by-hand")
    create_df(spark, schemas.AIRCRAFT, SERVED_AIRCRAFT).write.parquet(
        f"{path}/aircraft.parquet"
    )
    create_df(spark, schemas.REGISTRY_HISTORY, REGISTRY_ENTRIES).write.parquet(
        f"{path}/registry_history.parquet"
    )
    positions = [(*row, None, None, None, None) for row in POSITIONS]
    create_df(spark, schemas.POSITIONS, positions).write.parquet(
        f"{path}/stored_positions.parquet"
    )
    return str(path)


def test_upsert_matches_icao_case_insensitively_and_maps_operator_to_owner(
    spark, folder
):
    assert_rows(
        table_steps.upsert(spark, folder),
        [
            ("AB", "N2", None, "Second owner", "Cessna", None),
            SERVED_AIRCRAFT[1],
            ("ef", "N3", "B738", "An airline", "Boeing", "737"),
        ],
    )


def test_partial_upsert_preserves_other_columns(spark, folder):
    assert_rows(
        table_steps.upsert_columns(spark, folder),
        [
            ("AB", "N2", None, *SERVED_AIRCRAFT[0][3:]),
            SERVED_AIRCRAFT[1],
            ("ef", "N3", "B738", None, None, None),
        ],
    )


def test_sort_positions_assigns_row_numbers(spark, folder):
    expected_ids = [
        "other",
        "tied 1",
        "tied 2",
        "late",
        "next day",
        "untimed",
        "unnamed",
    ]
    assert_rows(
        table_steps.sort_positions(spark, folder).select("row_no", "id"),
        enumerate(expected_ids),
    )


def test_aircraft_day_lookup_respects_day_boundaries(spark, folder):
    result = requests.aircraft_day_lookup(spark, folder, "a", "2024-1-1")
    assert_rows(result.select("row_no", "id"), enumerate(["tied 1", "tied 2", "late"]))
    with pytest.raises(ValueError, match="day"):
        requests.aircraft_day_lookup(spark, folder, "a", "2023-02-29")
