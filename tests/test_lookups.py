import pytest

from tests.support import MIDNIGHT, assert_rows, create_df
from wakeline import schemas
from wakeline.reports import lookups

AIRCRAFT = [
    ("c3", "G-CCCC", "A320", None, "Airbus", "A320"),
    ("a1", "N-AAAA", "GLF6", "Acme", "Gulfstream", "G650"),
    ("b2", "D-BBBB", "B738", None, "Boeing", "737-800"),
]


@pytest.fixture
def aircraft(spark):
    return create_df(spark, schemas.AIRCRAFT, AIRCRAFT)


@pytest.fixture
def positions(spark):
    rows = [
        (icao, MIDNIGHT + 5.0 * step) for icao in ("a1", "c3") for step in range(720)
    ]
    rows += [("a1", MIDNIGHT - 0.5), ("a1", MIDNIGHT + 86_400), ("b2", MIDNIGHT)]
    return create_df(
        spark, schemas.POSITIONS, [{"icao": icao, "ts": ts} for icao, ts in rows]
    )


@pytest.mark.parametrize("page, expected", [(0, ["a1", "b2"]), (1, ["c3"]), (5, [])])
def test_aircraft_are_paginated_in_icao_order(aircraft, page, expected):
    assert [
        row.icao for row in lookups.list_aircraft(aircraft, 2, page).collect()
    ] == expected
    assert (
        lookups.list_aircraft_details(aircraft, 2, page).collect()
        == sorted(AIRCRAFT)[2 * page : 2 * page + 2]
    )


def test_positions_are_sorted_by_timestamp(positions):
    assert [
        row.ts - MIDNIGHT
        for row in lookups.aircraft_positions(positions, "a1", 3).collect()
    ] == [-0.5, 0, 5]
    assert lookups.aircraft_positions(positions, "A1").isEmpty()


def test_statistics_preserve_nulls_and_use_defaults_for_unknown_aircraft(spark):
    statistics_df = create_df(spark, schemas.STATISTICS, [("a1", None, 12.0, True)])
    assert_rows(
        lookups.aircraft_statistics(statistics_df, "a1"), [("a1", None, 12.0, True)]
    )
    assert_rows(
        lookups.aircraft_statistics(statistics_df, "zz"), [("zz", 0.0, 0.0, False)]
    )


@pytest.mark.parametrize(
    "icao, day, hours, co2",
    [
        ("a1", "2024-1-1", 1.0, 5.31),
        ("a1", "2024-01-05", 0.0, None),
        ("b2", "2024-01-01", 0.0, None),
        ("c3", "2024-01-01", 1.0, None),
        ("zz", "2024-01-01", 0.0, None),
    ],
)
def test_co2_always_returns_one_row(spark, positions, aircraft, icao, day, hours, co2):
    rates_df = create_df(
        spark,
        schemas.FUEL_RATES,
        [("GLF6", "", 503.0, "", ""), ("B738", "", 850.0, "", "")],
    )
    assert_rows(
        lookups.aircraft_co2(positions, aircraft, rates_df, icao, day),
        [(icao, hours, co2)],
    )


@pytest.mark.parametrize("day", ["20240101", "2024-02-30"])
def test_co2_rejects_invalid_date(positions, aircraft, day):
    with pytest.raises(ValueError):
        lookups.aircraft_co2(positions, aircraft, aircraft, "a1", day)
