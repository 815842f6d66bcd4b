import pytest

from tests.by_hand import group_by_key
from tests.support import MIDNIGHT, assert_rows, create_df, create_observations_df
from wakeline import schemas
from wakeline.reports import transmitters


def make_track(icao, feed, lat, lon, knots, steps, aircraft_type=None):
    """Generate position reports for a transmitter moving north at a constant speed."""
    return [
        {
            "hex": icao,
            "feed": feed,
            "t": aircraft_type,
            "ts": MIDNIGHT + 5 * step,
            "lat": lat + knots * 5 * step / 3600 / 60,
            "lon": lon,
            "gs": str(knots),
        }
        for step in steps
    ]


GROUND_TRUTH = {
    "jet with a hole": make_track(
        "twin", "north", 40.0, 8.0, 450, [*range(360), *range(600, 960)], "B738"
    ),
    "piston on the same feed": make_track(
        "twin", "north", 40.5, 9.5, 100, range(720), "C172"
    ),
    "beacon": make_track(
        "000001", "north", 40.0, 179.99, 0, [*range(50), *range(5_000, 5_050)]
    ),
    "other beacon": make_track("000001", "south", -10.0, 20.0, 0, range(50)),
    "beacon in the first one's silence": make_track(
        "000001", "west", 41.0, 179.0, 0, range(2_000, 2_050)
    ),
    "lone aircraft": make_track(
        "lone", "north", 50.0, 8.0, 450, [*range(100), *range(2_000, 2_100)], "C172"
    ),
}
GROUND_TRUTH["lone aircraft"][50]["lat"] = -70.0
GROUND_TRUTH["other beacon"][10]["lon"] = 100.0
GROUND_TRUTH["other beacon"][20]["lat"] = None


@pytest.fixture
def reports(spark):
    return create_observations_df(
        spark, [report for track in GROUND_TRUTH.values() for report in track]
    )


def test_assigns_each_report_to_correct_transmitter(reports):
    true_labels = [name for name, track in GROUND_TRUTH.items() for _ in track]
    assigned_rows = transmitters.assign_transmitters(reports).collect()
    label_groups = group_by_key(
        (row.transmitter, true_labels[row.obs_id]) for row in assigned_rows
    )
    assert sorted(label_groups.values()) == sorted(
        [name] * len(track) for name, track in GROUND_TRUTH.items()
    )
    assert {row.icao for row in assigned_rows if row.is_shared} == {"twin", "000001"}


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("first_steps", [(), (30, 200)])
def test_links_segments_across_any_gap_regardless_of_search_steps(
    spark, monkeypatch, first_steps
):
    monkeypatch.setattr(
        transmitters,
        "SEARCH_STEPS_NM",
        (*first_steps, transmitters.SEARCH_STEPS_NM[-1]),
    )
    segments = [range(20), range(60, 80), range(300, 320), range(2_500, 2_520)]
    tracks = [
        make_track(
            "twin",
            "north",
            -20.0,
            8.0,
            450,
            [step for segment in segments for step in segment],
        ),
        make_track("twin", "north", -22.0, 9.0, 450, [*range(30), *range(290, 330)]),
        make_track("twin", "south", 60.0, -170.0, 100, [*range(25), *range(70, 95)]),
        make_track("twin", "north", -20.0, 7.0, 450, [*range(30), *range(290, 330)]),
    ]
    assigned_df = transmitters.assign_transmitters(
        create_observations_df(spark, [row for track in tracks for row in track])
    )
    expected = [("twin/0", 80), ("twin/80", 70), ("twin/150", 50), ("twin/200", 70)]
    assert_rows(assigned_df.groupBy("transmitter").count(), expected)


def test_callsigns_split_same_runway_departures_but_not_aircraft_changing_callsign(
    spark,
):
    def make_callsign_track(callsign, *args):
        return [report | {"flight": callsign} for report in make_track(*args)]

    first = make_callsign_track("ONE ", "twin", "north", 0, 8.0, 150, range(60))
    second = make_callsign_track("TWO", "twin", "north", 0, 8.01, 90, range(50))
    first[7]["flight"], second[9]["lat"] = "@@@@@@@@", None
    renamed = make_callsign_track("OLD", "lone", "north", 9, 8.0, 200, range(27))
    renamed += make_callsign_track("NEW", "lone", "north", 9, 8.0, 200, range(27, 40))
    assigned_df = transmitters.assign_transmitters(
        create_observations_df(spark, [*second, *first, *renamed])
    )
    # The report with the corrupt callsign shares a grid cell with both aircraft, so it may be assigned to either.
    counts_df = assigned_df.filter("obs_id <> 57").groupBy("transmitter").count()
    assert_rows(counts_df, [("twin/0", 50), ("twin/50", 59), ("lone", 40)])


def test_co2_uses_per_transmitter_fuel_rate_for_shared_address(spark, reports):
    aircraft_df = create_df(
        spark,
        schemas.AIRCRAFT,
        [{"icao": icao, "type": "B738"} for icao in ("twin", "lone")],
    )
    rates_df = create_df(
        spark,
        schemas.FUEL_RATES,
        [("B738", "", 850.0, "", ""), ("C172", "", 9.0, "", "")],
    )
    co2_df = transmitters.transmitter_co2(reports, aircraft_df, rates_df).dropna(
        subset="co2"
    )
    assert_rows(
        co2_df.select("icao", "type", "hours_flown", "co2"),
        [
            ("twin", "B738", 1.0, 8.97),
            ("twin", "C172", 1.0, 0.1),
            ("lone", "B738", 0.28, 2.51),
        ],
    )
