import math
import random
from datetime import date
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit, struct

from tests import by_hand
from tests.support import FEBRUARY, JANUARY, MARCH, MIDNIGHT, create_df
from wakeline.functions import (
    days,
    emissions,
    file_names,
    geo,
    links,
    numbers,
    telemetry,
)


@pytest.fixture
def apply(spark):
    """Return a function that evaluates an expression on column `x` and maps each input to its result."""

    def evaluate(expr, data_type, inputs):
        return dict(
            create_df(spark, f"x {data_type}", [(value,) for value in inputs])
            .select("x", expr)
            .collect()
        )

    return evaluate


def test_hours_and_co2_match_python_rounding_for_all_daily_counts(spark):
    hours_df = spark.range(17_281).withColumn("hours", emissions.hours_flown("id"))
    for count, hours, co2 in hours_df.withColumn(
        "co2", emissions.co2_tons("hours", lit(850.0))
    ).collect():
        assert hours == round(count * 5 / 3600, 2)
        assert co2 == (round(hours * 850 * 3.04 * 3.15 / 907.185, 2) if hours else None)


def test_rounding_uses_exact_float_value_for_near_ties(apply):
    values = [n / 1000 for n in range(0, 3_000, 5)] + [1e15 + 0.125, 1e300]
    assert apply(numbers.round_hundredths("x"), "double", values) == {
        value: round(value, 2) for value in values
    }


def test_co2_is_null_unless_fuel_rate_is_positive(apply):
    expected = {503.0: 5.31, 0.0: None, -5.0: None, None: None}
    assert apply(emissions.co2_tons(lit(1.0), "x"), "double", expected) == expected


def test_to_number_parses_only_finite_decimals(apply):
    expected = {
        "-300": -300,
        " 3500 ": 3500,
        "1.2e4": 12_000,
        "+.5": 0.5,
        "7.": 7,
        "1e308": 1e308,
    }
    expected |= dict.fromkeys(
        [
            "ground",
            "nan",
            "inf",
            "1e999",
            "900d",
            "1f",
            "0x10",
            "1 2",
            "5\n",
            ".",
            "",
            None,
        ]
    )
    assert apply(numbers.to_number("x"), "string", expected) == expected


def test_numbers_pass_through_and_nan_becomes_null(spark):
    input_df = create_df(spark, "x double", [(1.25e-7,), (math.nan,), (math.inf,)])
    converted = input_df.select(
        numbers.to_number("x"), numbers.null_if_nan("x")
    ).collect()
    assert converted == [(1.25e-7, 1.25e-7), (None, None), (None, math.inf)]


def test_position_id_formats_timestamps_like_python(apply):
    rng = random.Random(1)
    timestamps = [
        MIDNIGHT,
        0.5,
        -5.25,
        *(round(MIDNIGHT + rng.random() * 1e7, n % 8) for n in range(2_000)),
    ]
    expected = {ts: f"0a1b2c_{ts!r}" for ts in timestamps} | {
        None: None,
        1e-7: "0a1b2c_0.0000001",
    }
    assert (
        apply(telemetry.position_id(lit("0a1b2c"), "x"), "double", expected) == expected
    )


def test_extracts_day_from_position_id(apply):
    expected = {
        "a_b_1704067199.5": date(2023, 12, 31),
        "_1704067200.0": JANUARY,
        "legacy": None,
    }
    assert apply(telemetry.position_id_day("x"), "string", expected) == expected


def test_status_is_emergency_unless_null_or_none(apply):
    expected = {None: False, "none": False, "None": True, "": True, "general": True}
    assert apply(telemetry.is_emergency("x"), "string", expected) == expected


def test_clean_icao_strips_only_leading_and_trailing_tildes(apply):
    expected = {"~~a~b~": "a~b", "~": "", None: "", "AB": "AB"}
    assert apply(telemetry.clean_icao("x"), "string", expected) == expected


def test_days_change_at_utc_midnight(apply):
    expected = {
        MIDNIGHT - 0.001: date(2023, 12, 31),
        MIDNIGHT: JANUARY,
        -0.5: date(1969, 12, 31),
    }
    expected |= {MIDNIGHT * 1000: None, -1e300: None}
    assert apply(days.utc_day("x"), "double", expected) == expected


def test_parse_day_accepts_unpadded_dates_and_returns_null_for_invalid_dates(apply):
    expected = {"2024-1-1": JANUARY, "2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2023-02-29", "20240101", " 2024-01-01", "2024-01", "0000-01-01", "", None]
    )
    assert apply(days.parse_day("x"), "string", expected) == expected


def test_source_days_returns_first_day_of_each_overlapping_month():
    assert days.source_days(date(2023, 12, 31), date(2024, 2, 1)) == [
        date(2023, 12, 1),
        JANUARY,
        FEBRUARY,
    ]
    with pytest.raises(ValueError, match="empty"):
        days.source_days(MARCH, JANUARY)


def test_slots_and_file_names_round_trip(spark, apply):
    slots_df = spark.range(file_names.SLOTS_PER_DAY)
    assert slots_df.filter(
        ~file_names.file_name_to_slot(file_names.slot_to_file_name("id")).eqNullSafe(
            col("id")
        )
    ).isEmpty()
    expected = {"235955Z.json.gz": 17_279} | dict.fromkeys(
        ["000003Z.json.gz", "240000Z.json.gz", "000000z.json.gz"]
    )
    assert apply(file_names.file_name_to_slot("x"), "string", expected) == expected


@pytest.mark.parametrize(
    "page",
    ["https://a.example/a/b/", "https://a.example/a/b?q=/x#f", "http://a.example"],
)
def test_resolve_url_matches_urljoin(apply, page):
    hrefs = [
        "f",
        "./f",
        "../f",
        "../../../f",
        "/f",
        "//other.example/f",
        "https://x.example/f",
        "c/./../f",
        "..",
    ]
    hrefs += ["?f", "#f", ".f", "f?next=/../g", "c/."]
    assert apply(links.resolve_url(lit(page), "x"), "string", hrefs) == {
        href: urljoin(page, href) for href in hrefs
    }


def test_character_references_are_decoded_once(apply):
    expected = {
        "a&#90;&#x5a;": "aZZ",
        "&amp;amp;": "&amp;",
        "&eacute;": "é",
        "?a&copy=1": "?a&copy=1",
        None: None,
    }
    assert apply(links.unescape_attribute("x"), "string", expected) == expected


def test_extracts_all_hrefs_from_full_day_index_page(apply):
    page = f"<p title='{'x' * 200_000}'>" + "".join(
        f'<a class=f href="{n}">{n}</a>' for n in range(17_280)
    )
    assert apply(links.anchor_hrefs("x"), "string", [page])[page] == [
        str(n) for n in range(17_280)
    ]


@pytest.mark.parametrize(
    "a, b",
    [((0, 179.9), (0, -179.9)), ((89.9, 0), (89.9, 180)), ((10, 20), (-10, -160))],
)
def test_great_circle_distance_handles_antimeridian_pole_and_antipodes(spark, a, b):
    start, end = (
        struct(lit(lat).alias("lat"), lit(lon).alias("lon")) for lat, lon in (a, b)
    )
    assert spark.range(1).select(geo.distance_nm(start, end)).first()[
        0
    ] == pytest.approx(by_hand.distance_nm(a, b))
