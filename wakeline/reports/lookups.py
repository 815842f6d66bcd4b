"""Single-request versions of the five serving table queries. See `requests` for the bulk versions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    first,
    lit,
    struct,
    when,
)

from wakeline.operators.lookup import Lookup
from wakeline.operators.ordering import number_rows, paginate
from wakeline.reports.emissions import daily_co2
from wakeline.reports.fleet import IDENTITY_COLUMNS
from wakeline.reports.positions import TRACK_ORDER, filter_aircraft, filter_day

AIRCRAFT_PER_PAGE = 100
POSITIONS_PER_PAGE = 1_000

DETAIL_COLUMNS = [*IDENTITY_COLUMNS, "owner", "manufacturer", "model"]

# Statistics returned for an aircraft with no observations.
DEFAULT_STATISTICS = {
    "max_altitude_baro": 0.0,
    "max_ground_speed": 0.0,
    "had_emergency": False,
}


def list_aircraft(
    aircraft: DataFrame, num_results: int = AIRCRAFT_PER_PAGE, page: int = 0
) -> DataFrame:
    """Return a page of ICAO addresses with registration and type."""
    return paginate(
        aircraft.select(*IDENTITY_COLUMNS), IDENTITY_COLUMNS, num_results, page
    )


def list_aircraft_details(
    aircraft: DataFrame, num_results: int = AIRCRAFT_PER_PAGE, page: int = 0
) -> DataFrame:
    """Return a page of aircraft as in `list_aircraft`, plus owner, manufacturer and model."""
    return paginate(aircraft.select(*DETAIL_COLUMNS), DETAIL_COLUMNS, num_results, page)


def aircraft_positions(
    positions: DataFrame,
    icao: str,
    num_results: int = POSITIONS_PER_PAGE,
    page: int = 0,
) -> DataFrame:
    """Return a page of one aircraft's positions in time order, or no rows if the aircraft is unknown."""
    return paginate(
        filter_aircraft(positions, icao).select("icao", *TRACK_ORDER),
        TRACK_ORDER,
        num_results,
        page,
    )


def aircraft_statistics(statistics: DataFrame, icao: str) -> DataFrame:
    """Return one row with an aircraft's statistics, or `DEFAULT_STATISTICS` if the aircraft is unknown."""
    values = [
        when(count("*") > 0, first(name)).otherwise(default).alias(name)
        for name, default in DEFAULT_STATISTICS.items()
    ]
    return filter_aircraft(statistics, icao).agg(lit(icao).alias("icao"), *values)


def aircraft_day(positions: DataFrame, icao: str, day: date | str) -> DataFrame:
    """Return the serving table positions used to compute an aircraft's flight hours on a UTC day.

    `row_no` numbers the rows by timestamp and id. Raises ValueError if `day` is a string not in YYYY-MM-DD format.
    """
    columns = ["icao", "ts", "lat", "lon", "altitude_baro", "ground_speed"]
    day_positions = filter_day(filter_aircraft(positions, icao), _as_date(day)).select(
        "id", *columns
    )
    return number_rows(day_positions, ["ts", "id"], is_unique=True)[0].select(
        "id", "row_no", *columns
    )


def count_positions(positions: DataFrame, icao: str, day: date) -> DataFrame:
    """Return one row with an aircraft's count of distinct position timestamps on a UTC day."""
    day_positions = filter_day(filter_aircraft(positions, icao), day)
    return day_positions.agg(
        lit(icao).alias("icao"), count_distinct("ts").alias("n_positions")
    )


def aircraft_co2(
    positions: DataFrame,
    aircraft: DataFrame,
    fuel_rates: DataFrame,
    icao: str,
    day: date | str,
) -> DataFrame:
    """Return one row with an aircraft's flight hours and CO2 on a day.

    Raises ValueError if `day` is a string not in YYYY-MM-DD format.
    """
    counts = count_positions(positions, icao, _as_date(day))
    return daily_co2(counts, filter_aircraft(aircraft, icao), fuel_rates).drop(
        "n_positions"
    )


def first_or_default(
    requests: DataFrame, results: DataFrame, defaults: Mapping[str, object]
) -> DataFrame:
    """Left join `results` to `requests` on `icao`, using `defaults` for unmatched rows.

    Nulls in a matched result are preserved.
    """
    result_structs = results.select("icao", struct(*defaults).alias("_answer"))
    default = struct(*(lit(value).alias(name) for name, value in defaults.items()))
    joined = Lookup(result_structs, ["icao"]).attach_to(requests, "left")
    return joined.withColumn("_answer", coalesce("_answer", default)).select(
        *requests.columns, "_answer.*"
    )


def _as_date(day: date | str) -> date:
    return datetime.strptime(day, "%Y-%m-%d").date() if isinstance(day, str) else day
