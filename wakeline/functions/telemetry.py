"""Column expressions for interpreting aircraft telemetry fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    isnotnull,
    lit,
    substring_index,
    when,
)

from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.functions.days import utc_day
from wakeline.functions.numbers import format_plain_decimal, to_number
from wakeline.functions.text import blank_if_null

# Exclusive upper bounds of the altitude bands, in feet.
LOW_BAND_CEILING = 10_000
MIDDLE_BAND_CEILING = 30_000


def has_observation_key() -> Column:
    """Check that both observation key columns, `hex` and `ts`, are non-null."""
    return isnotnull("hex") & isnotnull("ts")


def is_emergency(status: ColumnOrName) -> Column:
    """Return true for any non-null status other than exactly 'none', including an empty string."""
    return coalesce(status, lit("none")) != "none"


def is_on_ground(alt_baro: ColumnOrName) -> Column:
    return as_column(alt_baro).eqNullSafe("ground")


def altitude_band(altitude: ColumnOrName, on_ground: ColumnOrName) -> Column:
    altitude = as_column(altitude)
    return (
        when(as_column(on_ground), "ground")
        .when(altitude < LOW_BAND_CEILING, "low")
        .when(altitude < MIDDLE_BAND_CEILING, "middle")
        .when(altitude.isNotNull(), "high")
        .otherwise("unknown")
    )


def clean_icao(address: ColumnOrName) -> Column:
    """Strip the '~' that marks an unofficial ICAO address from both ends. Return '' for null."""
    return btrim(blank_if_null(address), lit("~"))


def position_id(address: ColumnOrName, ts: ColumnOrName) -> Column:
    """The key of a position, such as '0a1b2c_1704067200.0'; null if either part is missing."""
    return concat(address, lit("_"), format_plain_decimal(ts))


def position_id_day(identifier: ColumnOrName) -> Column:
    """Return the UTC day of the timestamp in a position ID, or null if it has no valid timestamp."""
    return utc_day(to_number(substring_index(identifier, "_", -1)))
