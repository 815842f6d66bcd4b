"""Column expressions that estimate flight hours from position counts and CO2 emissions from flight hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from wakeline.functions.columns import ColumnOrName, as_column
from wakeline.functions.days import HOUR_SECONDS
from wakeline.functions.file_names import SNAPSHOT_SECONDS
from wakeline.functions.numbers import round_hundredths

# Conversion factors from gallons of jet fuel to US short tons of CO2.
FUEL_KG_PER_GALLON = 3.04
CO2_KG_PER_FUEL_KG = 3.15
KG_PER_SHORT_TON = 907.185


def exact_hours(n_positions: ColumnOrName) -> Column:
    """Return unrounded observed hours, counting one snapshot interval per position."""
    return as_column(n_positions).cast("double") * SNAPSHOT_SECONDS / HOUR_SECONDS


def exact_co2(hours: ColumnOrName, gallons_per_hour: ColumnOrName) -> Column:
    """Return unrounded CO2 emissions in short tons, or null unless both inputs are positive."""
    hours = as_column(hours)
    gallons_per_hour = as_column(gallons_per_hour)
    # Combining the factors into one constant would change the last floating-point bit and some rounded results.
    tons = (
        hours
        * gallons_per_hour
        * FUEL_KG_PER_GALLON
        * CO2_KG_PER_FUEL_KG
        / KG_PER_SHORT_TON
    )
    return when((hours > 0) & (gallons_per_hour > 0), tons)


def hours_flown(n_positions: ColumnOrName) -> Column:
    """Return flight hours rounded to two decimals for reporting."""
    return round_hundredths(exact_hours(n_positions))


def co2_tons(hours: ColumnOrName, gallons_per_hour: ColumnOrName) -> Column:
    """Return CO2 rounded to two decimals. Pass the result of `hours_flown` so the reported figures agree."""
    return round_hundredths(exact_co2(hours, gallons_per_hour))
