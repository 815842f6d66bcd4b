"""Geospatial column expressions using a spherical Earth model, in degrees and nautical miles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, lit, nanvl, radians, sin, sqrt

from wakeline.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_NM = 3440.065


def has_valid_coordinates(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Check that both coordinates are in range. Never true if either is null."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def grid_cell(degrees: ColumnOrName, cells_per_degree: float = 1) -> Column:
    """Return the grid row or column index for a coordinate."""
    return floor(as_column(degrees) * cells_per_degree).try_cast("int")


def distance_nm(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the great-circle (haversine) distance between two structs with `lat` and `lon` fields."""
    start, end = as_column(start), as_column(end)
    lat_term = sin(radians(end["lat"] - start["lat"]) / 2) ** 2
    lon_term = sin(radians(end["lon"] - start["lon"]) / 2) ** 2
    haversine = (
        lat_term + cos(radians(start["lat"])) * cos(radians(end["lat"])) * lon_term
    )
    # For antipodal points, rounding error can push the haversine just above 1, where asin returns NaN.
    return nanvl(asin(sqrt(haversine)), lit(math.pi / 2)) * (2 * EARTH_RADIUS_NM)
