"""Grid-based geospatial distance join.

The globe is divided into latitude bands of equal height, and each band into as many near-square cells as
fit, so the poles and the antimeridian need no special handling. Each target is assigned to one cell and each
probe is replicated to the few cells its search radius overlaps, so every pair is matched at most once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    ceil,
    coalesce,
    col,
    cos,
    count,
    degrees,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sequence,
    struct,
    xxhash64,
)

from wakeline.functions.geo import EARTH_RADIUS_NM, distance_nm

# With cells four radii wide, a probe is replicated to 2.25 cells on average.
_CELL_SIZE_RADII = 4

# Cells with more targets than this are salted so they can be distributed across tasks.
TARGETS_PER_SALT = 1_000

# Salt only this many of the largest cells. The limit bounds the broadcast size and never changes the result.
_MAX_SALTED_CELLS = 10_000


def find_pairs_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_nm: float,
    on: Sequence[str],
    targets_per_salt: int = TARGETS_PER_SALT,
) -> DataFrame:
    """Join probes to targets that match on the join keys `on` and are at most `radius_nm` away.

    Both sides need valid `lat` and `lon`, and `targets` is scanned twice. The result has the join keys,
    each side's remaining columns in the structs `probe` and `target`, and `distance_nm`.
    """
    radius_deg = math.degrees(radius_nm / EARTH_RADIUS_NM) * (1 + 1e-9)
    grid = _Grid(radius_deg * _CELL_SIZE_RADII)
    # A hash sorts much faster than a composite key. `_on` and the distance filter resolve any hash collisions.
    join_keys = xxhash64(*on, "_row", "_column").alias("_cell"), struct(*on).alias(
        "_on"
    )
    target_cells = grid.home_cell(targets).select(
        *join_keys, _non_key_struct(targets, on).alias("target")
    )
    probe_cells = grid.touched_cells(probes, radius_deg).select(
        *join_keys, _non_key_struct(probes, on).alias("probe")
    )
    target_cells, probe_cells = _salt_skewed_cells(
        target_cells, probe_cells, targets_per_salt
    )
    return (
        # Spark's size estimates ignore the row replication above, so force a sort-merge join to prevent a broadcast.
        probe_cells.join(target_cells.hint("merge"), ["_cell", "_on"])
        .filter(F.abs(col("probe.lat") - col("target.lat")) <= radius_deg)
        .select(
            "_on.*",
            "probe",
            "target",
            distance_nm("probe", "target").alias("distance_nm"),
        )
        .filter(col("distance_nm") <= radius_nm)
    )


class _Grid:
    def __init__(self, cell_degrees: float):
        self._height = cell_degrees
        mid_lat_rad = radians((col("_row") + 0.5) * cell_degrees)
        self._n_columns = greatest(
            floor(cos(mid_lat_rad) * (360 / cell_degrees)), lit(1)
        )

    def home_cell(self, points: DataFrame) -> DataFrame:
        with_grid_row = points.withColumn("_row", self._row(col("lat")))
        return with_grid_row.withColumn(
            "_column", pmod(self._column(col("lon")), self._n_columns)
        )

    def touched_cells(self, points: DataFrame, radius_deg: float) -> DataFrame:
        lat, lon = col("lat"), col("lon")
        # The arcsine is NaN exactly when the search circle covers a pole and therefore spans every longitude.
        lon_delta = nanvl(
            degrees(asin(math.sin(math.radians(radius_deg)) / cos(radians(lat)))),
            lit(180),
        )
        west = self._column(lon - lon_delta)
        east = least(self._column(lon + lon_delta), west + self._n_columns - 1)
        return (
            points.withColumn(
                "_row",
                explode(
                    sequence(self._row(lat - radius_deg), self._row(lat + radius_deg))
                ),
            )
            .withColumn("_column", explode(sequence(west, east)))
            .withColumn("_column", pmod("_column", self._n_columns))
        )

    def _row(self, lat: Column) -> Column:
        return floor(lat / self._height)

    def _column(self, lon: Column) -> Column:
        return floor(lon / 360 * self._n_columns)


def _non_key_struct(df: DataFrame, on: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in on))


def _salt_skewed_cells(
    targets: DataFrame, probes: DataFrame, targets_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each target to one salt bucket of its cell, and replicate each probe to all of the cell's buckets."""
    skewed_cells = broadcast(
        targets.groupBy("_cell")
        .agg(ceil(count("*") / targets_per_salt).alias("_lanes"))
        .filter(col("_lanes") > 1)
        .orderBy(desc("_lanes"), "_cell")
        .limit(_MAX_SALTED_CELLS)
    )
    n_salts = coalesce("_lanes", lit(1))

    def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted_df = df.join(skewed_cells, "_cell", "left").withColumn("_lane", salt)
        return salted_df.withColumn("_cell", xxhash64("_cell", "_lane")).select(
            *df.columns
        )

    return (
        apply_salt(targets, pmod(xxhash64("target"), n_salts)),
        apply_salt(probes, explode(sequence(lit(0), n_salts - 1))),
    )
