"""Infer airfields and the routes between them from on-ground position reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    stack,
    when,
)

from wakeline.functions.days import DAY_SECONDS, utc_day, utc_hour
from wakeline.functions.geo import grid_cell, has_valid_coordinates
from wakeline.functions.telemetry import is_on_ground
from wakeline.operators.components import connected_components
from wakeline.operators.lookup import Lookup
from wakeline.operators.networks import hop_counts, page_rank
from wakeline.operators.ordering import exact_median
from wakeline.operators.sequences import with_adjacent_points, with_neighbours
from wakeline.reports.fleet import select_with_icao
from wakeline.reports.flights import MAX_CONTACT_GAP_SECONDS, altitude_points
from wakeline.reports.positions import select_keyed_reports
from wakeline.scratch import materialize

# Routes treat a quarter-degree cell as one airfield. Airfield discovery uses a finer grid to find boundaries.
AIRFIELD_CELLS_PER_DEGREE = 4
OUTLINE_CELLS_PER_DEGREE = 100

# Minimum and maximum time between two ground reports for the pair to count as one flight.
FLIGHT_DURATION_RANGE_SECONDS = (300, DAY_SECONDS)

# A cell ID encodes row and column as one integer that sorts by row, then by column.
_ID_BASE = 2**20

# (north, east) offsets for a cell and half of its neighbours. Edges are undirected, so this covers the other half.
_FORWARD_NEIGHBOUR_OFFSETS = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


def airfield_movements(observations: DataFrame) -> DataFrame:
    """Count take-offs and landings per airfield cell and UTC hour, using each movement's on-ground point."""
    is_takeoff = isnotnull("next.altitude")
    is_landing = isnotnull("previous.altitude")
    cell = when(has_valid_coordinates(), _cell_id(AIRFIELD_CELLS_PER_DEGREE)).alias(
        "cell"
    )
    return (
        with_adjacent_points(
            altitude_points(observations, cell), "icao", MAX_CONTACT_GAP_SECONDS
        )
        .filter(isnull("altitude") & isnotnull("cell") & (is_takeoff | is_landing))
        .groupBy(
            *_cell_coordinate_columns("cell"),
            utc_day("ts").alias("event_day"),
            utc_hour("ts").alias("utc_hour"),
        )
        .agg(
            count_if(is_takeoff).alias("n_takeoffs"),
            count_if(is_landing).alias("n_landings"),
            count_distinct("icao").alias("n_aircraft"),
        )
    )


def route_counts(observations: DataFrame) -> DataFrame:
    """Compute the flight count, distinct aircraft count and median duration per origin-destination pair."""
    route_keys = ["src", "dst"]
    flights = materialize(_extract_flights(observations), "flights")
    counts = flights.groupBy(*route_keys).agg(
        count("*").alias("n_flights"), count_distinct("icao").alias("n_aircraft")
    )
    return counts.join(exact_median(flights, route_keys, "seconds"), route_keys).select(
        *_cell_coordinate_columns("src", "from"),
        *_cell_coordinate_columns("dst", "to"),
        "n_flights",
        "n_aircraft",
        col("median").alias("median_seconds"),
    )


def airfield_rank(observations: DataFrame) -> DataFrame:
    """Compute each airfield's departure count, arrival count and PageRank in the graph of observed flights."""
    routes = _build_route_edges(observations)
    endpoints = stack(lit(2), "src", lit(1), "dst", lit(0)).alias("node", "departs")
    traffic = (
        routes.select("weight", endpoints)
        .groupBy("node")
        .agg(
            F.sum(col("weight") * col("departs")).alias("n_departures"),
            F.sum(col("weight") * (1 - col("departs"))).alias("n_arrivals"),
        )
    )
    return traffic.join(page_rank(routes), "node").select(
        *_cell_coordinate_columns("node"), "n_departures", "n_arrivals", "score"
    )


def route_hops(observations: DataFrame) -> DataFrame:
    """Return the minimum hop count to each airfield from the one with the most departures, or null if unreachable."""
    routes = _build_route_edges(observations)
    departures = routes.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("n_departures")
    )
    hub = departures.orderBy(desc("n_departures"), "node").limit(1)
    return hop_counts(routes, hub).select(*_cell_coordinate_columns("node"), "hops")


def discover_airfields(observations: DataFrame) -> DataFrame:
    """Find connected components of fine-grid cells with ground reports, each identified by its minimum cell."""
    visits = (
        select_with_icao(
            _filter_ground_reports(observations),
            "obs_id",
            _cell_id(OUTLINE_CELLS_PER_DEGREE).alias("cell"),
        )
        .groupBy(_neighbour_cell_id("cell", 0, 0).alias("node"), "icao")
        .agg(count_distinct("obs_id").alias("n_reports"))
    )
    visits = materialize(visits, "ground-visits")
    cells = visits.select(col("node").alias("a")).distinct()
    neighbours = explode(
        array(
            *(
                _neighbour_cell_id("a", north, east)
                for north, east in _FORWARD_NEIGHBOUR_OFFSETS
            )
        )
    )
    edges = cells.withColumn("b", neighbours).join(cells.toDF("b"), "b", "left_semi")
    return (
        Lookup(connected_components(edges), ["node"])
        .attach_to(visits)
        .groupBy("component")
        .agg(
            F.min("node").alias("least"),
            count_distinct("node").alias("n_cells"),
            F.sum("n_reports").alias("n_reports"),
            count_distinct("icao").alias("n_aircraft"),
        )
        .select(
            *_cell_coordinate_columns("least"), "n_cells", "n_reports", "n_aircraft"
        )
    )


def _filter_ground_reports(observations: DataFrame) -> DataFrame:
    return observations.filter(is_on_ground("alt_baro") & has_valid_coordinates())


def _extract_flights(observations: DataFrame) -> DataFrame:
    """Extract flights as pairs of consecutive ground reports from one aircraft at different airfields."""
    cell = _cell_id(AIRFIELD_CELLS_PER_DEGREE).alias("cell")
    # Among reports with the same timestamp, only the first can end a flight and only the last can start one.
    ground_points = (
        select_keyed_reports(_filter_ground_reports(observations), "obs_id", cell)
        .groupBy("icao", "ts")
        .agg(
            min_by("cell", "obs_id").alias("dst"), max_by("cell", "obs_id").alias("src")
        )
    )
    return (
        with_neighbours(ground_points, "icao")
        .select(
            "icao",
            "previous.src",
            "dst",
            (col("ts") - col("previous.ts")).alias("seconds"),
        )
        .filter(
            (col("src") != col("dst"))
            & col("seconds").between(*FLIGHT_DURATION_RANGE_SECONDS)
        )
    )


def _build_route_edges(observations: DataFrame) -> DataFrame:
    return materialize(
        _extract_flights(observations)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight")),
        "routes",
    )


def _cell_id(cells_per_degree: int) -> Column:
    return _encode_cell_id(
        grid_cell("lat", cells_per_degree), grid_cell("lon", cells_per_degree)
    )


def _encode_cell_id(row: Column, column: Column) -> Column:
    return row.cast("bigint") * _ID_BASE + (column + _ID_BASE // 2)


def _decode_cell_id(cell: str) -> tuple[Column, Column]:
    return floor(col(cell) / _ID_BASE).cast("int"), (
        pmod(cell, _ID_BASE) - _ID_BASE // 2
    ).cast("int")


def _cell_coordinate_columns(cell: str, prefix: str = "cell") -> list[Column]:
    row, column = _decode_cell_id(cell)
    return [row.alias(f"{prefix}_lat"), column.alias(f"{prefix}_lon")]


def _neighbour_cell_id(cell: str, north: int, east: int) -> Column:
    """Return the ID of the outline grid cell at the given offset, wrapping at the antimeridian."""
    row, column = _decode_cell_id(cell)
    half_grid_width = 180 * OUTLINE_CELLS_PER_DEGREE
    return _encode_cell_id(
        row + north,
        pmod(column + (east + half_grid_width), 2 * half_grid_width) - half_grid_width,
    )
