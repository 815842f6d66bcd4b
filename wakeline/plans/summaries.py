"""Materialized aggregates of observations. Each job returns the full contents of its updated table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.reports import fleet, sketches, traffic
from wakeline.sources.lake import Lake
from wakeline.sources.sinks import write_if_absent
from wakeline.sources.table import TableSpec

DAILY_STATISTICS = TableSpec("gold/daily_statistics", by="event_day")
BATCH_STATISTICS = TableSpec("gold/batch_statistics", by="batch_day")
ALL_TIME_STATISTICS = TableSpec("gold/all_time_statistics")
DENSITY_TILES = TableSpec("gold/density_tiles", by="event_day", then_by="zoom")
AIRCRAFT_SKETCHES = TableSpec("gold/aircraft_sketches", by="batch_day")
SEEN_ADDRESS_FILTER = TableSpec("gold/seen_address_filter")


def build_daily_statistics(observations: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the statistics partitions for the days present in `observations`."""
    return _replace_days(lake, DAILY_STATISTICS, fleet.daily_statistics(observations))


def build_density_tiles(observations: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the heat map tiles for the days present in `observations`."""
    return _replace_days(
        lake, DENSITY_TILES, traffic.traffic_density_tiles(observations)
    )


def build_aircraft_sketches(observations: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the distinct-aircraft sketches for the batches present in `observations`."""
    return _replace_days(
        lake, AIRCRAFT_SKETCHES, sketches.aircraft_sketches(observations)
    )


def build_seen_address_filter(observations: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild the Bloom filter of observed ICAO addresses."""
    return _overwrite(
        lake, SEEN_ADDRESS_FILTER, sketches.seen_address_filter(observations)
    )


def merge_statistics(observations: DataFrame, lake: Lake) -> DataFrame:
    """Write statistics for new batches, then merge all stored batches into all-time statistics."""
    batch_statistics = lake.open(BATCH_STATISTICS)
    write_if_absent(batch_statistics, fleet.aircraft_stats(observations, "batch_day"))
    return _overwrite(
        lake, ALL_TIME_STATISTICS, fleet.merge_stats(batch_statistics.read())
    )


def _replace_days(lake: Lake, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = lake.open(spec)
    table.replace_days(df)
    return table.read()


def _overwrite(lake: Lake, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = lake.open(spec)
    table.overwrite(df)
    return table.read()
