"""Queries over aircraft tracks and in-flight events."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.summaries import build_density_tiles
from wakeline.reports import flights, positions, tracks, traffic, transmitters
from wakeline.sources.dataset import Dataset
from wakeline.sources.lake import Lake


def flight_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled map markers for each snapshot."""
    return positions.flight_map_markers(Dataset(spark, data_dir).table("observations"))


def last_known_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known position of each aircraft."""
    return positions.last_known_positions(
        Dataset(spark, data_dir).table("observations")
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's flight legs with times, maximum altitude and callsign."""
    return flights.flight_legs(Dataset(spark, data_dir).table("observations"))


def emergency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end time of each emergency and whether it was cleared."""
    return flights.emergency_episodes(Dataset(spark, data_dir).table("observations"))


def distance_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tracked distance per aircraft and day."""
    return tracks.distance_flown(Dataset(spark, data_dir).table("observations"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect physically impossible jumps in aircraft positions."""
    return tracks.position_jumps(Dataset(spark, data_dir).table("observations"))


def resample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every track to a common five-second grid."""
    return tracks.resample_tracks(Dataset(spark, data_dir).table("observations"))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed to render it."""
    return tracks.simplify_tracks(Dataset(spark, data_dir).table("observations"))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft that came within three miles and 1,000 feet of each other."""
    return traffic.close_encounters(Dataset(spark, data_dir).table("observations"))


def traffic_density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily traffic heat map tiles at four zoom levels."""
    return build_density_tiles(
        Dataset(spark, data_dir).table("observations"), Lake.scratch(spark)
    )


def split_shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split shared ICAO addresses and compute daily position counts and hours per physical transmitter."""
    return transmitters.split_shared_addresses(
        Dataset(spark, data_dir).table("observations")
    )
