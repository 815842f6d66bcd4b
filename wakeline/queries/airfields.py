"""Airfield and route network queries."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.reports import airfields
from wakeline.sources.dataset import Dataset


def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count take-offs and landings per airfield and hour."""
    return airfields.airfield_movements(Dataset(spark, data_dir).table("observations"))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed flights by origin and destination."""
    return airfields.route_counts(Dataset(spark, data_dir).table("observations"))


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields as connected components of locations where aircraft are on the ground."""
    return airfields.discover_airfields(Dataset(spark, data_dir).table("observations"))


def airfield_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airfields by centrality in the flight network."""
    return airfields.airfield_rank(Dataset(spark, data_dir).table("observations"))


def route_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of flights needed to reach each airfield from the busiest one."""
    return airfields.route_hops(Dataset(spark, data_dir).table("observations"))
