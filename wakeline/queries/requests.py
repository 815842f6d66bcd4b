"""Queries that serve API requests in one batch per endpoint, plus a single-aircraft lookup."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.requests import serve_requests
from wakeline.reports import lookups, requests
from wakeline.sources.dataset import Dataset
from wakeline.sources.lake import Lake


def list_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pages of observed aircraft with registration and type."""
    return _serve_endpoint(spark, data_dir, "list")


def list_aircraft_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pages of observed aircraft with owner, manufacturer and model."""
    return _serve_endpoint(spark, data_dir, "details")


def aircraft_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pages of positions for individual aircraft."""
    return _serve_endpoint(spark, data_dir, "positions")


def aircraft_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum altitude, maximum speed and emergency flag for each requested aircraft."""
    return _serve_endpoint(spark, data_dir, "stats")


def aircraft_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight hours and CO2 for each requested aircraft and day."""
    return _serve_endpoint(spark, data_dir, "co2")


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected requests across all endpoints with their rejection reasons."""
    return requests.rejected_requests(Dataset(spark, data_dir).table("api_requests"))


def aircraft_day_lookup(
    spark: SparkSession, data_dir: str, icao: str = "000001", day: str = "2023-12-01"
) -> DataFrame:
    """Return, in order, the stored positions used to compute one aircraft's flight hours and CO2 for a UTC day."""
    return lookups.aircraft_day(
        Dataset(spark, data_dir).table("stored_positions"), icao, day
    )


def _serve_endpoint(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return serve_requests(
        data.table("api_requests"), endpoint, data, Lake.scratch(spark)
    )
