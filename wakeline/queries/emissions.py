"""Queries for flight hours and CO2 emissions."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.reports import emissions, flights, transmitters
from wakeline.sources.dataset import Dataset

_INPUT_TABLES = ("observations", "aircraft", "fuel_rates")


def fleet_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flight hours and CO2 for each observed aircraft."""
    return emissions.fleet_co2(*Dataset(spark, data_dir).tables(*_INPUT_TABLES))


def co2_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily flight hours and CO2 by each aircraft's owner or operator as of that day."""
    return emissions.co2_by_owner(
        *Dataset(spark, data_dir).tables(*_INPUT_TABLES, "registry_history")
    )


def co2_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flight hours and CO2 by day, fuel category and type, with subtotals and a grand total."""
    return emissions.co2_rollup(*Dataset(spark, data_dir).tables(*_INPUT_TABLES))


def top_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten aircraft by CO2 per fuel category and day."""
    return emissions.top_emitters(*Dataset(spark, data_dir).tables(*_INPUT_TABLES))


def co2_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily CO2 by one-degree grid cell and altitude band."""
    return emissions.co2_by_cell(*Dataset(spark, data_dir).tables(*_INPUT_TABLES))


def fuel_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing aircraft types and fuel rates that leave flight time without a CO2 estimate."""
    return emissions.fuel_rate_gaps(*Dataset(spark, data_dir).tables(*_INPUT_TABLES))


def co2_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CO2 estimates that change when aircraft types are corrected from the registry."""
    return emissions.co2_restatement(
        *Dataset(spark, data_dir).tables(*_INPUT_TABLES, "registry_history")
    )


def airborne_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual airborne time and the associated CO2."""
    return flights.airborne_hours(*Dataset(spark, data_dir).tables(*_INPUT_TABLES))


def leg_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours and CO2 per flight leg, including gaps in feed coverage."""
    return flights.leg_co2(*Dataset(spark, data_dir).tables(*_INPUT_TABLES))


def transmitter_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hours and CO2 per physical transmitter, separating those that share an ICAO address."""
    return transmitters.transmitter_co2(
        *Dataset(spark, data_dir).tables(*_INPUT_TABLES)
    )
