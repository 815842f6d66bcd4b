"""Queries over the aircraft registry and its history."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.aircraft import build_aircraft_details
from wakeline.plans.registry import audit_registry_lines, build_registry_versions
from wakeline.reports import airframes, registry
from wakeline.sources.dataset import Dataset
from wakeline.sources.lake import Lake


def registry_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry lines skipped or superseded during a load, with the reason for each."""
    return audit_registry_lines(
        Dataset(spark, data_dir).documents("registry_lines"), Lake.scratch(spark)
    )


def latest_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each aircraft in the registry history."""
    return registry.latest_registry(Dataset(spark, data_dir).table("registry_history"))


def enrich_seen_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich observed aircraft with owner, manufacturer and model from the registry."""
    observations, history = Dataset(spark, data_dir).tables(
        "observations", "registry_history"
    )
    return build_aircraft_details(observations, history, Lake.scratch(spark))


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft added, removed or changed between consecutive dumps."""
    return registry.registry_changes(Dataset(spark, data_dir).table("registry_history"))


def registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each aircraft's registry record with its validity period."""
    return build_registry_versions(
        Dataset(spark, data_dir).table("registry_history"), Lake.scratch(spark)
    )


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported registrations and types that conflict with the registry as of the report date."""
    return registry.identity_conflicts(
        *Dataset(spark, data_dir).tables("observations", "registry_history")
    )


def airframe_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ICAO addresses linked by shared or transferred registrations."""
    return airframes.airframe_identity_groups(
        Dataset(spark, data_dir).table("registry_history")
    )
