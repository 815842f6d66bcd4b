"""Fleet statistics and data quality queries for observed aircraft."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans import summaries
from wakeline.reports import feeds, fleet, quality
from wakeline.sources.dataset import Dataset
from wakeline.sources.lake import Lake


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extreme values, an emergency flag and hours per aircraft and day."""
    return summaries.build_daily_statistics(
        Dataset(spark, data_dir).table("observations"), Lake.scratch(spark)
    )


def merge_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored per-batch statistics into all-time statistics."""
    return summaries.merge_statistics(
        Dataset(spark, data_dir).table("observations"), Lake.scratch(spark)
    )


def aircraft_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registrations and types reported by each ICAO address, and when they were observed."""
    return fleet.aircraft_identities(Dataset(spark, data_dir).table("observations"))


def fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lost aircraft per collection day and type."""
    return fleet.fleet_turnover(
        *Dataset(spark, data_dir).tables("observations", "aircraft")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the position, aircraft and registry loads."""
    return quality.load_key_violations(
        *Dataset(spark, data_dir).tables("observations", "registry_history")
    )


def orphan_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses referenced by positions but missing from the aircraft serving table, with near matches."""
    return quality.orphan_positions(
        *Dataset(spark, data_dir).tables("stored_positions", "observations", "aircraft")
    )


def batch_day_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row count with the position count for its day."""
    return quality.batch_day_reconciliation(
        Dataset(spark, data_dir).table("observations")
    )


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile invalid addresses, numeric values and coordinates per feed and message source."""
    return quality.feed_quality_profile(Dataset(spark, data_dir).table("observations"))


def feed_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feed's report latency against its own clock and detect clock skew."""
    return feeds.feed_clock_offsets(Dataset(spark, data_dir).table("observations"))


def feed_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each feed's coverage is unique to that feed."""
    return feeds.feed_contribution(Dataset(spark, data_dir).table("observations"))
