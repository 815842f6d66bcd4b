"""Estimates from probabilistic sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import anomalies, categories, fuel_rates, segments, speed_lines
from wakeline.plans import summaries
from wakeline.reports import sketches
from wakeline.sources.dataset import Dataset
from wakeline.sources.lake import Lake


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts per feed and day, and across feeds and days, from stored sketches."""
    sketches_df = summaries.build_aircraft_sketches(
        Dataset(spark, data_dir).table("observations"), Lake.scratch(spark)
    )
    return sketches.distinct_aircraft_estimates(sketches_df)


def approx_type_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical altitude and speed ranges per aircraft type."""
    return sketches.type_envelopes(Dataset(spark, data_dir).table("observations"))


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses, callsigns and squawks frequent enough to be likely placeholders."""
    return sketches.frequent_identifiers(Dataset(spark, data_dir).table("observations"))


def approx_seen_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered aircraft that may have been observed, according to a stored Bloom filter."""
    observations, history = Dataset(spark, data_dir).tables(
        "observations", "registry_history"
    )
    return sketches.maybe_seen(
        history, summaries.build_seen_address_filter(observations, Lake.scratch(spark))
    )


def impute_fuel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each aircraft's fuel rate from the flight profiles of aircraft with known rates."""
    inputs = Dataset(spark, data_dir).tables("observations", "aircraft", "fuel_rates")
    return fuel_rates.impute_fuel_rates(*inputs, Lake.scratch(spark))


def classify_emitter_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each aircraft's emitter category (size class) from the flight profiles of those that report one."""
    return categories.classify_emitter_category(
        Dataset(spark, data_dir).table("observations"), Lake.scratch(spark)
    )


def cluster_flight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft-days into six clusters by flight profile."""
    return segments.cluster_flight_profiles(
        Dataset(spark, data_dir).table("observations"), Lake.scratch(spark)
    )


def speed_altitude_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of speed on altitude per aircraft type and identify outlier reports."""
    return speed_lines.speed_altitude_fit(
        Dataset(spark, data_dir).table("observations")
    )


def unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's anomaly score relative to the baseline for its aircraft type and area."""
    return anomalies.score_flight_anomalies(
        Dataset(spark, data_dir).table("observations")
    )
