"""Streaming jobs that run until all available input in the dataset is processed."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.dataset import Dataset
from wakeline.sources.lake import Lake
from wakeline.streaming import aircraft, ingest, traffic


def ingest_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert positions from the stream of snapshot files."""
    job = ingest.ingest_new_snapshots(
        Dataset(spark, data_dir).stream("raw_snapshots"), Lake.scratch(spark)
    )
    return job.catch_up().drop("pos", "event_day")


def stream_dedup_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate positions across redelivered records and overlapping feeds."""
    job = ingest.deduplicate_positions(
        Dataset(spark, data_dir).stream("observations"), Lake.scratch(spark)
    )
    return job.catch_up().select("id", "icao", "ts", "obs_id", "feed", "lat", "lon")


def stream_registry_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current registry from dump lines that may arrive out of order."""
    return ingest.update_registry(
        Dataset(spark, data_dir).stream("registry_lines"), Lake.scratch(spark)
    ).catch_up()


def stream_daily_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flight hours and CO2 per aircraft, updating them for late-arriving reports."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    job = aircraft.update_daily_co2(
        data.stream("observations"), *data.tables("aircraft", "fuel_rates"), lake
    )
    return job.catch_up()


def stream_aircraft_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each aircraft's latest position, running extremes and emergency flag."""
    job = aircraft.track_aircraft_state(
        Dataset(spark, data_dir).stream("observations"), Lake.scratch(spark)
    )
    return job.catch_up()


def stream_emergency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per aircraft, emergency type and day, enriched with registration and owner."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    return aircraft.raise_emergency_alerts(
        data.stream("observations"), data.table("aircraft"), lake
    ).catch_up()


def stream_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic per feed in sliding five-minute windows."""
    job = traffic.count_traffic_windows(
        Dataset(spark, data_dir).stream("observations"), Lake.scratch(spark)
    )
    return job.catch_up().drop("start_day")


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize observations to find when each aircraft entered and left each feed's coverage."""
    job = traffic.track_contact_sessions(
        Dataset(spark, data_dir).stream("observations"), Lake.scratch(spark)
    )
    return job.catch_up().drop("end_day")


def stream_traffic_near_emergency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic within ten miles and ten seconds of each emergency report."""
    job = traffic.match_traffic_near_emergency(
        Dataset(spark, data_dir).stream("observations"), Lake.scratch(spark)
    )
    return job.catch_up()
