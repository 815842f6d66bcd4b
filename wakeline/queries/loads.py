"""Batch load jobs that read the dataset's sources and write to scratch copies of its serving tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline import schemas
from wakeline.parallel import run_concurrently
from wakeline.plans import (
    aircraft,
    backfill,
    database,
    download,
    emissions,
    fuel,
    gold,
    observations,
    positions,
    prepare,
    registry,
    requests,
)
from wakeline.scratch import materialize
from wakeline.sources.dataset import Dataset
from wakeline.sources.jdbc import DatabaseTable, embedded_database
from wakeline.sources.lake import AIRCRAFT, FUEL_RATES, OBSERVATIONS, POSITIONS, Lake

BACKFILL_RANGE = (date(2024, 1, 1), date(2024, 6, 30))
REPROCESSED_RANGE = (date(2023, 12, 1), date(2024, 2, 1))


def download_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each feed's daily files to the raw layer and report downloaded, failed and missing files."""
    return download.download_day(
        Dataset(spark, data_dir).archive(), Lake.scratch(spark)
    )


def prepare_day_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's aircraft, positions and statistics as CSV and return a summary of the written files."""
    lake = Lake.scratch(spark)
    prepare.prepare_day(Dataset(spark, data_dir).documents("raw_snapshots"), lake)
    return prepare.prepared_summary(lake)


def download_prepare_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the archive, prepare its CSV tables and serve the list, position and statistics requests."""
    data = Dataset(spark, data_dir)
    return requests.download_prepare_answer(
        data.archive(), data.table("api_requests"), Lake.scratch(spark)
    )


def refresh_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the aircraft, positions and statistics tables from raw files and return one row per aircraft."""
    data = Dataset(spark, data_dir)
    lake = _create_scratch_lake(data, "aircraft", "stored_positions")
    prepare.refresh_serving_tables(data.documents("raw_snapshots"), lake)
    return prepare.serving_summary(lake)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archive files into the typed silver table and return its main columns."""
    lake = Lake.scratch(spark)
    prepare.bronze_to_silver(Dataset(spark, data_dir).documents("source_files"), lake)
    renames = {
        "file_path": "url",
        "hex": "icao",
        "type": "source_type",
        "t": "aircraft_type",
    }
    record_cols = [
        "url",
        "pos",
        "batch_day",
        "icao",
        "ts",
        "ts_source",
        "source_type",
        "aircraft_type",
    ]
    value_cols = [
        "alt_baro",
        "gs",
        "lat",
        "lon",
        "nic",
        "nav_modes",
        col("lastPosition.lat").alias("last_lat"),
    ]
    return (
        lake.read(prepare.SILVER_RECORDS)
        .withColumnsRenamed(renames)
        .select(*record_cols, *value_cols)
    )


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files into the observations table used by the reports and return that table."""
    lake = Lake.scratch(spark)
    observations.load_observations(
        Dataset(spark, data_dir).documents("raw_snapshots"), lake
    )
    return lake.read(OBSERVATIONS)


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archive files missing from the lake listing and return the updated positions table."""
    data = Dataset(spark, data_dir)
    lake = _create_scratch_lake(data, "stored_positions")
    positions.load_positions(
        data.archive(), lake, stored_elsewhere=data.table("lake_objects")
    )
    return lake.read(POSITIONS).drop("id_day")


def build_daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archive through bronze, silver and gold and return daily record counts with aircraft details."""
    data = Dataset(spark, data_dir)
    lake = _create_scratch_lake(data, "aircraft")
    gold.build_daily_gold(data.archive(), lake)
    return gold.served_counts(lake)


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new registry dumps and return the updated aircraft table."""
    data = Dataset(spark, data_dir)
    lake = _create_scratch_lake(data, "aircraft")
    registry.load_registry(data.documents("registry_lines"), lake)
    return lake.read(AIRCRAFT)


def load_fuel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fuel documents in date order and return the updated fuel rates table."""
    data = Dataset(spark, data_dir)
    lake = _create_scratch_lake(data, "fuel_rates")
    fuel.load_fuel_rates(data.table("fuel_documents"), lake)
    return lake.read(FUEL_RATES)


def raw_to_co2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store daily flight hours and CO2 per aircraft from raw snapshots and fuel documents."""
    data = Dataset(spark, data_dir)
    return emissions.raw_to_co2(
        data.documents("raw_snapshots"),
        data.table("fuel_documents"),
        Lake.scratch(spark),
    )


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four loads over `BACKFILL_RANGE` into one lake and return a monthly summary of each load."""
    data = Dataset(spark, data_dir)
    lake = _create_scratch_lake(data, "aircraft", "stored_positions", "fuel_rates")
    sources = backfill.BackfillSources(
        data.archive(),
        data.documents("registry_lines"),
        *data.tables("fuel_documents", "lake_objects")
    )
    return backfill.monthly_backfill(sources, lake, *BACKFILL_RANGE)


def upsert_seen_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the first-seen registration and type and return the aircraft table with each row's outcome."""
    data = Dataset(spark, data_dir)
    return aircraft.upsert_seen_aircraft(
        data.table("observations"), _create_scratch_lake(data, "aircraft")
    )


def insert_missing_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing ICAO addresses referenced by positions and return the updated aircraft table."""
    data = Dataset(spark, data_dir)
    lake = _create_scratch_lake(data, "aircraft")
    return aircraft.insert_missing_aircraft(
        *data.tables("stored_positions", "observations"), lake
    )


def replace_position_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the days in `REPROCESSED_RANGE` and return all positions."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    positions.import_position_days(data.table("stored_positions"), lake)
    positions.replace_position_days(
        data.table("observations"), lake, *REPROCESSED_RANGE
    )
    return lake.read(positions.POSITION_DAYS)


def export_sorted_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all positions as sorted CSV and read the rows back, numbered in file order."""
    lake = Lake.scratch(spark)
    positions.export_sorted_positions(
        Dataset(spark, data_dir).table("observations"), lake
    )
    return positions.read_position_export(lake)


def database_upsert_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observed positions into an embedded database and return the updated table.

    The embedded database requires a local session. On a cluster, use `publish_positions` with a shared database.
    """
    data = Dataset(spark, data_dir)
    with embedded_database(spark) as url:
        table = DatabaseTable(spark, url, "positions", schemas.POSITIONS, ["id"])
        table.ensure()
        table.overwrite(data.table("stored_positions"))
        database.publish_positions(data.table("observations"), table)
        return materialize(table.read(split_by="ts"), "database-positions")


def database_publish_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily observations and registry dumps into an embedded database and return aircraft with their counts.

    The embedded database requires a local session. On a cluster, use `Publisher` with a shared database.
    """
    data = Dataset(spark, data_dir)
    with embedded_database(spark) as url:
        publisher = database.Publisher(spark, url)
        publisher.merge("aircraft", "initial", 1, data.table("aircraft"))
        database.publish_batches(
            *data.tables("observations", "registry_history"), publisher
        )
        return materialize(database.published_counts(publisher), "database-counts")


def _create_scratch_lake(data: Dataset, *tables: str) -> Lake:
    """Create a scratch lake seeded with copies of the given serving tables."""
    lake = Lake.scratch(data.spark)
    importers = {
        "aircraft": lambda df: lake.open(AIRCRAFT).overwrite(df),
        "fuel_rates": lambda df: lake.open(FUEL_RATES).overwrite(df),
        "stored_positions": lambda df: positions.import_positions(df, lake),
    }
    run_concurrently(*(partial(importers[name], data.table(name)) for name in tables))
    return lake
