"""Queries that run each transform, join, merge and write step in isolation on full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from wakeline import schemas
from wakeline.functions import emissions as formulas
from wakeline.operators import frames, keyed, ordering
from wakeline.plans import landing
from wakeline.reports import emissions, fleet, lookups, positions, registry
from wakeline.scratch import scratch_path
from wakeline.sources import csv_files, sinks
from wakeline.sources.dataset import Dataset
from wakeline.sources.index_pages import listed_files
from wakeline.sources.lake import AIRCRAFT, DAILY_COUNTS, STATISTICS, Lake
from wakeline.sources.table import TableSpec

_POSITION_COUNTS = TableSpec("gold/position_counts", by="event_day")


def select_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ICAO address, registration and type of each observation."""
    return fleet.select_identity(
        Dataset(spark, data_dir).table("observations"), "obs_id"
    )


def select_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ICAO address, timestamp and coordinates of each observation."""
    return positions.select_positions(Dataset(spark, data_dir).table("observations"))


def position_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position ID for each observation."""
    observations = Dataset(spark, data_dir).table("observations")
    return positions.select_positions_with_id(observations, "obs_id").select(
        "obs_id", "id"
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the registry history onto the columns of the aircraft serving table."""
    history, aircraft = Dataset(spark, data_dir).tables("registry_history", "aircraft")
    return frames.conform_columns(history, aircraft.columns, ["icao"])


def distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct observed aircraft identities."""
    return fleet.distinct_aircraft(Dataset(spark, data_dir).table("observations"))


def first_seen_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first reported identity for each ICAO address."""
    return fleet.first_seen_aircraft(
        Dataset(spark, data_dir).table("observations"), ["obs_id"]
    )


def aircraft_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum altitude, maximum speed and emergency flag for each observed aircraft."""
    return fleet.aircraft_stats(Dataset(spark, data_dir).table("observations"))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamped records per aircraft and collection day."""
    return fleet.daily_counts(Dataset(spark, data_dir).table("observations"))


def count_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions per aircraft and UTC day."""
    return emissions.daily_aircraft_activity(
        Dataset(spark, data_dir).table("observations")
    )


def hours_flown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily flight hours from the stored positions."""
    return _served_position_counts(spark, data_dir).withColumn(
        "hours_flown", formulas.hours_flown("n_positions")
    )


def co2_tons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily CO2 emissions from the stored positions."""
    aircraft, fuel_rates = Dataset(spark, data_dir).tables("aircraft", "fuel_rates")
    return emissions.daily_co2(
        _served_position_counts(spark, data_dir), aircraft, fuel_rates
    )


def attach_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich daily aircraft activity with the type from the aircraft table."""
    observations, aircraft = Dataset(spark, data_dir).tables("observations", "aircraft")
    return emissions.attach_type(
        emissions.daily_aircraft_activity(observations), aircraft
    )


def attach_fuel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored aircraft with the fuel rate and category for its type."""
    aircraft_with_rates = emissions.attach_fuel_rate(
        *Dataset(spark, data_dir).tables("aircraft", "fuel_rates")
    )
    return aircraft_with_rates.select("icao", "type", "galph", "category")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored positions with no matching row in the aircraft table."""
    orphans = keyed.find_orphan_rows(
        *Dataset(spark, data_dir).tables("stored_positions", "aircraft"), "icao"
    )
    return orphans.select("id", "icao", "ts")


def first_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for each stored aircraft, defaulting to zero for aircraft with no observations."""
    observations, aircraft = Dataset(spark, data_dir).tables("observations", "aircraft")
    statistics = fleet.aircraft_stats(observations)
    return lookups.first_or_default(
        aircraft.select("icao"), statistics, lookups.DEFAULT_STATISTICS
    )


def sort_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the stored aircraft, ordered by ICAO address."""
    return ordering.number_rows(
        Dataset(spark, data_dir).table("aircraft"),
        fleet.IDENTITY_COLUMNS,
        is_unique=True,
    )[0]


def sort_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the stored positions, ordered by ICAO address and timestamp."""
    sort_cols = ["icao", *positions.TRACK_ORDER, "id"]
    return ordering.number_rows(
        Dataset(spark, data_dir).table("stored_positions"), sort_cols, is_unique=True
    )[0]


def paginate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of distinct observed aircraft identities."""
    return lookups.list_aircraft(
        fleet.distinct_aircraft(Dataset(spark, data_dir).table("observations"))
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and observed positions, allowing their schemas to differ."""
    stored_positions, observations = Dataset(spark, data_dir).tables(
        "stored_positions", "observations"
    )
    return frames.union_batches(
        stored_positions, positions.select_positions(observations, "feed")
    )


def union_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and observed aircraft identities."""
    observations, aircraft = Dataset(spark, data_dir).tables("observations", "aircraft")
    return fleet.union_aircraft(aircraft, fleet.select_identity(observations))


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft table with the latest registry entries upserted as full rows."""
    aircraft, history = Dataset(spark, data_dir).tables("aircraft", "registry_history")
    return keyed.upsert(
        aircraft, registry.as_served_aircraft(history, aircraft), ["icao"]
    )


def upsert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft table with only registration and type upserted from the latest registry entries."""
    aircraft, history = Dataset(spark, data_dir).tables("aircraft", "registry_history")
    return keyed.upsert(
        aircraft,
        registry.as_served_aircraft(history, aircraft).select(*fleet.IDENTITY_COLUMNS),
        ["icao"],
    )


def insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aircraft table with the first-seen identity inserted for each missing ICAO address."""
    observations, aircraft = Dataset(spark, data_dir).tables("observations", "aircraft")
    return keyed.insert_missing(
        aircraft, fleet.first_seen_aircraft(observations, ["obs_id"]), ["icao"]
    )


def write_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every listed file to bronze unparsed and return each stored file's size and checksum."""
    archive = Dataset(spark, data_dir).archive()
    lake = Lake.scratch(spark)
    requests = listed_files(archive.index_pages(None))
    landing.write_bronze(archive, requests, lake)
    return lake.read(landing.BRONZE).select(
        "url", "batch_day", "size_bytes", md5("content").alias("md5")
    )


def write_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the aircraft table as CSV and read it back."""
    path = scratch_path(spark, "aircraft-csv")
    csv_files.write_csv_table(Dataset(spark, data_dir).table("aircraft"), path)
    return csv_files.read_csv_table(spark, path, schemas.AIRCRAFT)


def replace_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily counts of stored positions, overwrite the days that have observations and return the table."""
    table = Lake.scratch(spark).open(_POSITION_COUNTS)
    table.overwrite(_served_position_counts(spark, data_dir))
    table.replace_days(count_positions(spark, data_dir))
    return table.read()


def write_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily counts of stored positions, add observed counts for new days only and return the table."""
    table = Lake.scratch(spark).open(_POSITION_COUNTS)
    sinks.write_if_absent(table, _served_position_counts(spark, data_dir))
    sinks.write_if_absent(table, count_positions(spark, data_dir))
    return table.read()


def write_if_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily record counts if non-empty and return the serving table."""
    (counts_table,) = Lake.scratch(spark).ensure_tables([DAILY_COUNTS])
    sinks.write_if_nonempty(counts_table, daily_counts(spark, data_dir))
    return counts_table.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the aircraft and statistics tables together from the observations and return them joined."""
    aircraft, statistics = Lake.scratch(spark).ensure_tables([AIRCRAFT, STATISTICS])
    sinks.full_refresh(
        {
            aircraft: first_seen_aircraft(spark, data_dir),
            statistics: aircraft_stats(spark, data_dir),
        }
    )
    return (
        aircraft.read().select(*fleet.IDENTITY_COLUMNS).join(statistics.read(), "icao")
    )


def _served_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return emissions.position_counts(
        Dataset(spark, data_dir).table("stored_positions").dropna(subset=["icao", "ts"])
    )
