"""Keep the aircraft serving tables in sync with observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from wakeline.operators.frames import union_batches
from wakeline.reports.fleet import (
    IDENTITY_COLUMNS,
    select_with_icao,
    first_seen_aircraft,
)
from wakeline.reports.registry import enrich_seen_aircraft
from wakeline.sources.lake import AIRCRAFT, GOLD_AIRCRAFT, REGISTRY_HISTORY, Lake
from wakeline.sources.sinks import insert_missing_into, upsert_into, upsert_new_days
from wakeline.sources.table import TableSpec

AIRCRAFT_DETAILS = TableSpec("serving/aircraft_details")


def upsert_latest_identities(lake: Lake) -> None:
    """Upsert each aircraft's latest registration and type from daily gold or the registry into the serving table.

    The registry takes precedence on same-day ties. The result is independent of load order and batching.
    """
    (aircraft,) = lake.ensure_tables([AIRCRAFT])
    upsert_new_days(
        aircraft,
        [lake.open(GOLD_AIRCRAFT), lake.open(REGISTRY_HISTORY)],
        IDENTITY_COLUMNS,
        ["icao"],
    )


def upsert_seen_aircraft(observations: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the first registration and type that each observed aircraft reported in its latest batch.

    Returns the updated table with an `action` column: inserted, updated or unchanged.
    """
    (aircraft,) = lake.ensure_tables([AIRCRAFT])
    identity = struct("registration", "type")
    previous_df = aircraft.read().select("icao", identity.alias("was"))
    upsert_into(
        aircraft,
        first_seen_aircraft(observations, ["obs_id"], "batch_day"),
        ["icao"],
        order=["batch_day"],
    )
    action = (
        when(isnull("was"), "inserted")
        .when(col("was") == identity, "unchanged")
        .otherwise("updated")
    )
    return (
        aircraft.read()
        .join(previous_df, "icao", "left")
        .withColumn("action", action)
        .drop("was")
    )


def insert_missing_aircraft(
    positions: DataFrame, observations: DataFrame, lake: Lake
) -> DataFrame:
    """Insert a key-only row for every referenced ICAO address missing from the aircraft table.

    Returns the updated table, with `inserted` set to true for the new rows.
    """
    (aircraft,) = lake.ensure_tables([AIRCRAFT])
    previous_version = aircraft.version
    insert_missing_into(
        aircraft,
        positions.select("icao").dropna().union(select_with_icao(observations)),
        ["icao"],
    )
    return union_batches(
        aircraft.read(until=previous_version).withColumn("inserted", lit(False)),
        aircraft.read(since=previous_version).withColumn("inserted", lit(True)),
    )


def build_aircraft_details(
    observations: DataFrame, registry_history: DataFrame, lake: Lake
) -> DataFrame:
    """Overwrite and return the table of observed aircraft enriched with registry details."""
    details_table = lake.open(AIRCRAFT_DETAILS)
    details_table.overwrite(enrich_seen_aircraft(observations, registry_history))
    return details_table.read()
