"""Aircraft identity, statistics and fleet turnover reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    stack,
    when,
)

from wakeline.functions.days import Calendar
from wakeline.functions.emissions import hours_flown
from wakeline.functions.numbers import to_number
from wakeline.functions.telemetry import is_emergency
from wakeline.functions.text import null_if_blank
from wakeline.operators.frames import distinct_days, union_batches
from wakeline.operators.keyed import first_per_key
from wakeline.operators.lookup import Lookup
from wakeline.reports.positions import count_daily_timestamps, select_keyed_reports
from wakeline.scratch import materialize

IDENTITY_COLUMNS = ["icao", "registration", "type"]
STATISTICS_COLUMNS = ["max_altitude_baro", "max_ground_speed", "had_emergency"]


def select_with_icao(observations: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `icao` and `columns` from observations with a non-null address."""
    return observations.filter(isnotnull("hex")).select(
        col("hex").alias("icao"), *columns
    )


def select_identity(observations: DataFrame, *columns: str) -> DataFrame:
    """Select each observation's reported identity. `type` is the airframe `t`, not the message source `type`."""
    return select_with_icao(
        observations, col("r").alias("registration"), col("t").alias("type"), *columns
    )


def distinct_aircraft(observations: DataFrame, *group_keys: str) -> DataFrame:
    """Return the distinct identities. An address can have several, so `icao` is not a unique join key."""
    return select_identity(observations, *group_keys).distinct()


def union_aircraft(*batches: DataFrame) -> DataFrame:
    """Union and deduplicate the identities from several batches."""
    return union_batches(*batches).select(*IDENTITY_COLUMNS).distinct()


def first_seen_aircraft(
    observations: DataFrame, order_by: Sequence[str], *group_keys: str
) -> DataFrame:
    """Return the identity from each address's first record by `order_by`, even if it contains nulls."""
    order_by = [name for name in order_by if name not in group_keys]
    return first_per_key(
        select_identity(observations, *group_keys, *order_by),
        ["icao", *group_keys],
        order_by,
    ).drop(*order_by)


def observation_statistics_columns() -> list[Column]:
    """Return the per-observation expressions for `STATISTICS_COLUMNS`, as input to `statistics_aggregates`."""
    values = to_number("alt_baro"), to_number("gs"), is_emergency("emergency")
    return [
        value.alias(name)
        for name, value in zip(STATISTICS_COLUMNS, values, strict=True)
    ]


def statistics_aggregates() -> list[Column]:
    return [F.max(name).alias(name) for name in STATISTICS_COLUMNS]


def aircraft_stats(observations: DataFrame, *group_keys: str) -> DataFrame:
    """Compute each aircraft's maximum numeric altitude and speed, and whether it ever reported an emergency."""
    return (
        select_with_icao(observations, *group_keys, *observation_statistics_columns())
        .groupBy("icao", *group_keys)
        .agg(*statistics_aggregates())
    )


def merge_stats(*batches: DataFrame) -> DataFrame:
    """Merge per-`batch_day` statistics into all-time statistics. Duplicate batches do not affect the result."""
    return (
        union_batches(*batches)
        .groupBy("icao")
        .agg(
            *statistics_aggregates(),
            F.min("batch_day").alias("first_day"),
            F.max("batch_day").alias("last_day"),
            count_distinct("batch_day").alias("n_days"),
        )
    )


def daily_counts(observations: DataFrame, day_column: str = "batch_day") -> DataFrame:
    """Count records with a non-null timestamp per aircraft and day, including duplicates."""
    return (
        select_with_icao(observations, day_column, "ts")
        .groupBy("icao", day_column)
        .agg(count("ts").alias("n_records"))
    )


def daily_statistics(observations: DataFrame) -> DataFrame:
    """Compute statistics and flight hours per aircraft and UTC day."""
    daily_stats = count_daily_timestamps(
        select_keyed_reports(observations, *observation_statistics_columns()),
        statistics_aggregates(),
    )
    return daily_stats.withColumn("hours_flown", hours_flown("n_positions")).drop(
        "n_positions"
    )


def aircraft_identities(observations: DataFrame) -> DataFrame:
    """Return each identity with its period of use, its address's variant count, and whether it was seen first."""
    identities = (
        select_identity(observations, "obs_id", "batch_day", "ts")
        .distinct()
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            count("*").alias("n_reports"),
            count_distinct("batch_day").alias("n_days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("obs_id").alias("obs_id"),
        )
    )
    identities = materialize(identities, "identities")
    address_stats = identities.groupBy("icao").agg(
        count("*").alias("n_variants"), F.min("obs_id").alias("first_obs_id")
    )
    return (
        Lookup(address_stats, ["icao"])
        .attach_to(identities)
        .withColumn("is_first", col("obs_id") == col("first_obs_id"))
        .drop("obs_id", "first_obs_id")
    )


def fleet_turnover(observations: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Count new, retained, returned and lost aircraft per batch day and type."""
    calendar = Calendar(distinct_days(observations, "batch_day"))
    window = Window.partitionBy("icao").orderBy("batch_day")
    status = (
        when(isnull("seen_before"), "new")
        .when(col("seen_before") == calendar.before("batch_day"), "retained")
        .otherwise("returned")
    )
    next_day = calendar.after("batch_day")
    lost_on = when(~col("seen_next").eqNullSafe(next_day), next_day)
    events = (
        select_with_icao(observations, "batch_day")
        .distinct()
        .withColumns(
            {
                "seen_before": lag("batch_day").over(window),
                "seen_next": lead("batch_day").over(window),
            }
        )
        .join(
            aircraft.select("icao", null_if_blank("type").alias("type")), "icao", "left"
        )
        .select(
            "type",
            stack(lit(2), "batch_day", status, lost_on, lit("lost")).alias(
                "day", "event"
            ),
        )
        .filter(isnotnull("day"))
    )
    counts = [
        count_if(col("event") == kind).alias(f"n_{kind}")
        for kind in ("new", "retained", "returned", "lost")
    ]
    return events.groupBy(col("day").alias("batch_day"), "type").agg(
        count_if(col("event") != "lost").alias("n_seen"), *counts
    )
