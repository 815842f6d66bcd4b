"""Flight hours and CO2 emissions reports. CO2 is measured in US short tons.

Positions are aggregated to counts before they are joined to `aircraft` or `fuel_rates`, so a high-volume
address does not skew the joins. No join has a broadcast hint: Spark broadcasts a side only if
its size is under the session's threshold, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    lower,
    rint,
    when,
)

from wakeline.functions.days import utc_day
from wakeline.functions.emissions import co2_tons, exact_co2, exact_hours, hours_flown
from wakeline.functions.geo import grid_cell, has_valid_coordinates
from wakeline.functions.numbers import to_number
from wakeline.functions.telemetry import altitude_band, is_on_ground
from wakeline.functions.text import null_if_blank
from wakeline.operators.ordering import first_n_per_group
from wakeline.reports.positions import (
    count_daily_timestamps,
    select_keyed_reports,
    deduplicate_reports,
)
from wakeline.reports.registry import attach_owner, latest_entries


def position_counts(positions: DataFrame) -> DataFrame:
    """Count rows per `icao` and UTC day of `ts`."""
    return positions.groupBy("icao", utc_day("ts").alias("event_day")).agg(
        count("*").alias("n_positions")
    )


def daily_aircraft_activity(observations: DataFrame) -> DataFrame:
    """Count distinct report timestamps per aircraft and day, whether airborne or not."""
    return count_daily_timestamps(select_keyed_reports(observations))


def attach_type(activity: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Left join the stored aircraft `type`, keeping rows for unknown aircraft."""
    return activity.join(aircraft.select("icao", "type"), "icao", "left")


def attach_fuel_rate(activity: DataFrame, fuel_rates: DataFrame) -> DataFrame:
    """Left join `galph` and `category` on `type`. An empty type never matches."""
    rates = fuel_rates.select(col("aircraft_type").alias("type"), "galph", "category")
    return activity.join(rates.filter(col("type") != ""), "type", "left")


def attach_type_and_fuel_rate(
    activity: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    return attach_fuel_rate(attach_type(activity, aircraft), fuel_rates)


def with_emissions(activity: DataFrame) -> DataFrame:
    """Add the published `hours_flown` and `co2` metrics, computed from `n_positions` and `galph`."""
    with_hours = activity.withColumn("hours_flown", hours_flown("n_positions"))
    return with_hours.withColumn("co2", co2_tons("hours_flown", "galph"))


def daily_co2(
    counts: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    """Add flight hours and CO2 to the output of `position_counts`."""
    return with_emissions(
        attach_type_and_fuel_rate(counts, aircraft, fuel_rates)
    ).select(*counts.columns, "hours_flown", "co2")


def fleet_co2(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    """Compute flight hours and CO2 per aircraft and day. CO2 is null without a positive fuel rate."""
    return daily_co2(daily_aircraft_activity(observations), aircraft, fuel_rates)


def co2_by_owner(
    observations: DataFrame,
    aircraft: DataFrame,
    fuel_rates: DataFrame,
    registry_history: DataFrame,
) -> DataFrame:
    """Aggregate daily totals by the owner or operator registered at the time."""
    return (
        attach_owner(fleet_co2(observations, aircraft, fuel_rates), registry_history)
        .groupBy("owner", "event_day")
        .agg(
            count("*").alias("n_aircraft"),
            count("co2").alias("n_rated"),
            *_emission_aggregates(),
        )
    )


def co2_rollup(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    """Roll up totals by day, fuel category and type (level 3), with subtotals up to the grand total (level 0)."""
    dimensions = ["event_day", "category", "type"]
    filled_dimensions = {
        name: coalesce(null_if_blank(name), lit("unknown"))
        for name in ("category", "type")
    }
    level = len(dimensions) - bit_count(grouping_id())
    return (
        _daily_emissions(observations, aircraft, fuel_rates)
        .withColumns(filled_dimensions)
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            count_distinct("icao").alias("n_aircraft"),
            *_emission_aggregates(),
        )
        .select("level", *dimensions, "n_aircraft", "hours_flown", "co2")
    )


def top_emitters(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` aircraft by CO2 per day and fuel category."""
    matched_activity = daily_aircraft_activity(observations).join(aircraft, "icao")
    emitters = with_emissions(attach_fuel_rate(matched_activity, fuel_rates)).filter(
        isnotnull("co2")
    )
    return first_n_per_group(
        emitters, ["event_day", "category"], [desc("co2"), "icao"], n, "place"
    ).select(
        "event_day",
        "category",
        "place",
        "icao",
        "registration",
        "owner",
        "hours_flown",
        "co2",
    )


def co2_by_cell(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    """Compute unrounded daily CO2 by one-degree grid cell and altitude band.

    Positions without valid coordinates have a null cell.
    """
    group_keys = ["event_day", "cell_lat", "cell_lon", "band"]
    positions = deduplicate_reports(
        observations,
        *(
            when(has_valid_coordinates(), grid_cell(axis)).alias(f"cell_{axis}")
            for axis in ("lat", "lon")
        ),
        to_number("alt_baro").alias("altitude"),
        is_on_ground("alt_baro").alias("on_ground"),
    )
    cell_counts = (
        positions.withColumns(
            {"event_day": utc_day("ts"), "band": altitude_band("altitude", "on_ground")}
        )
        .groupBy("icao", *group_keys)
        .agg(count("*").alias("n"))
    )
    return (
        attach_type_and_fuel_rate(cell_counts, aircraft, fuel_rates)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_positions"),
            F.sum(when(col("galph") > 0, col("n")).otherwise(0)).alias("n_rated"),
            F.sum(exact_co2(exact_hours("n"), "galph")).alias("co2"),
        )
    )


def fuel_rate_gaps(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    """Summarize flight time that has no CO2 estimate, by reason and aircraft type."""
    reason = (
        when(isnull("is_known"), "unknown_aircraft")
        .when(isnull("type"), "no_type")
        .when(isnull("is_listed"), "no_rate")
        .when(coalesce("galph", lit(0.0)) <= 0, "unusable_rate")
    )
    types = aircraft.select(
        "icao", null_if_blank("type").alias("type"), lit(True).alias("is_known")
    )
    rates = fuel_rates.select(
        col("aircraft_type").alias("type"), "galph", lit(True).alias("is_listed")
    )
    counts = (
        daily_aircraft_activity(observations)
        .groupBy("icao")
        .agg(F.sum("n_positions").alias("count"))
    )
    total_positions = counts.agg(F.sum("count")).scalar()
    return (
        counts.join(types, "icao", "left")
        .join(rates, "type", "left")
        .groupBy(reason.alias("reason"), "type")
        .agg(count("*").alias("n_aircraft"), F.sum("count").alias("n_positions"))
        .filter(isnotnull("reason"))
        .withColumns(
            {
                "hours": exact_hours("n_positions"),
                "share": col("n_positions") / total_positions,
            }
        )
    )


def co2_restatement(
    observations: DataFrame,
    aircraft: DataFrame,
    fuel_rates: DataFrame,
    registry_history: DataFrame,
) -> DataFrame:
    """Return the daily CO2 values that change if each aircraft's type is taken from its latest registry entry."""
    published = _daily_emissions(observations, aircraft, fuel_rates).select(
        "icao",
        "event_day",
        "hours_flown",
        col("type").alias("old_type"),
        col("co2").alias("old_co2"),
    )
    latest_registry = latest_entries(
        registry_history.select("icao", "dump_day", "entry_id", "type")
    )
    corrected = (
        published.withColumn("address", lower("icao"))
        .join(latest_registry.withColumnRenamed("icao", "address"), "address")
        .filter(isnotnull("type"))
    )
    return (
        attach_fuel_rate(corrected, fuel_rates)
        .withColumns(
            {"new_type": col("type"), "new_co2": co2_tons("hours_flown", "galph")}
        )
        .filter(~col("new_co2").eqNullSafe(col("old_co2")))
        .select(
            "icao",
            "event_day",
            "hours_flown",
            "old_type",
            "new_type",
            "old_co2",
            "new_co2",
        )
    )


def _daily_emissions(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    return with_emissions(
        attach_type_and_fuel_rate(
            daily_aircraft_activity(observations), aircraft, fuel_rates
        )
    )


def _emission_aggregates() -> list[Column]:
    """Sum the published metrics in whole hundredths so that the totals do not depend on row order."""
    return [
        (F.sum(rint(col(name) * 100)) / 100).alias(name)
        for name in ("hours_flown", "co2")
    ]
