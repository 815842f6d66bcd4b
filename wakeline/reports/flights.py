"""Flight leg, airborne hours and emergency episode reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnan,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    trim,
    when,
)

from wakeline.functions.columns import most_frequent
from wakeline.functions.days import HOUR_SECONDS, utc_day
from wakeline.functions.emissions import exact_co2
from wakeline.functions.file_names import SNAPSHOT_SECONDS
from wakeline.functions.numbers import to_number
from wakeline.functions.telemetry import is_emergency, is_on_ground
from wakeline.functions.text import null_if_blank
from wakeline.operators.lookup import Lookup
from wakeline.operators.sequences import (
    TimeSlicePartitioner,
    compact_segments,
    with_adjacent_points,
    with_runs,
)
from wakeline.reports.emissions import attach_fuel_rate, attach_type_and_fuel_rate
from wakeline.reports.positions import select_keyed_reports, deduplicate_reports
from wakeline.scratch import materialize

# Maximum gap between reports within continuous reception, one leg and one emergency episode, respectively.
MAX_CONTACT_GAP_SECONDS = 60
LEG_GAP_SECONDS = 1_800
EPISODE_GAP_SECONDS = 300


def altitude_points(
    observations: DataFrame,
    *columns: Column | str,
    slicing: TimeSlicePartitioner | None = None,
) -> DataFrame:
    """Return deduplicated reports with a known ground or airborne state.

    `altitude` is null if and only if the aircraft is on the ground.
    """
    altitude = to_number("alt_baro")
    valid_observations = observations.filter(
        is_on_ground("alt_baro") | altitude.isNotNull()
    )
    return deduplicate_reports(
        valid_observations, altitude.alias("altitude"), *columns, slicing=slicing
    )


def leg_points(
    observations: DataFrame, *columns: Column | str, merged: bool = False
) -> DataFrame:
    """Return airborne points with their `leg_no` and adjacent points. A ground report or a long gap ends a leg.

    If `merged`, each row is a segment from `compact_segments` with the maximum `altitude` of its points.
    """
    if merged:
        sliced = altitude_points(
            observations,
            *columns,
            slicing=TimeSlicePartitioner(select_keyed_reports(observations), "icao"),
        )
        points = compact_segments(
            sliced,
            "icao",
            isnull("altitude"),
            LEG_GAP_SECONDS,
            altitude=F.max("altitude"),
        )
    else:
        points = altitude_points(observations, *columns)
    start_column = "start_ts" if merged else "ts"
    numbered = with_runs(
        points,
        "icao",
        lambda point: point.altitude.isNotNull(),
        LEG_GAP_SECONDS,
        start_column,
    )
    return numbered.withColumnRenamed("run_no", "leg_no")


def flight_legs(observations: DataFrame) -> DataFrame:
    """Summarize each leg: times, maximum altitude, most frequent callsign, and observed take-off and landing."""

    def is_ground_transition(neighbour: str, gap: Column) -> Column:
        return (
            isnotnull(neighbour)
            & (gap <= MAX_CONTACT_GAP_SECONDS)
            & isnull(f"{neighbour}.altitude")
        )

    # Map each output column to its per-segment expression and aggregate function.
    agg_specs = {
        "start_ts": ("start_ts", F.min),
        "end_ts": ("ts", F.max),
        "n_points": ("n_points", F.sum),
        "max_altitude": ("altitude", F.max),
        "took_off": (
            is_ground_transition("previous", col("start_ts") - col("previous.ts")),
            F.max,
        ),
        "landed": (
            is_ground_transition("next", col("next.start_ts") - col("ts")),
            F.max,
        ),
    }
    return (
        leg_points(
            observations, null_if_blank(trim("flight")).alias("callsign"), merged=True
        )
        .groupBy("icao", "leg_no", "callsign")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (value, agg_func) in agg_specs.items()
            )
        )
        .groupBy("icao", "leg_no")
        .agg(
            *(agg_func(name).alias(name) for name, (_, agg_func) in agg_specs.items()),
            most_frequent("callsign", "n_points").alias("callsign"),
        )
        .select(
            "icao",
            "leg_no",
            "start_ts",
            "end_ts",
            "n_points",
            "max_altitude",
            "callsign",
            "took_off",
            "landed",
        )
    )


def airborne_hours(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    """Compute daily airborne, ground and unknown-state hours from the intervals between reports.

    A report's duration runs to the next report, or is one snapshot interval if contact is then lost.
    Results are not rounded.
    """
    points = deduplicate_reports(
        observations,
        to_number("alt_baro").isNotNull().alias("airborne"),
        is_on_ground("alt_baro").alias("ground"),
    )
    seconds = coalesce(col("next.ts") - col("ts"), lit(SNAPSHOT_SECONDS))
    states = {
        "airborne_hours": col("airborne"),
        "ground_hours": col("ground"),
        "unknown_hours": ~col("airborne") & ~col("ground"),
    }
    daily_hours = (
        with_adjacent_points(points, "icao", MAX_CONTACT_GAP_SECONDS)
        .groupBy("icao", utc_day("ts").alias("event_day"))
        .agg(
            *(
                (F.sum(seconds * state.cast("int")) / HOUR_SECONDS).alias(name)
                for name, state in states.items()
            )
        )
    )
    co2 = exact_co2("airborne_hours", "galph")
    return attach_type_and_fuel_rate(daily_hours, aircraft, fuel_rates).select(
        *daily_hours.columns, co2.alias("co2")
    )


def leg_co2(
    observations: DataFrame, aircraft: DataFrame, fuel_rates: DataFrame
) -> DataFrame:
    """Compute each leg's unrounded hours and CO2 from its first report to its last.

    An aircraft still burns fuel during reception gaps, so unlike the daily metrics these include the gaps.
    `unheard_hours` is the total duration of those gaps.
    """
    interval = col("next.ts") - col("ts")
    is_reception_gap = (
        isnotnull("next.altitude")
        & (interval > MAX_CONTACT_GAP_SECONDS)
        & (interval <= LEG_GAP_SECONDS)
    )
    legs = (
        leg_points(observations)
        .groupBy("icao", "leg_no")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            ((F.max("ts") - F.min("ts")) / HOUR_SECONDS).alias("hours"),
            (
                F.sum(when(is_reception_gap, interval).otherwise(0.0)) / HOUR_SECONDS
            ).alias("unheard_hours"),
        )
    )
    # Unlike daily aggregates, legs can be skewed: a shared address may account for a large share of the rows.
    rate_lookup = Lookup(
        attach_fuel_rate(aircraft.select("icao", "type"), fuel_rates).drop("category"),
        ["icao"],
    )
    legs_with_rates = rate_lookup.attach_to(
        materialize(legs, "legs"), "left", row_id="leg_no"
    )
    return legs_with_rates.select(
        *legs.columns, "type", exact_co2("hours", "galph").alias("co2")
    )


def emergency_episodes(observations: DataFrame) -> DataFrame:
    """Group consecutive emergency reports into episodes and flag whether the aircraft then cleared each one."""
    has_emergency = is_emergency("emergency")
    partitioner = TimeSlicePartitioner(
        select_keyed_reports(observations),
        "icao",
        when(has_emergency, EPISODE_GAP_SECONDS).otherwise(0),
    )
    squawk = when(has_emergency, col("squawk")).alias("squawk")
    reports = deduplicate_reports(
        observations.filter(isnotnull("emergency")),
        "emergency",
        squawk,
        slicing=partitioner,
    )
    # A 'none' ends or clears an episode only if it closely follows an emergency report.
    # That cannot be determined for NaN timestamps, so keep those rows.
    relevant_reports = (
        with_adjacent_points(reports, "icao", EPISODE_GAP_SECONDS)
        .filter(has_emergency | is_emergency("previous.emergency") | isnan("ts"))
        .select("icao", "ts", "emergency", "squawk")
    )
    emergency_reports = with_runs(
        relevant_reports,
        "icao",
        lambda report: is_emergency(report.emergency),
        EPISODE_GAP_SECONDS,
    )
    is_cleared = col("next.emergency").eqNullSafe("none") & (
        col("next.ts") - col("ts") <= EPISODE_GAP_SECONDS
    )
    return emergency_reports.groupBy("icao", col("run_no").alias("episode_no")).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        count("*").alias("n_reports"),
        sort_array(collect_set("emergency")).alias("kinds"),
        min_by("squawk", "ts").alias("first_squawk"),
        F.max(is_cleared).alias("cleared"),
    )
