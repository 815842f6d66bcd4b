"""Pre-load data quality checks and post-load reconciliation reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    lit,
    lower,
    unix_seconds,
    when,
)

from wakeline.functions.days import utc_day
from wakeline.functions.geo import has_valid_coordinates
from wakeline.functions.numbers import to_number
from wakeline.functions.telemetry import clean_icao, has_observation_key, is_on_ground
from wakeline.functions.text import blank_if_null
from wakeline.operators.bitmaps import count_distinct_steps
from wakeline.operators.frames import union_batches
from wakeline.operators.keyed import find_key_violations
from wakeline.reports.positions import deduplicate_reports

LATE_AFTER_SECONDS = 60

_VALID_ADDRESS_PATTERN = r"\A~?[0-9a-f]{6}\z"


def load_key_violations(
    observations: DataFrame, registry_history: DataFrame
) -> DataFrame:
    """Find the null and duplicate keys that loading positions, aircraft and the registry as is would encounter."""
    reports = observations.withColumnRenamed("hex", "icao")
    checks = {
        "positions": find_key_violations(reports, ["icao", "ts"], ["lat", "lon"]),
        "aircraft": find_key_violations(
            reports.select("icao", "r", "t").distinct(), ["icao"], ["r", "t"]
        ),
        "registry": find_key_violations(
            registry_history, ["icao", "dump_day"], ["registration", "type"]
        ),
    }
    violations = union_batches(
        *(df.withColumn("target", lit(name)) for name, df in checks.items())
    )
    return violations.select(
        "target", "icao", "ts", "dump_day", "problem", "n_rows", "n_variants"
    )


def orphan_positions(
    stored_positions: DataFrame, observations: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Find position addresses missing from `aircraft`, with any near match that ignores case and '~'."""
    child_tables = {
        "stored_positions": stored_positions,
        "observations": observations.withColumnRenamed("hex", "icao"),
    }
    references = (
        union_batches(
            *(
                df.select(lit(name).alias("child_table"), "icao", "ts")
                for name, df in child_tables.items()
            )
        )
        .groupBy("child_table", "icao")
        .agg(
            count("*").alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    normalized_icao = clean_icao(lower("icao")).alias("loosely")
    near_matches = aircraft.groupBy(normalized_icao).agg(
        F.min("icao").alias("near_match")
    )
    orphans = (
        references.dropna(subset="icao")
        .join(aircraft, "icao", "left_anti")
        .select(*references.columns, normalized_icao)
    )
    return orphans.join(near_matches, "loosely", "left").select(
        *references.columns, "near_match"
    )


def batch_day_reconciliation(observations: DataFrame) -> DataFrame:
    """Reconcile each batch's row counts by event day.

    Each row is counted as a redelivered duplicate, missing a key, superseded by a later report for the
    same aircraft and timestamp, or kept. `n_late` overlaps these categories.
    """
    group_keys = ["feed", "batch_day", "event_day"]
    is_late = unix_seconds("received_at") - LATE_AFTER_SECONDS > floor("ts")
    flagged = observations.withColumns(
        {
            "event_day": utc_day("ts"),
            "keyed": has_observation_key(),
            "late": is_late,
            "n_rows": lit(1),
        }
    )
    n_rows = F.sum("n_rows").alias("n_rows")
    delivered_counts = (
        count_distinct_steps(
            flagged, [*group_keys, "keyed", "late"], "obs_id", 1, "n_reports", [n_rows]
        )
        .groupBy(*group_keys)
        .agg(
            n_rows,
            F.sum(col("n_rows") - col("n_reports")).alias("n_redelivered"),
            _count_reports_if(~col("keyed")).alias("n_keyless"),
            _count_reports_if(col("keyed")).alias("n_keyed"),
            _count_reports_if(col("late")).alias("n_late"),
        )
    )
    deduplicated_counts = (
        deduplicate_reports(observations, "feed", "batch_day")
        .groupBy("feed", "batch_day", utc_day("ts").alias("event_day"))
        .agg(count("*").alias("n_kept"))
    )
    return (
        delivered_counts.join(deduplicated_counts, group_keys, "left")
        .fillna(0, "n_kept")
        .withColumn("n_superseded", col("n_keyed") - col("n_kept"))
        .select(
            *group_keys,
            "n_rows",
            "n_redelivered",
            "n_keyless",
            "n_superseded",
            "n_kept",
            "n_late",
        )
    )


def feed_quality_profile(observations: DataFrame) -> DataFrame:
    """Count the reports with each type of data quality defect, per feed and message source."""
    has_coordinates = isnotnull("lat") & isnotnull("lon")
    defects = {
        "n_bad_hex": ~blank_if_null("hex").rlike(_VALID_ADDRESS_PATTERN),
        "n_no_type": blank_if_null("t") == "",
        "n_ground": is_on_ground("alt_baro"),
        "n_junk_altitude": (col("alt_baro") != "ground")
        & to_number("alt_baro").isNull(),
        "n_junk_speed": isnotnull("gs") & to_number("gs").isNull(),
        "n_unlocated": ~has_coordinates,
        "n_out_of_range": has_coordinates & ~has_valid_coordinates(),
    }
    group_keys = ["feed", "source_type"]
    flagged = observations.withColumns({**defects, "source_type": col("type")})
    return (
        count_distinct_steps(flagged, [*group_keys, *defects], "obs_id", 1, "n_reports")
        .groupBy(*group_keys)
        .agg(
            F.sum("n_reports").alias("n_reports"),
            *(_count_reports_if(col(name)).alias(name) for name in defects),
        )
    )


def _count_reports_if(condition: Column) -> Column:
    return F.sum(when(condition, col("n_reports")).otherwise(0))
