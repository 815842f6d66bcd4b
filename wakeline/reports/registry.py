"""Reports on the current state and change history of the aircraft registry.

`history` holds full dumps matching `schemas.REGISTRY_HISTORY`. ICAO addresses match case-insensitively, and
'' is treated as null. Windows run over one entry per address and dump, so their partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    max_by,
    stack,
    struct,
    when,
)

from wakeline.functions.days import Calendar
from wakeline.functions.text import normalize_identifier, null_if_blank
from wakeline.operators.frames import distinct_days
from wakeline.operators.keyed import last_per_key
from wakeline.operators.lookup import Lookup
from wakeline.reports.fleet import first_seen_aircraft, select_identity
from wakeline.schemas import REGISTRY_ATTRIBUTES
from wakeline.sources.registry import (
    normalize_for_comparison,
    drop_blank_icao,
    skipped_lines,
)


def deduplicate_dump_entries(history: DataFrame) -> DataFrame:
    """Deduplicate entries by address and dump, keeping the one on the last line."""
    return last_per_key(
        normalize_for_comparison(history), ["icao", "dump_day"], ["entry_id"]
    ).drop("entry_id")


def latest_entries(history: DataFrame) -> DataFrame:
    """Return the latest entry for each address, without filling its nulls from older entries."""
    return last_per_key(
        normalize_for_comparison(history), ["icao"], ["dump_day", "entry_id"]
    ).drop("entry_id")


def latest_registry(history: DataFrame) -> DataFrame:
    """Return the latest entry for every aircraft ever listed, flagging whether it is in the latest dump."""
    still_listed = col("dump_day") == history.agg(F.max("dump_day")).scalar()
    return latest_entries(history).select(
        "icao", "dump_day", *REGISTRY_ATTRIBUTES, still_listed.alias("still_listed")
    )


def as_served_aircraft(history: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Map the latest entries to `schemas.AIRCRAFT`, with the owner or operator as `owner`.

    Addresses already in `aircraft` keep their stored casing, so that an upsert does not insert duplicates.
    """
    stored_addresses = aircraft.select(
        lower("icao").alias("icao"), col("icao").alias("served_as")
    )
    entries = latest_entries(history).join(stored_addresses, "icao", "left")
    icao = coalesce("served_as", "icao").alias("icao")
    owner = col("ownop").alias("owner")
    return entries.select(icao, "registration", "type", owner, "manufacturer", "model")


def enrich_seen_aircraft(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich observed aircraft from the registry, preferring their first reported values where present.

    Addresses starting with '~' are not ICAO addresses, so they match no registry entry.
    """
    entries = latest_entries(history).select(struct("*").alias("entry"))
    coalesced = [
        coalesce(null_if_blank(name), f"entry.{name}").alias(name)
        for name in ("registration", "type")
    ]
    return (
        first_seen_aircraft(observations, ["obs_id"])
        .join(entries, lower("icao") == col("entry.icao"), "left")
        .select(
            "icao",
            *coalesced,
            col("entry.ownop").alias("owner"),
            "entry.manufacturer",
            "entry.model",
            isnotnull("entry").alias("in_registry"),
        )
    )


def attach_owner(activity: DataFrame, history: DataFrame) -> DataFrame:
    """Add the `owner` (or operator) of each `icao` from its latest entry on or before `event_day`."""
    ownership_periods = deduplicate_dump_entries(history).select(
        col("icao").alias("_address"),
        col("dump_day").alias("_from"),
        lead("dump_day").over(_dump_history_window()).alias("_until"),
        col("ownop").alias("owner"),
    )
    day = col("event_day")
    in_period = (day >= col("_from")) & (isnull("_until") | (day < col("_until")))
    joined = activity.join(
        ownership_periods, (lower("icao") == col("_address")) & in_period, "left"
    )
    return joined.select(*activity.columns, "owner")


def registry_changes(history: DataFrame) -> DataFrame:
    """Return the aircraft added, removed or changed in each dump relative to the previous dump."""
    old, new = col("old"), col("new")
    upsert_row = ["dump_day", "previous_dump", "previous_values", "values"]
    removal_row = [
        when(~col("in_next_dump"), col("next_dump")),
        "dump_day",
        "values",
        lit(None),
    ]
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
    )
    changed_fields = [
        when((col("change") == "changed") & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(REGISTRY_ATTRIBUTES)
    ]
    return (
        _with_adjacent_dumps(history)
        .select(
            "icao",
            stack(lit(2), *upsert_row, *removal_row).alias(
                "day", "previous_day", "old", "new"
            ),
        )
        .withColumn("change", change_type)
        .dropna(subset=["day", "previous_day", "change"])
        .select(
            col("day").alias("dump_day"),
            "icao",
            "previous_day",
            "change",
            array_compact(array(*changed_fields)).alias("changed_fields"),
            old.ownop.alias("old_ownop"),
            new.ownop.alias("new_ownop"),
        )
    )


def registry_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table: one row per run of consecutive dumps listing an aircraft unchanged.

    `valid_to` is exclusive, and null for a version that is still current.
    """
    is_new_version = ~col("values").eqNullSafe(col("previous_values"))
    return (
        _with_adjacent_dumps(history)
        .withColumn(
            "version_no",
            count_if(is_new_version).over(_dump_history_window()).cast("int"),
        )
        .groupBy("icao", "version_no", "values")
        .agg(
            F.min("dump_day").alias("valid_from"),
            max_by("next_dump", "dump_day").alias("valid_to"),
        )
        .select("icao", "version_no", "valid_from", "valid_to", "values.*")
    )


def identity_conflicts(observations: DataFrame, history: DataFrame) -> DataFrame:
    """Find reported registrations and types that differ from the effective dump, ignoring case and padding.

    The few distinct identities are validated first, so only reports with a mismatch need to be counted.
    """
    dump_calendar = Calendar(distinct_days(history, "dump_day"))
    fields = ["registration", "type"]
    reports = select_identity(observations, "batch_day", "obs_id").select(
        "obs_id", struct("icao", "batch_day", *fields).alias("claim")
    )
    stack_args = [
        column
        for name in fields
        for column in (
            lit(name),
            normalize_identifier(f"claim.{name}"),
            normalize_identifier(name),
        )
    ]
    conflict_columns = ["field", "observed_value", "registry_value"]
    mismatches = (
        reports.select("claim")
        .distinct()
        .withColumns(
            {
                "icao": lower("claim.icao"),
                "dump_day": dump_calendar.in_force_on("claim.batch_day"),
            }
        )
        .join(deduplicate_dump_entries(history), ["icao", "dump_day"])
        .select(
            "claim",
            "icao",
            stack(lit(len(fields)), *stack_args).alias(*conflict_columns),
        )
        .filter(col("observed_value") != col("registry_value"))
    )
    return (
        Lookup(mismatches, ["claim"])
        .attach_to(reports)
        .groupBy("icao", "claim.batch_day", *conflict_columns)
        .agg(count_distinct("obs_id").alias("n_reports"))
    )


def line_audit(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that are skipped on load or superseded by a later line of the same dump."""
    valid_lines = drop_blank_icao(parsed_lines)
    last_lines = valid_lines.groupBy("dump_day", "icao").agg(
        F.max("line_id").alias("line_id")
    )
    superseded = valid_lines.join(last_lines, "line_id", "left_anti").withColumn(
        "fault", lit("superseded")
    )
    return skipped_lines(parsed_lines).union(skipped_lines(superseded))


def _dump_history_window() -> WindowSpec:
    return Window.partitionBy("icao").orderBy("dump_day")


def _with_adjacent_dumps(history: DataFrame) -> DataFrame:
    """Add each entry's adjacent dump days. `previous_values` is null if the previous dump lacks the address."""
    dump_calendar = Calendar(distinct_days(history, "dump_day"))
    previous_dump = dump_calendar.before("dump_day")
    next_dump = dump_calendar.after("dump_day")
    values = struct(*REGISTRY_ATTRIBUTES)
    in_previous_dump = lag("dump_day").over(_dump_history_window()) == previous_dump
    return deduplicate_dump_entries(history).select(
        "icao",
        "dump_day",
        values.alias("values"),
        previous_dump.alias("previous_dump"),
        next_dump.alias("next_dump"),
        when(in_previous_dump, lag(values).over(_dump_history_window())).alias(
            "previous_values"
        ),
        lead("dump_day")
        .over(_dump_history_window())
        .eqNullSafe(next_dump)
        .alias("in_next_dump"),
    )
