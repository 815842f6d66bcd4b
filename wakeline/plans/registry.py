"""Load registry dumps and build the tables derived from their history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wakeline.operators.frames import distinct_days, filter_by_days
from wakeline.operators.keyed import last_per_key
from wakeline.plans.aircraft import upsert_latest_identities
from wakeline.reports import registry
from wakeline.scratch import cached
from wakeline.sources.lake import REGISTRY_HISTORY, Lake
from wakeline.sources.registry import (
    normalize_registry,
    parse_registry_lines,
    read_registry_lines,
    skipped_lines,
)
from wakeline.sources.sinks import write_if_absent
from wakeline.sources.table import TableSpec

BRONZE = TableSpec("bronze/registry", by="dump_day")
SILVER = TableSpec("silver/registry", by="dump_day")
SKIPPED_LINES = TableSpec("quarantine/registry", by="dump_day")
AUDITED_LINES = TableSpec("quarantine/registry_audit", by="dump_day")
VERSIONS = TableSpec("gold/registry_versions")


def load_registry(
    source: DataFrame | Mapping[date, str],
    lake: Lake,
    days: Sequence[date] | None = None,
) -> None:
    """Load dumps into bronze and silver, then upsert registration and type into the aircraft serving table.

    `source` is a `schemas.REGISTRY_LINES` DataFrame or a mapping from date to (gzip) JSON Lines file.
    Dumps already in bronze are skipped. Silver stores the ICAO address and six attributes of each valid
    line. `REGISTRY_HISTORY`, which the reports read, is deduplicated to the last line per address and dump.
    """
    lines = (
        source
        if isinstance(source, DataFrame)
        else read_registry_lines(lake.spark, source)
    )
    bronze = lake.open(BRONZE)
    history = lake.open(REGISTRY_HISTORY)
    write_if_absent(bronze, filter_by_days(lines, "dump_day", days))
    if new_days := history.days_behind(bronze):
        with cached(parse_registry_lines(bronze.read(new_days))) as parsed:
            lake.open(SKIPPED_LINES).replace_days(skipped_lines(parsed), new_days)
            entries = normalize_registry(parsed)
            lake.open(SILVER).replace_days(entries.drop("entry_id"), new_days)
            history.replace_days(
                last_per_key(entries, ["icao", "dump_day"], ["entry_id"]),
                new_days,
                follows=bronze,
            )
    upsert_latest_identities(lake)


def audit_registry_lines(lines: DataFrame, lake: Lake) -> DataFrame:
    """Write and return the dump lines that would be skipped or superseded during a load."""
    audit_table = lake.open(AUDITED_LINES)
    days = distinct_days(lines, "dump_day")
    with cached(
        parse_registry_lines(lines).select(*lines.columns, "fault", "icao")
    ) as parsed:
        audit_table.replace_days(registry.line_audit(parsed), days)
    return audit_table.read(days)


def build_registry_versions(history: DataFrame, lake: Lake) -> DataFrame:
    """Rebuild and return the version history. It depends only on the dumps, not on how often they were delivered."""
    versions = lake.open(VERSIONS)
    versions.overwrite(registry.registry_versions(history))
    return versions.read()
