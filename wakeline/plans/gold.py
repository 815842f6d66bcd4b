"""Daily pipeline from the archive through bronze, silver and gold to the serving tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wakeline.functions.days import first_days
from wakeline.operators.keyed import first_per_key
from wakeline.parallel import run_concurrently
from wakeline.plans import landing
from wakeline.plans.aircraft import upsert_latest_identities
from wakeline.reports.fleet import IDENTITY_COLUMNS, select_with_icao, select_identity
from wakeline.sources.archive import Archive
from wakeline.sources.index_pages import (
    NAME_ORDER,
    first_n_files,
    listed_files,
    pending_files,
)
from wakeline.sources.lake import AIRCRAFT, DAILY_COUNTS, GOLD_AIRCRAFT, Lake
from wakeline.sources.sinks import upsert_into
from wakeline.sources.snapshots import ARRIVAL_ORDER, FILE_COLUMNS
from wakeline.sources.table import Table, TableSpec

GOLD_COUNTS = TableSpec("gold/record_counts", by="batch_day")

# Readable files excluded from gold because they are bare arrays. Unreadable files go to `landing.QUARANTINE`.
SKIPPED_FILES = TableSpec("quarantine/daily_gold", by="batch_day")

_KEY = ["icao", "batch_day"]
_ORDER_IN_DAY = [name for name in ARRIVAL_ORDER if name not in _KEY]

Step = Callable[[DataFrame], DataFrame]


def build_daily_gold(
    archive: Archive,
    lake: Lake,
    months: Sequence[date] | None = None,
    file_limit: int | None = None,
) -> None:
    """Load the source days of `months`, and upsert the observed aircraft and their record counts.

    Each table is loaded incrementally from its upstream table, so a restart skips completed work and a
    retry parses only newly arrived files. `file_limit` restricts downloads to the first files by name
    for each feed and day.
    """
    land_first_files(archive, lake, months, file_limit)
    serve_gold(landing.convert_new_files(lake), lake)


def land_first_files(
    archive: Archive, lake: Lake, months: Sequence[date] | None, file_limit: int | None
) -> None:
    """Download the first `file_limit` listed files in each folder, skipping those already in bronze."""
    listed_df = first_n_files(
        listed_files(archive.index_pages(first_days(months))), file_limit, NAME_ORDER
    )
    landing.write_bronze(
        archive, pending_files(listed_df, lake.open(landing.BRONZE).read(), "url"), lake
    )


def serve_gold(silver: Table, lake: Lake) -> None:
    """Merge new silver records into both gold tables, then upsert the results into the serving tables."""
    run_concurrently(
        lambda: _upsert_serving_aircraft(silver, lake),
        lambda: _upsert_serving_counts(silver, lake),
        lambda: _quarantine_skipped_files(silver, lake.open(SKIPPED_FILES)),
    )


def served_counts(lake: Lake) -> DataFrame:
    """Return daily record counts joined with each aircraft's current registration, type and owner."""
    return lake.read(DAILY_COUNTS).join(
        lake.read(AIRCRAFT).select(*IDENTITY_COLUMNS, "owner"), "icao"
    )


def _upsert_serving_aircraft(silver: Table, lake: Lake) -> None:
    _merge_new_records(
        silver,
        lake.open(GOLD_AIRCRAFT),
        lambda records: select_identity(records, *ARRIVAL_ORDER),
        lambda observations: first_per_key(observations, _KEY, _ORDER_IN_DAY),
    )
    upsert_latest_identities(lake)


def _upsert_serving_counts(silver: Table, lake: Lake) -> None:
    gold, (serving,) = lake.open(GOLD_COUNTS), lake.ensure_tables([DAILY_COUNTS])
    _merge_new_records(
        silver,
        gold,
        lambda records: select_with_icao(
            records, "batch_day", lit(1).alias("n_records")
        ),
        lambda counts: counts.groupBy(*_KEY).agg(F.sum("n_records").alias("n_records")),
    )
    if days := serving.days_behind(gold):
        upsert_into(serving, gold.read(days), _KEY, follows=gold)


def _merge_new_records(silver: Table, gold: Table, select: Step, merge: Step) -> None:
    """Merge new silver records into gold. Gold rows act as partial aggregates, so this matches a full recompute."""
    if days := gold.days_behind(silver):
        new_df = select(silver.read(since=gold.progress(silver)).filter("has_envelope"))
        gold.replace_days(
            merge(gold.read(days).unionByName(new_df) if gold.exists else new_df),
            days,
            follows=silver,
        )


def _quarantine_skipped_files(silver: Table, quarantine: Table) -> None:
    if quarantine.days_behind(silver):
        records = silver.read(since=quarantine.progress(silver)).filter(
            "NOT has_envelope"
        )
        quarantine.append(
            records.select(
                *FILE_COLUMNS, lit("bare_array").alias("verdict")
            ).distinct(),
            follows=silver,
        )
