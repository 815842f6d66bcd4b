"""Backfill all four loads over a range of months."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from wakeline.functions.days import day_literal, source_day, source_days
from wakeline.operators.frames import create_local_df, union_batches
from wakeline.parallel import run_concurrently
from wakeline.plans import fuel, gold, landing, positions, registry
from wakeline.sources.archive import Archive
from wakeline.sources.lake import Lake

_COUNT_COLUMNS = ["n_landed", "n_failed", "n_rejected", "n_silver_rows"]
_SNAPSHOT_TABLES = [
    ("n_landed", landing.BRONZE),
    ("n_failed", landing.FAILED_DOWNLOADS),
    ("n_rejected", landing.QUARANTINE),
    ("n_silver_rows", landing.SILVER),
]

# Maps each load to the (metric, table) pairs whose row counts appear in the backfill report.
_TABLES_BY_LOAD = {
    "positions": _SNAPSHOT_TABLES,
    "daily_gold": [*_SNAPSHOT_TABLES, ("n_rejected", gold.SKIPPED_FILES)],
    "registry": [
        ("n_landed", registry.BRONZE),
        ("n_rejected", registry.SKIPPED_LINES),
        ("n_silver_rows", registry.SILVER),
    ],
    "fuel_rates": [
        ("n_landed", fuel.BRONZE),
        ("n_rejected", fuel.SKIPPED_ENTRIES),
        ("n_silver_rows", fuel.SILVER),
    ],
}


@dataclass(frozen=True)
class BackfillSources:
    archive: Archive
    registry_lines: DataFrame
    fuel_documents: DataFrame
    stored_elsewhere: DataFrame | None = None


def monthly_backfill(
    sources: BackfillSources,
    lake: Lake,
    start_date: date,
    end_date: date,
    file_limit: int | None = None,
    months_per_batch: int = 12,
) -> DataFrame:
    """Load positions, daily gold, registry dumps and fuel rates for the months from `start_date` to `end_date`.

    Load progress is tracked in the tables themselves, so a rerun resumes a failed run and picks up late-arriving
    input. `months_per_batch` bounds the work lost on failure and does not affect the result.
    `file_limit` restricts downloads to the first files by name for each feed and day.

    Returns the `backfill_report` for those months.
    """
    months = source_days(start_date, end_date)
    for offset in range(0, len(months), months_per_batch):
        batch = months[offset : offset + months_per_batch]
        run_concurrently(
            partial(_load_flights_and_registry, sources, lake, batch, file_limit),
            partial(
                fuel.load_fuel_rates,
                _filter_by_months(sources.fuel_documents, "doc_day", batch),
                lake,
            ),
        )
    return backfill_report(lake, months)


def backfill_report(lake: Lake, months: Sequence[date]) -> DataFrame:
    """Count landed inputs, failed URLs, rejected inputs and silver rows per month and load."""
    requested_df = create_local_df(
        lake.spark,
        product(months, _TABLES_BY_LOAD, ["asked"]),
        "month date, load string, counted string",
    )
    metric_dfs = [requested_df]
    for load_name, specs in _TABLES_BY_LOAD.items():
        for metric, spec in specs:
            if (table := lake.open(spec)).exists:
                label_cols = source_day(table.by), lit(load_name), lit(metric)
                metric_dfs.append(
                    table.read().select(*label_cols).toDF(*requested_df.columns)
                )
    counts = [
        count_if(col("counted") == metric).alias(metric)
        for metric in ["asked", *_COUNT_COLUMNS]
    ]
    return (
        union_batches(*metric_dfs)
        .groupBy("month", "load")
        .agg(*counts)
        .filter("asked > 0")
        .drop("asked")
    )


def _load_flights_and_registry(
    sources: BackfillSources, lake: Lake, months: list[date], file_limit: int | None
) -> None:
    """Load flights and the registry sequentially, since gold and the registry both write the aircraft serving table."""
    gold.land_first_files(sources.archive, lake, months, file_limit)
    silver = landing.convert_new_files(lake)
    run_concurrently(
        partial(positions.serve_positions, silver, lake, sources.stored_elsewhere),
        partial(gold.serve_gold, silver, lake),
    )
    registry.load_registry(
        _filter_by_months(sources.registry_lines, "dump_day", months), lake
    )


def _filter_by_months(df: DataFrame, day_col: str, months: list[date]) -> DataFrame:
    return df.filter(source_day(day_col).isin([day_literal(month) for month in months]))
