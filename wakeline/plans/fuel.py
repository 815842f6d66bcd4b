"""Load fuel rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from wakeline.operators.frames import filter_by_days
from wakeline.sources.fuel import (
    drop_missing_rates,
    read_fuel_documents,
    skipped_entries,
    unpivot_fuel_rates,
)
from wakeline.sources.lake import FUEL_RATES, Lake
from wakeline.sources.sinks import upsert_new_days, write_if_absent
from wakeline.sources.table import TableSpec

BRONZE = TableSpec("bronze/fuel_documents", by="doc_day")
SILVER = TableSpec("silver/fuel_rates", by="doc_day")
SKIPPED_ENTRIES = TableSpec("quarantine/fuel_rates", by="doc_day")


def load_fuel_rates(
    source: DataFrame | Mapping[date, str],
    lake: Lake,
    days: Sequence[date] | None = None,
) -> None:
    """Write each document to bronze and its parsed snapshot to silver, then upsert its rates by aircraft type.

    `source` is a DataFrame matching `schemas.FUEL_DOCUMENTS` or a mapping from day to JSON file. Documents
    already in bronze are skipped, and documents with no valid entries leave the rates unchanged.
    """
    documents = (
        source
        if isinstance(source, DataFrame)
        else read_fuel_documents(lake.spark, source)
    )
    bronze = lake.open(BRONZE)
    silver = lake.open(SILVER)
    write_if_absent(bronze, filter_by_days(documents, "doc_day", days))
    if new_days := silver.days_behind(bronze):
        entries = unpivot_fuel_rates(bronze.read(new_days))
        lake.open(SKIPPED_ENTRIES).replace_days(skipped_entries(entries), new_days)
        silver.replace_days(drop_missing_rates(entries), new_days, follows=bronze)
    (rates_table,) = lake.ensure_tables([FUEL_RATES])
    upsert_new_days(rates_table, [silver], rates_table.schema.names, ["aircraft_type"])
