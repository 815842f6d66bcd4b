"""Serve a batch of requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.parallel import run_concurrently
from wakeline.plans import download, prepare
from wakeline.reports import requests
from wakeline.sources.archive import Archive
from wakeline.sources.dataset import Dataset
from wakeline.sources.lake import Lake
from wakeline.sources.table import TableSpec

UNANSWERED_REQUESTS = TableSpec("quarantine/requests/prepared")

# Maps each endpoint to its handler and input tables.
_ENDPOINT_HANDLERS = {
    "list": (requests.answer_list, "observations"),
    "details": (requests.answer_details, "aircraft", "observations"),
    "positions": (requests.answer_positions, "observations"),
    "stats": (requests.answer_statistics, "observations"),
    "co2": (requests.answer_co2, "observations", "aircraft", "fuel_rates"),
}


def serve_requests(
    requests_df: DataFrame, endpoint: str, dataset: Dataset, lake: Lake
) -> DataFrame:
    """Return responses for an endpoint and write rejected requests to `quarantine/requests/<endpoint>`."""
    if endpoint not in _ENDPOINT_HANDLERS:
        raise ValueError(
            f"There is no endpoint {endpoint!r}; choose from {list(_ENDPOINT_HANDLERS)}."
        )
    handler, *table_names = _ENDPOINT_HANDLERS[endpoint]
    rejected = requests.rejected_requests(
        requests_df.filter(col("endpoint") == endpoint)
    )
    responses, _ = run_concurrently(
        lambda: handler(requests_df, *dataset.tables(*table_names)),
        lambda: lake.open(f"quarantine/requests/{endpoint}").overwrite(rejected),
    )
    return responses


def serve_from_prepared(requests_df: DataFrame, lake: Lake) -> DataFrame:
    """Serve list, position and statistics requests using only the lake's prepared CSV tables.

    Unanswered requests are written to `UNANSWERED_REQUESTS`. Raises `FileNotFoundError` if `prepare_day` has not run.
    """
    tables = (
        prepare.prepared_aircraft(lake),
        prepare.prepared_positions(lake),
        prepare.prepared_statistics(lake),
    )
    responses, unanswered = requests.build_responses_from_prepared(requests_df, *tables)
    lake.open(UNANSWERED_REQUESTS).overwrite(unanswered)
    return responses


def download_prepare_answer(
    archive: Archive,
    requests_df: DataFrame,
    lake: Lake,
    days: Sequence[date] | None = None,
    file_limit: int | None = None,
) -> DataFrame:
    """Run the pipeline end to end from an empty lake: download snapshots, prepare CSV tables and serve requests."""
    download.download_day(archive, lake, days, file_limit)
    prepare.prepare_day(lake.read(download.RAW), lake, days)
    return serve_from_prepared(requests_df, lake)
