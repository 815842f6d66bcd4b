"""Batch processing of API requests (`schemas.API_REQUESTS`) using a few joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from wakeline.functions.days import parse_day
from wakeline.operators.frames import union_batches
from wakeline.operators.lookup import Lookup
from wakeline.operators.ordering import expand_range, number_rows
from wakeline.operators.sequences import time_slice
from wakeline.reports import lookups
from wakeline.reports.emissions import fleet_co2
from wakeline.reports.fleet import (
    IDENTITY_COLUMNS,
    STATISTICS_COLUMNS,
    select_with_icao,
    aircraft_stats,
    distinct_aircraft,
)
from wakeline.reports.positions import TRACK_ORDER, select_positions

PAGED_ENDPOINTS = ["list", "details", "positions"]
ENDPOINTS = [*PAGED_ENDPOINTS, "stats", "co2"]


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed `event_day`, the page bounds `first_row` and `end_row`, and any error as `problem`."""
    endpoint = col("endpoint")
    default_size = when(endpoint == "positions", lookups.POSITIONS_PER_PAGE).otherwise(
        lookups.AIRCRAFT_PER_PAGE
    )
    size = coalesce("num_results", default_size).cast("bigint")
    page = coalesce("page", lit(0)).cast("bigint")
    validation_error = (
        when(~endpoint.isin(ENDPOINTS), "unknown_endpoint")
        .when(
            endpoint.isin(PAGED_ENDPOINTS),
            when((size < 0) | (page < 0), "negative_paging"),
        )
        .when(isnull("icao"), "missing_icao")
        .when((endpoint == "co2") & isnull("event_day"), "invalid_day")
    )
    parsed_columns = {
        "event_day": parse_day("day_text"),
        "first_row": page * size,
        "end_row": (page + 1) * size,
    }
    return requests.withColumns(parsed_columns).withColumn("problem", validation_error)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, with the reason in `problem`."""
    rejected = validate_requests(requests).filter(isnotnull("problem"))
    return rejected.select(
        "request_id", "endpoint", "icao", "day_text", "num_results", "page", "problem"
    )


def answer_list(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return pages of observed aircraft identities, ordered by address, registration and type."""
    return _paginate_list(
        _filter_valid_requests(requests, "list"),
        distinct_aircraft(observations),
        IDENTITY_COLUMNS,
    )


def answer_details(
    requests: DataFrame, aircraft: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return pages of the stored aircraft that have observations, ordered by address."""
    observed = aircraft.join(select_with_icao(observations).distinct(), "icao").select(
        *lookups.DETAIL_COLUMNS
    )
    return _paginate_list(
        _filter_valid_requests(requests, "details"), observed, ["icao"]
    )


def answer_positions(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return pages of track positions in time order.

    Positions are numbered in one global sort by aircraft and time, so even a long track is spread across
    tasks. Each page is then a range of row numbers, offset by the first row number of its track.
    """
    valid_requests = _filter_valid_requests(requests, "positions").select(
        "request_id", "icao", "first_row", "end_row"
    )
    entries, _ = number_rows(
        _prune_to_requested_pages(select_positions(observations), valid_requests),
        ["icao", *TRACK_ORDER],
    )
    track_ranges = entries.groupBy("icao").agg(
        F.min("row_no").alias("start"), count("*").alias("length")
    )
    return _join_page_entries(
        Lookup(track_ranges, ["icao"]).attach_to(valid_requests), entries
    )


def answer_statistics(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each requested aircraft's extreme values and emergency flag, or defaults if never observed."""
    valid_requests = _filter_valid_requests(requests, "stats").select(
        "request_id", "icao"
    )
    return lookups.first_or_default(
        valid_requests, aircraft_stats(observations), lookups.DEFAULT_STATISTICS
    )


def build_responses_from_prepared(
    requests: DataFrame,
    aircraft: DataFrame,
    positions: DataFrame,
    statistics: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the combined responses and the rejected requests for the list, positions and stats endpoints.

    `statistics` has one row per address. Stats requests with no match are rejected as 'unknown_aircraft'.
    """
    stats_lookup = Lookup(statistics, ["icao"])
    stats_requests = _filter_valid_requests(requests, "stats")
    responses = {
        "list": _paginate_list(
            _filter_valid_requests(requests, "list"), aircraft, IDENTITY_COLUMNS
        ),
        "positions": answer_positions(
            requests, positions.withColumnRenamed("icao", "hex")
        ),
        "stats": stats_lookup.attach_to(
            stats_requests.select("request_id", "icao")
        ).withColumn("row_no", lit(0).cast("bigint")),
    }
    combined = union_batches(
        *(
            df.withColumn("endpoint", lit(endpoint))
            for endpoint, df in responses.items()
        )
    )
    malformed = rejected_requests(requests.filter(col("endpoint").isin(*responses)))
    unmatched = stats_lookup.attach_to(stats_requests, "left_anti").withColumn(
        "problem", lit("unknown_aircraft")
    )
    return (
        combined.select(
            "request_id",
            "row_no",
            "endpoint",
            *IDENTITY_COLUMNS,
            *TRACK_ORDER,
            *STATISTICS_COLUMNS,
        ),
        malformed.union(unmatched.select(*malformed.columns)),
    )


def answer_co2(
    requests: DataFrame,
    observations: DataFrame,
    aircraft: DataFrame,
    fuel_rates: DataFrame,
) -> DataFrame:
    """Return flight hours and CO2 per requested aircraft and day, or zero hours and null CO2 if not observed."""
    valid_requests = _filter_valid_requests(requests, "co2").select(
        "request_id", "icao", "event_day"
    )
    co2_lookup = Lookup(
        fleet_co2(observations, aircraft, fuel_rates), ["icao", "event_day"]
    )
    return (
        co2_lookup.attach_to(valid_requests, "left")
        .select(*valid_requests.columns, "hours_flown", "co2")
        .fillna(0.0, "hours_flown")
    )


def _filter_valid_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    return validate_requests(requests.filter(col("endpoint") == endpoint)).filter(
        isnull("problem")
    )


def _prune_to_requested_pages(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """Drop the time slices after each track's last requested page, using row counts to avoid sorting them."""
    row_limits = requests.groupBy("icao").agg(F.max("end_row").alias("depth"))
    slice_window = Window.partitionBy("icao").orderBy("slice")
    last_slices = (
        positions.groupBy("icao", time_slice().alias("slice"))
        .count()
        .withColumn("n_earlier", F.sum("count").over(slice_window) - col("count"))
        .join(row_limits, "icao")
        .filter(col("n_earlier") < col("depth"))
        .groupBy("icao")
        .agg(F.max("slice").alias("last_slice"))
    )
    with_cutoff = Lookup(last_slices, ["icao"]).attach_to(positions)
    return with_cutoff.filter(time_slice() <= col("last_slice")).drop("last_slice")


def _paginate_list(
    requests: DataFrame, entries: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    numbered, row_count = number_rows(entries, order_by, is_unique=True)
    return _join_page_entries(
        requests.withColumns({"start": lit(0), "length": lit(row_count)}), numbered
    )


def _join_page_entries(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each page to its rows among the `length` numbered entries beginning at `start`.

    Using the row number as the join key limits skew: a hot page is spread over one key per row.
    """
    ranges = pages.select(
        "request_id", "start", "first_row", least("end_row", "length").alias("end_row")
    )
    offsets = expand_range(ranges, "first_row", "end_row", "place")
    requested_rows = offsets.select(
        "request_id", "place", (col("start") + col("place")).alias("row_no")
    )
    # Force a sort-merge join: Spark sizes the expanded side from the few input requests and could broadcast it.
    joined = requested_rows.join(entries.hint("merge"), "row_no")
    return joined.drop("row_no").withColumnRenamed("place", "row_no")
