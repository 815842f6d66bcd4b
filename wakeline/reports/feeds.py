"""Feed reliability and coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    unix_micros,
    when,
)

from wakeline.functions.days import utc_day
from wakeline.operators.ordering import exact_median
from wakeline.reports.positions import select_keyed_reports
from wakeline.scratch import materialize
from wakeline.sources.index_pages import FOLDER_KEY

# Normal range of arrival delays. A median outside it is attributed to clock skew in the feed.
EXPECTED_DELAY_RANGE_SECONDS = (0, 10)

# Feeds give the same observation slightly different timestamps, so they are compared in one-minute buckets.
COVERAGE_SECONDS = 60


def feed_clock_offsets(observations: DataFrame) -> DataFrame:
    """Summarize the delay from a snapshot's timestamp to its first report's arrival, per feed and batch day.

    The median is robust to a few late arrivals, so it is used to classify `clock` as 'slow', 'fast'
    or 'right'. Clock skew shifts positions to another day and fragments tracks that span feeds.
    """
    first_received = unix_micros(F.min("received_at")) / 1e6
    snapshots = (
        observations.filter(isnotnull("ts"))
        .groupBy(*FOLDER_KEY, "ts")
        .agg(first_received.alias("received"))
    )
    delays = materialize(
        snapshots.select(
            *FOLDER_KEY, (col("received") - col("ts")).alias("delay")
        ).dropna(),
        "delays",
    )
    delay_stats = delays.groupBy(*FOLDER_KEY).agg(
        count("*").alias("n_snapshots"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
    )
    lower_bound, upper_bound = EXPECTED_DELAY_RANGE_SECONDS
    clock = (
        when(col("median") < lower_bound, "fast")
        .when(col("median") > upper_bound, "slow")
        .otherwise("right")
    )
    return delay_stats.join(
        exact_median(delays, FOLDER_KEY, "delay"), FOLDER_KEY
    ).select(
        *delay_stats.columns, col("median").alias("median_delay"), clock.alias("clock")
    )


def feed_contribution(observations: DataFrame) -> DataFrame:
    """Count the aircraft-minutes each feed covers per UTC day, and those that no other feed covers.

    A feed with a low `sole_share` mostly duplicates other feeds and could be excluded from downloads.
    """
    minute = floor(col("ts") / COVERAGE_SECONDS).alias("minute")
    coverage = (
        select_keyed_reports(
            observations, "feed", minute, utc_day("ts").alias("event_day")
        )
        .drop("ts")
        .distinct()
    )
    exclusive_coverage = (
        coverage.groupBy("icao", "minute", "event_day")
        .agg(count("*").alias("n_feeds"), F.min("feed").alias("feed"))
        .filter(col("n_feeds") == 1)
    )
    is_exclusive = isnotnull("n_feeds")
    return (
        coverage.unionByName(exclusive_coverage, allowMissingColumns=True)
        .groupBy("feed", "event_day")
        .agg(
            count_distinct("icao").alias("n_aircraft"),
            count_if(~is_exclusive).alias("n_minutes"),
            count_if(is_exclusive).alias("n_sole_minutes"),
        )
        .withColumn("sole_share", col("n_sole_minutes") / col("n_minutes"))
    )
