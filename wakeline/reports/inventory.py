"""Data lake inventory and completeness reports. `objects` is the lake's listing (see `schemas.LAKE_OBJECTS`)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from wakeline.functions import file_names
from wakeline.functions.days import (
    DAY_FOLDER_PATTERN,
    Calendar,
    parse_folder_day,
    source_days,
)
from wakeline.operators.frames import union_batches
from wakeline.operators.keyed import first_per_key
from wakeline.sources.folders import list_files
from wakeline.sources.index_pages import (
    FOLDER_KEY,
    NAME_ORDER,
    PAGE_ORDER,
    first_n_files,
    pending_files,
    snapshot_links,
)

FILES_PER_RUN = 100

_DATED_KEY_PATTERN = rf"\A([^/]+)/([^/]+)/({DAY_FOLDER_PATTERN})/[^/]+\z"
_BRONZE_FOLDER_PATTERN = r"(?s)\Abronze/(.*?)/(\d{4}/\d\d/\d\d)/"


def lake_inventory(spark: SparkSession, objects: DataFrame | str) -> DataFrame:
    """Count objects and bytes per layer, feed and day, from a listing or from the lake's root folder.

    Keys that do not match `<layer>/<feed>/<date>/<name>` are grouped into one row with null layer, feed and day.
    """
    listing = objects if isinstance(objects, DataFrame) else list_files(spark, objects)
    layer, feed, folder = (
        regexp_extract("object_key", _DATED_KEY_PATTERN, group) for group in (1, 2, 3)
    )
    totals = {
        "n_objects": count("*"),
        "n_snapshots": count_if(file_names.is_snapshot_name("object_key")),
        "n_empty": count_if(col("size_bytes") == 0),
        "n_bytes": F.sum("size_bytes"),
    }
    return (
        listing.groupBy(
            layer.alias("layer"), feed.alias("feed"), folder.alias("folder")
        )
        .agg(*(total.alias(name) for name, total in totals.items()))
        .withColumn("batch_day", parse_folder_day("folder"))
        .withColumns(
            {
                name: when(isnotnull("batch_day"), col(name))
                for name in ("layer", "feed")
            }
        )
        .groupBy("layer", *FOLDER_KEY)
        .agg(*(F.sum(name).alias(name) for name in totals))
    )


def pending_downloads(
    pages: DataFrame, objects: DataFrame, file_limit: int = FILES_PER_RUN
) -> DataFrame:
    """Build the next run's download queue per feed and day, under both file limit policies.

    'cap_first' considers only the first files in name order, so reruns converge. 'cap_last' takes the
    next files in page order that are not in bronze, so reruns advance through the backlog.
    """
    links = snapshot_links(pages).select(*FOLDER_KEY, *NAME_ORDER)
    listed_files = first_per_key(
        links, [*FOLDER_KEY, "file_name"], PAGE_ORDER
    ).withColumn("object_key", file_names.layer_key("bronze", *FOLDER_KEY, "file_name"))
    policies = {
        "cap_first": (first_n_files(listed_files, file_limit, NAME_ORDER), NAME_ORDER),
        "cap_last": (listed_files, PAGE_ORDER),
    }
    queues = [
        first_n_files(
            pending_files(candidates, objects, "object_key"), file_limit, order_by
        ).select(*FOLDER_KEY, lit(policy).alias("policy"), "file_name", "queue_no")
        for policy, (candidates, order_by) in policies.items()
    ]
    return union_batches(*queues)


def missing_snapshots(raw_snapshots: DataFrame) -> DataFrame:
    """Find the ranges of five-second slots for which a downloaded day has no non-empty file."""
    # A day has a fixed number of slots, which bounds this set. Sentinel slots expose gaps at either end of the day.
    present_slots = sort_array(
        collect_set(when(col("body") != "", file_names.file_name_to_slot("file_name")))
    )
    slot_pairs = arrays_zip(
        array_prepend("present", -1), array_append("present", file_names.SLOTS_PER_DAY)
    )
    return (
        raw_snapshots.groupBy(*FOLDER_KEY)
        .agg(present_slots.alias("present"))
        .select(*FOLDER_KEY, inline(slot_pairs).alias("before", "after"))
        .filter(col("after") - col("before") > 1)
        .select(
            *FOLDER_KEY,
            file_names.slot_to_file_name(col("before") + 1).alias("first_missing"),
            file_names.slot_to_file_name(col("after") - 1).alias("last_missing"),
            (col("after") - col("before") - 1).cast("bigint").alias("n_missing"),
        )
    )


def months_to_backfill(
    pages: DataFrame, objects: DataFrame, first: date, last: date, base_url: str
) -> DataFrame:
    """List each feed's source days with no bronze snapshot, for the months from `first` to `last`."""
    feed, folder = (
        regexp_extract("object_key", _BRONZE_FOLDER_PATTERN, group) for group in (1, 2)
    )
    bronze_days = (
        _filter_bronze_snapshots(objects)
        .select(feed.alias("feed"), folder.alias("folder"))
        .distinct()
        .select("feed", parse_folder_day("folder").alias("batch_day"))
    )
    indexed_days = collect_set(when(isnotnull("html"), col("batch_day")))
    return (
        pages.groupBy("feed")
        .agg(indexed_days.alias("indexed_days"))
        .withColumn("batch_day", Calendar(source_days(first, last)).each())
        .join(bronze_days, FOLDER_KEY, "left_anti")
        .select(
            *FOLDER_KEY,
            file_names.index_url(base_url, *FOLDER_KEY).alias("index_url"),
            array_contains("indexed_days", col("batch_day")).alias("has_index"),
        )
    )


def silver_backlog(objects: DataFrame) -> DataFrame:
    """List the bronze snapshots without an up-to-date silver file, with the reason for each."""
    bronze = _filter_bronze_snapshots(objects).withColumn(
        "silver_key", file_names.silver_key("object_key")
    )
    silver = objects.filter(col("object_key").startswith("silver/")).select(
        struct("*").alias("silver")
    )
    reason = (
        when(isnull("silver_key"), "bad_key")
        .when(col("size_bytes") == 0, "empty_bronze")
        .when(isnull("silver"), "missing")
        .when(col("silver.size_bytes") == 0, "empty_silver")
        .when(col("silver.modified_at") < col("modified_at"), "stale")
    )
    return (
        # Avoid null-key skew: rows with an invalid key join on their own bronze key, which never matches.
        bronze.join(
            silver,
            coalesce("silver_key", "object_key") == col("silver.object_key"),
            "left",
        )
        .select(
            col("object_key").alias("bronze_key"), "silver_key", reason.alias("reason")
        )
        .filter(isnotnull("reason"))
    )


def _filter_bronze_snapshots(objects: DataFrame) -> DataFrame:
    return objects.filter(
        col("object_key").startswith("bronze/")
        & file_names.is_snapshot_name("object_key")
    )
