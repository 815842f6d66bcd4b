"""Convert snapshot files to observations so that every report can also run on downloaded data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    endswith,
    left,
    length,
    raise_error,
    row_number,
    struct,
    unix_date,
    when,
)

from wakeline.operators.lookup import Lookup
from wakeline.plans.quarantine import covered_days, screened
from wakeline.schemas import RECORD_FIELDS
from wakeline.scratch import materialize
from wakeline.sources.lake import OBSERVATIONS, Lake
from wakeline.sources.snapshots import (
    TimePolicy,
    explode_snapshots,
    file_names,
    read_snapshots,
    snapshot_files,
)
from wakeline.sources.table import TableSpec

QUARANTINE = TableSpec("quarantine/observations", by="batch_day")

# Each day has its own ID range, so days can be loaded and reprocessed in any order.
IDS_PER_DAY = 10**14

# Maps column names to source record fields where the two differ.
_RECORD_KEYS = {"db_flags": "dbFlags", "last_position": "lastPosition"}


def load_observations(
    source: DataFrame | str,
    lake: Lake,
    days: Sequence[date] | None = None,
    strict: bool = False,
) -> None:
    """Overwrite daily partitions of the observations table with one uncleaned row per snapshot record.

    `obs_id` is ordered by day, file name, feed, folder and position within the file. It depends only on
    that day's files. `received_at` is the file's `stored_at`, falling back to the load time.
    """
    table = lake.open(OBSERVATIONS)
    files = snapshot_files(lake.spark, source, days)
    received_at = coalesce(
        *{"stored_at"}.intersection(files.columns), current_timestamp()
    )
    listing = materialize(file_names(lake.spark, source, days), "file-names")
    target_days = covered_days(listing, days)

    field_map = {name: _RECORD_KEYS.get(name, name) for name in table.schema.names}
    fields = [key for key in field_map.values() if key in RECORD_FIELDS]
    parsed = read_snapshots(
        _with_file_no(files.withColumn("received_at", received_at), listing), fields
    )
    with screened(parsed, lake.open(QUARANTINE), target_days, strict) as snapshots:
        max_records_by_day = snapshots.groupBy("batch_day").agg(
            F.max("n_records").alias("ids_per_file")
        )
        # Safe to broadcast: there is only one row per day.
        with_ids_per_file = snapshots.join(broadcast(max_records_by_day), "batch_day")
        offset = col("file_no") * col("ids_per_file") + col("pos")
        offset = when(offset < IDS_PER_DAY, offset).otherwise(
            raise_error("A day has run out of observation ids.")
        )
        records = explode_snapshots(
            with_ids_per_file,
            TimePolicy.RECORD,
            carried=["file_no", "ids_per_file", "received_at"],
        )
        with_ids = records.withColumn(
            "obs_id", unix_date("batch_day") * IDS_PER_DAY + offset
        )
        table.replace_days(
            with_ids.select(*(col(key).alias(name) for name, key in field_map.items())),
            target_days,
        )


def _with_file_no(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Add `file_no`, ordered by file name and then folder within each day. The sequence may have gaps.

    A day has far fewer distinct names and folders than files, so joining their indexes as lookups avoids
    shuffling the payloads.
    """
    ends_with_name = endswith("file_path", "file_name")
    prefix_length = length("file_path") - when(
        ends_with_name, length("file_name")
    ).otherwise(0)
    folder = struct(
        "feed",
        left("file_path", prefix_length).alias("path"),
        ends_with_name.alias("is_parent"),
    )
    files = files.withColumn("folder", folder)
    listing = listing.withColumn("folder", folder)
    for key in ("file_name", "folder"):
        window = Window.partitionBy("batch_day")
        columns = {
            f"{key}_no": row_number().over(window.orderBy(key)) - 1,
            f"n_{key}s": count("*").over(window),
        }
        numbered = listing.select("batch_day", key).distinct().withColumns(columns)
        files = Lookup(numbered, ["batch_day", key]).attach_to(
            files, "left", row_id="file_path"
        )
    return files.withColumn(
        "file_no", col("file_name_no") * col("n_folders") + col("folder_no")
    )
