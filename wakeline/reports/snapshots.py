"""File-level reports on snapshots. See `sources.snapshots` for the input format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    md5,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from wakeline.functions.json_values import json_kind, type_tag
from wakeline.operators.lookup import Lookup
from wakeline.scratch import materialize
from wakeline.sources.documents import with_document
from wakeline.sources.snapshots import (
    FILE_COLUMNS,
    ValidationLevel,
    filter_snapshot_files,
    is_usable,
    normalize_envelope,
    read_snapshots,
    with_decoded_text,
)


def snapshot_centroid(files: DataFrame) -> DataFrame:
    """Compute each file's map centre as the arithmetic mean of `lat` and `lon`, or (0, 0) if either has no values."""
    axes = ["lat", "lon"]

    def mean(axis: str) -> Column:
        values = array_compact(f"records.{axis}")
        return try_divide(
            aggregate(values, lit(0.0), lambda total, value: total + value),
            size(values),
        )

    has_coordinates = isnotnull("lat") & isnotnull("lon")
    centroid = [
        when(has_coordinates, col(axis)).otherwise(0.0).alias(f"center_{axis}")
        for axis in axes
    ]
    return (
        read_snapshots(files, axes, ValidationLevel.ENVELOPE)
        .filter(is_usable() & isnotnull("records"))
        .withColumns({axis: mean(axis) for axis in axes})
        .select("file_path", col("now").alias("ts"), "n_records", *centroid)
    )


def snapshot_field_drift(files: DataFrame) -> DataFrame:
    """Report schema drift: daily record counts per field and JSON type, and the day each pair first appeared."""
    documents = with_document(with_decoded_text(filter_snapshot_files(files)), "text")
    record_fields = (
        normalize_envelope(documents, "map<string, variant>")
        .select("batch_day", explode("records").alias("record"))
        .filter(isnotnull("record"))
        .select("batch_day", posexplode_outer("record").alias("pos", "field", "value"))
    )
    # Count each record at its first key (or the null row for {}) to get the totals in the same pass.
    counts = record_fields.groupBy(
        "batch_day", "field", type_tag("value").alias("tag")
    ).agg(
        count("*").alias("n_records"),
        count_if(coalesce("pos", lit(0)) == 0).alias("n_opened"),
    )
    counts = materialize(counts, "field-counts")
    totals = counts.groupBy("batch_day").agg(F.sum("n_opened").alias("n_total"))
    return (
        counts.filter(isnotnull("field"))
        .groupBy("batch_day", "field", json_kind(col("tag")).alias("kind"))
        .agg(F.sum("n_records").alias("n_records"))
        .join(totals, "batch_day")
        .withColumn("share", col("n_records") / col("n_total"))
        .withColumn(
            "first_day", F.min("batch_day").over(Window.partitionBy("field", "kind"))
        )
        .drop("n_total")
    )


def repeated_snapshots(files: DataFrame) -> DataFrame:
    """Find files with the same `now` as an earlier file (`original`) from the same feed and day.

    A stalled receiver keeps serving its last snapshot, and every such file inflates the record counts.
    `is_copy` distinguishes this from a frozen clock, where `now` repeats but positions still change.
    """
    snapshot_key = ["feed", "batch_day", "now"]
    snapshots = read_snapshots(
        files, ["hex", "lat", "lon"], ValidationLevel.RUNNING_CLOCK
    ).filter(is_usable())
    digest = md5(coalesce(to_json("records"), lit("[]"))).alias("digest")
    summaries = materialize(
        snapshots.select(*FILE_COLUMNS, "now", "n_records", digest), "file-digests"
    )
    originals = (
        summaries.groupBy(*snapshot_key)
        .agg(
            count("*").alias("n_files"),
            F.min(struct("file_path", "digest")).alias("first"),
        )
        .filter(col("n_files") > 1)
    )
    return (
        Lookup(originals, snapshot_key)
        .attach_to(summaries)
        .filter(col("file_path") > col("first.file_path"))
        .withColumns(
            {
                "original": col("first.file_path"),
                "is_copy": col("digest") == col("first.digest"),
            }
        )
        .select("file_path", *snapshot_key, "n_records", "original", "is_copy")
    )


def verdict_summary(validation_results: DataFrame) -> DataFrame:
    """Count files, records and errors per feed and day. `errors` maps each failing `verdict` to its file count."""
    error = when(~is_usable(), struct("verdict", "n_files"))
    return (
        validation_results.groupBy("feed", "batch_day", "verdict")
        .agg(
            count("*").alias("n_files"),
            F.sum(coalesce("n_records", lit(0))).alias("n_records"),
        )
        .groupBy("feed", "batch_day")
        .agg(
            F.sum("n_files").alias("n_files"),
            F.sum("n_records").alias("n_records"),
            F.sum(when(is_usable(), 0).otherwise(col("n_files"))).alias("n_errors"),
            map_from_entries(sort_array(collect_list(error))).alias("errors"),
        )
    )
