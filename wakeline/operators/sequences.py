"""Lag/lead and run detection (sessionization) for sequences too large for a single task.

A window partitioned by aircraft would send all rows of a shared address to one task. To avoid this skew,
each sequence is split into time slices that are windowed independently, and only boundary rows or
aggregates are combined across slices. The cross-slice data for a key then scales with its time span
rather than its row count.

Functions on points take a DataFrame with the key, a `ts` that is unique per key, and any additional
columns. Those that link points add the structs `point`, `previous` and `next`, each containing all
non-key columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

SLICE_SECONDS = 600

# A partition is considered skewed if duplicates push its rows per distinct (key, ts) above this ratio.
MAX_ROWS_PER_TIMESTAMP = 1.5


def time_slice(offset: Column | float = 0) -> Column:
    """Return the slice of `ts`. Non-nullable, as a join would otherwise filter only one side and prevent scan reuse."""
    return coalesce(floor((col("ts") + offset) / SLICE_SECONDS), lit(0))


class TimeSlicePartitioner:
    """Partition by key and time slice so that all windows and aggregations within a slice share one shuffle.

    The input may contain duplicate timestamps, and this shuffle has no map-side combine. The key and `ts` are
    therefore scanned up front, and `is_crowded` flags rows in partitions that duplicates would skew.
    Deduplicate those rows before the shuffle.

    If `lend_seconds` is set, each row is also replicated to slices that start within that many seconds after it.
    """

    def __init__(
        self, df: DataFrame, key: str, lend_seconds: Column | float | None = None
    ):
        conf = df.sparkSession.conf
        initial_partitions = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        self._n_partitions = int(
            initial_partitions or conf.get("spark.sql.shuffle.partitions")
        )
        self._key = key
        self._slices = (
            time_slice()
            if lend_seconds is None
            else _explode_slices(0, lend_seconds + 1)
        )

        partition_id = pmod(F.hash(key, time_slice()), self._n_partitions)
        is_skewed = count("*") > MAX_ROWS_PER_TIMESTAMP * approx_count_distinct(
            xxhash64(key, "ts")
        )
        skewed_partitions = (
            df.groupBy(partition_id)
            .agg(is_skewed.alias("is_swollen"))
            .filter("is_swollen")
        )
        self.is_crowded = partition_id.isin(
            [row[0] for row in skewed_partitions.collect()]
        )

    def shuffle(self, df: DataFrame) -> DataFrame:
        """Add `_slice` and repartition by key and slice."""
        # Without an explicit count, AQE would coalesce partitions by compressed size, giving each task more to sort.
        return df.withColumn("_slice", self._slices).repartition(
            self._n_partitions, self._key, "_slice"
        )


def compact_segments(
    points: DataFrame, key: str, state: Column, max_gap_seconds: float, **aggs: Column
) -> DataFrame:
    """Aggregate points shuffled by `TimeSlicePartitioner` into a few rows per segment, without another shuffle.

    A segment ends at a change in `state`, a gap longer than `max_gap_seconds`, or a slice boundary. Within a
    segment, points that differ only in `ts` and the `aggs` columns collapse into one row with their latest `ts`,
    their count `n_points`, the `aggs` aggregates, and the `start_ts` of the whole segment.
    """
    slice_window = Window.partitionBy(key, "_slice").orderBy("ts")
    gap = col("ts") - lag("ts").over(slice_window)
    is_segment_start = (
        gap.isNull()
        | (gap > max_gap_seconds)
        | ~state.eqNullSafe(lag(state).over(slice_window))
    )
    all_aggs = {"ts": F.max("ts"), "n_points": count("*"), **aggs}
    return (
        points.withColumn("start_ts", when(is_segment_start, col("ts")))
        .withColumn(
            "start_ts", F.max("start_ts").over(_cumulative_window(slice_window))
        )
        .groupBy(*(name for name in points.columns if name not in all_aggs), "start_ts")
        .agg(*(expr.alias(name) for name, expr in all_aggs.items()))
        .drop("_slice")
    )


def with_adjacent_points(
    points: DataFrame, key: str, within_seconds: float
) -> DataFrame:
    """Add each point's previous and next point, if they are at most `within_seconds` away.

    Points near a slice boundary are replicated to the adjacent slice, so one shuffle is enough. Input shuffled by
    `TimeSlicePartitioner` needs none, but only rows it replicated are visible across slices, so `next` never is.
    """
    overlap = within_seconds + 1
    sliced_df = (
        points
        if "_slice" in points.columns
        else points.withColumn("_slice", _explode_slices(-overlap, overlap))
    )
    neighbour_cols = {
        name: when(F.abs(col(f"{name}.ts") - col("ts")) <= within_seconds, col(name))
        for name in ("previous", "next")
    }
    linked_df = _link_within_slices(sliced_df, key)
    return (
        linked_df.filter(col("_slice") == time_slice())
        .withColumns(neighbour_cols)
        .drop("_slice")
    )


def with_neighbours(points: DataFrame, key: str) -> DataFrame:
    """Add each point's previous and next point, regardless of the time gap."""
    linked_df = _link_within_slices(
        points.withColumn("_slice", time_slice()), key
    ).drop("_slice")
    # A boundary row's missing neighbour is the adjacent boundary row, so only those rows need a per-key window.
    key_window = Window.partitionBy(key).orderBy("ts")
    boundary_df = linked_df.filter(_is_slice_boundary()).withColumns(
        {
            "previous": coalesce("previous", lag("point").over(key_window)),
            "next": coalesce("next", lead("point").over(key_window)),
        }
    )
    return linked_df.filter(~_is_slice_boundary()).unionByName(boundary_df)


def with_runs(
    points: DataFrame,
    key: str,
    is_member: Callable[[Column], Column],
    max_gap_seconds: float,
    start_col: str = "ts",
) -> DataFrame:
    """Return the points that belong to a run, with their neighbours and a `run_no` starting at 1 per key.

    A run ends at a non-member point or a gap longer than `max_gap_seconds`. `is_member` takes a point
    struct and must not return null. Gaps are measured from one point's `ts` to the next point's `start_col`.
    """

    def flag_run_start(previous: Column, point: Column) -> Column:
        continues_run = (
            previous.isNotNull()
            & is_member(previous)
            & (point[start_col] - previous.ts <= max_gap_seconds)
        )
        return (is_member(point) & ~continues_run).cast("int")

    # Whether a slice's first point starts a run depends on the previous slice and is resolved below.
    run_start_flag = when(isnull("previous"), 0).otherwise(
        flag_run_start(col("previous"), col("point"))
    )
    slice_window = _cumulative_window(Window.partitionBy(key, "_slice").orderBy("ts"))
    linked_df = _link_within_slices(
        points.withColumn("_slice", time_slice()), key
    ).withColumn("_opened", F.sum(run_start_flag).over(slice_window))

    key_window = Window.partitionBy(key).orderBy("_slice")
    n_run_starts = flag_run_start(col("_before"), col("first")) + col("opened")
    slice_summaries = (
        linked_df.filter(_is_slice_boundary())
        .groupBy(key, "_slice")
        .agg(
            F.min("point").alias("first"),
            F.max("point").alias("last"),
            F.max("_opened").alias("opened"),
        )
        .withColumns(
            {
                "_before": lag("last").over(key_window),
                "_after": lead("first").over(key_window),
            }
        )
        .withColumn(
            "_offset",
            F.sum(n_run_starts).over(_cumulative_window(key_window)) - col("opened"),
        )
        .select(key, "_slice", "_before", "_after", "_offset")
    )
    return (
        linked_df.filter(is_member(col("point")))
        .join(slice_summaries, [key, "_slice"])
        .select(
            *points.columns,
            coalesce("previous", "_before").alias("previous"),
            coalesce("next", "_after").alias("next"),
            (col("_offset") + col("_opened")).cast("int").alias("run_no"),
        )
    )


def _explode_slices(first_offset: float, last_offset: Column | float) -> Column:
    return explode(sequence(time_slice(first_offset), time_slice(last_offset)))


def _link_within_slices(points: DataFrame, key: str) -> DataFrame:
    payload_cols = [
        name for name in points.columns if name not in (key, "_slice", "ts")
    ]
    slice_window = Window.partitionBy(key, "_slice").orderBy("ts")
    point = struct("ts", *payload_cols)
    linked_df = points.withColumns(
        {
            "previous": lag(point).over(slice_window),
            "next": lead(point).over(slice_window),
        }
    )
    return linked_df.withColumn("point", point)


def _is_slice_boundary() -> Column:
    return isnull("previous") | isnull("next")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
