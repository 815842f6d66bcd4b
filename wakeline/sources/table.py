"""Versioned Parquet and CSV tables with atomic writes.

Overwriting a directory in place loses data if the job fails or reads from that same directory.
Each write therefore goes to a new directory, and a versioned manifest lists the table's directories:

    <table>/data/write=<id>/[<day column>=<day>/[utc_hour=<hour>/]]part-*
    <table>/_versions/<number>.json
    _commits/<id>                     the status of a multi-table commit

Files are never moved or deleted. `unused_folders` lists what a retention policy may expire.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wakeline.filesystem import FileSystem
from wakeline.functions.days import utc_day, utc_hour
from wakeline.operators.frames import distinct_days, create_local_df
from wakeline.parallel import run_concurrently
from wakeline.sources import csv_files

# Spark's partition name for null values.
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HOUR_COLUMN = "utc_hour"

# Beyond this many time ranges, predicate pushdown costs more than it saves.
_MAX_PUSHDOWN_RANGES = 100

Days = Iterable[date | None]


@dataclass(frozen=True)
class TableSpec:
    """A table's location in the lake, date partition column (`by`) and initial schema.

    Days can be subpartitioned by the column `then_by`, or by hour using `timed_by`, a SQL expression for the
    row's time in epoch seconds. Hourly partitions let a small update read and rewrite only the affected hours.
    `sorted_by` sorts each file by commonly filtered columns, so Parquet statistics allow data skipping.
    """

    name: str
    by: str | None = None
    schema: str | None = None
    format: str = "parquet"
    then_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    timed_by: str | None = None


class Part(NamedTuple):
    """The output of one write to one day or hour partition, and how many times its rows have been compacted."""

    folder: str
    day: str | None
    version: int
    hour: int | None = None
    n_merges: int = 0


class StagedWrite(NamedTuple):
    """Files that have been written but not yet committed to the table."""

    parts: list[Part]
    schema: StructType


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has modified a table since this job opened it."""


class Table:
    """A snapshot of a table taken when it was opened, plus any writes made through this instance.

    A write can list its upstream tables in `follows`. Their versions are checkpointed atomically
    with the data, so a restarted job resumes with exactly the unprocessed input.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.name = spec.name
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self._data = f"{self.path}/data"
        self._files = FileSystem(spark, self.path)
        latest_manifest = self._files.last_name(f"{self.path}/_versions/*.json")
        state = (
            json.loads(
                self._files.read_text(f"{self.path}/_versions/{latest_manifest}")
            )
            if latest_manifest
            else {}
        )
        self.version: int = state.get("version", 0)
        self._commits = f"{root.rstrip('/')}/_commits"
        self._open_commit: str | None = None
        if "commit" in state and not self._is_committed(state["commit"]):
            self._open_commit, state = state["commit"], state["before"]
        self._state = {
            key: value
            for key, value in state.items()
            if key not in ("commit", "before")
        }
        self.by: str | None = state.get("by", spec.by)
        self.schema = (
            StructType.fromJson(state["schema"])
            if state
            else _parse_declared_schema(spec)
        )
        self._format: str = state.get("format", spec.format)
        self._then_by: str | None = state.get("then_by", spec.then_by)
        self._sorted_by: Sequence[str] = state.get("sorted_by", spec.sorted_by)
        self._timed_by: str | None = state.get("timed_by") if state else spec.timed_by
        self._parts = [Part(*part) for part in state.get("parts", [])]
        self._followed: dict[str, int] = state.get("followed", {})

    @property
    def exists(self) -> bool:
        return bool(self._state)

    def days(self, since: int = 0) -> set[date | None]:
        """Return the partition dates with rows written after version `since`."""
        partition_values = {
            part.day for part in self._parts if part.day and part.version > since
        }
        return {
            None if value == _NULL_DAY_PARTITION else date.fromisoformat(value)
            for value in partition_values
        }

    def parts(
        self, days: Days | None = None, since: int = 0, until: int | None = None
    ) -> list[Part]:
        """Return the current parts, optionally filtered by `days` and the version range (`since`, `until`]."""
        target_days = None if days is None else self._day_names(days)
        until = self.version if until is None else until
        parts_in_range = [part for part in self._parts if since < part.version <= until]
        return [
            part
            for part in parts_in_range
            if target_days is None or part.day in target_days
        ]

    def folders(self, days: Days | None = None) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return [f"{self._data}/{part.folder}" for part in self.parts(days)]

    def read(
        self, days: Days | None = None, since: int = 0, until: int | None = None
    ) -> DataFrame:
        """Read the rows in `parts(days, since, until)`."""
        return self.read_parts(self.parts(days, since, until))

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        return self._scan(parts).select(*self.schema.names)

    def read_near(
        self, df: DataFrame, margin: int = 0, until: int | None = None
    ) -> DataFrame:
        """Read a superset of the rows within `margin` seconds (less than an hour) of any row in `df`.

        Only the relevant hourly partitions are scanned. Tables without hourly partitions are read by whole days.
        """
        parts, time_filter = self._near(df, margin, until)
        return self.read_parts(parts).filter(time_filter)

    def parts_holding(
        self, df: DataFrame, keys: Sequence[str], among: Sequence[Part] | None = None
    ) -> list[Part]:
        """Return the parts containing any key in `df` (null-safe). `among` defaults to parts near `df` in time."""
        candidates, time_filter = (
            self._near(df) if among is None else (among, lit(True))
        )
        if not candidates:
            return []
        keys_df = df.select(struct(*keys).alias("_key")).distinct()
        matched_df = (
            self._scan(candidates)
            .filter(time_filter)
            .join(keys_df, struct(*keys) == col("_key"), "left_semi")
        )
        matched_folders = {
            "/".join(
                f"{name}={_NULL_DAY_PARTITION if value is None else value}"
                for name, value in row.asDict().items()
            )
            for row in matched_df.select("write", *self._divided_by())
            .distinct()
            .collect()
        }
        return [part for part in candidates if part.folder in matched_folders]

    def parts_from(self, df: DataFrame, time_col: Column) -> list[Part]:
        """Return the parts that may contain rows at or after the minimum `time_col` in `df`."""
        if not self._parts:
            return []
        min_ts, day, hour = (
            df.agg(F.min(time_col).alias("time"))
            .select("time", utc_day("time"), utc_hour("time"))
            .first()
        )
        if min_ts is None:
            return []
        min_partition = (day.isoformat(), hour) if day else ("", 0)
        return [
            part
            for part in self._parts
            if part.hour is None or (part.day, part.hour) >= min_partition
        ]

    def progress(self, source: Table) -> int:
        """Return the last version of `source` that this table has processed."""
        return self._followed.get(source.name, 0)

    def days_behind(self, source: Table) -> set[date | None]:
        """Return the partition dates written to `source` since this table last processed it."""
        return source.days(since=self.progress(source))

    def create(self) -> None:
        """Create an empty table and reset its upstream checkpoints."""
        self._followed = {}
        self.publish(StagedWrite([], self.schema), kept=[])

    def overwrite(self, df: DataFrame, follows: UpstreamTables = ()) -> None:
        self.publish(self.stage(df), [], follows)

    def append(self, df: DataFrame, follows: UpstreamTables = ()) -> None:
        """Append rows. No version is created if there are no rows or metadata to commit."""
        staged = self.stage(self._in_stored_shape(df))
        if staged.parts or follows or not self.exists:
            self.publish(staged, self._parts, follows)

    def replace_days(
        self, df: DataFrame, days: Days | None = None, follows: UpstreamTables = ()
    ) -> None:
        """Overwrite the partitions for `days`, even those with no rows in `df`. Defaults to the days in `df`."""
        staged = self.stage(self._in_stored_shape(df))
        written_days = {part.day for part in staged.parts}
        target_days = written_days if days is None else self._day_names(days)
        if not written_days <= target_days:
            raise ValueError(
                f"Rows of {sorted(written_days - target_days)} lie outside the days to replace."
            )
        self.publish(
            staged,
            [part for part in self._parts if part.day not in target_days],
            follows,
        )

    def replace_parts(
        self, df: DataFrame, parts: Sequence[Part], follows: UpstreamTables = ()
    ) -> None:
        self.publish(
            self.stage(self._in_stored_shape(df)), self._without(parts), follows
        )

    def revise_parts(
        self,
        parts: Sequence[Part],
        unchanged_df: DataFrame,
        changed_df: DataFrame,
        follows: UpstreamTables = (),
    ) -> None:
        """Like `replace_parts`, but write changed and unchanged rows separately in a date-partitioned table.

        Recently changed rows are the most likely to change again. Isolating them in their own part reduces
        write amplification, since later updates do not rewrite a growing number of unchanged rows.
        """
        if not (parts and self.by):
            self.replace_parts(
                unchanged_df.unionByName(changed_df) if parts else changed_df,
                parts,
                follows,
            )
            return
        writes = [
            partial(self.stage, self._in_stored_shape(df))
            for df in (unchanged_df, changed_df)
        ]
        staged_unchanged, staged_changed = run_concurrently(*writes)
        self.publish(
            StagedWrite(
                [*staged_unchanged.parts, *staged_changed.parts],
                staged_unchanged.schema,
            ),
            self._without(parts),
            follows,
        )

    def compact(self, days: Days | None = None, above: int = 1) -> None:
        """Compact a day or hour partition once it has more than `above` parts in the same tier (`n_merges`).

        Tiering avoids rewriting a large part just to merge in a few small ones. Downstream tables
        must be caught up first.
        """
        days = None if days is None else list(days)
        parts_by_tier = defaultdict(list)
        for part in self.parts(days):
            parts_by_tier[part.n_merges, part.day, part.hour].append(part)
        candidates = [
            part
            for group in parts_by_tier.values()
            if len(group) > max(above, 1)
            for part in group
        ]
        if candidates:
            n_merges = min(part.n_merges for part in candidates)
            parts = [part for part in candidates if part.n_merges == n_merges]
            staged = self.stage(self.read_parts(parts))
            # Reuse the latest input version so downstream tables do not reprocess these rows.
            version = max(part.version for part in parts)
            compacted_parts = [
                part._replace(version=version, n_merges=n_merges + 1)
                for part in staged.parts
            ]
            self.publish(staged._replace(parts=compacted_parts), self._without(parts))
            self.compact(days, above)

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write data files without making them visible to readers."""
        write_dir = f"write={uuid.uuid4().hex}"
        schema = df.schema
        if self._timed_by:
            # Rebalance so that each task does not write a small file to every hourly partition.
            df = df.withColumn(
                _HOUR_COLUMN, _partition_hour(col(self.by), expr(self._timed_by))
            )
            df = df.hint("rebalance", self.by, _HOUR_COLUMN)
        partition_cols = [*self._divided_by(), *filter(None, [self._then_by])]
        sorted_df = (
            df.sortWithinPartitions(*partition_cols, *self._sorted_by)
            if self._sorted_by
            else df
        )
        writer = sorted_df.write.format(self._format).partitionBy(partition_cols)
        writer = (
            writer.options(**csv_files.WRITE_OPTIONS)
            if self._format == "csv"
            else writer
        )
        writer.save(f"{self._data}/{write_dir}")
        return StagedWrite(
            [self._new_part(folder) for folder in self._folders_of(write_dir)], schema
        )

    def publish(
        self,
        staged: StagedWrite,
        kept: list[Part],
        follows: UpstreamTables = (),
        commit: str | None = None,
    ) -> None:
        """Atomically publish the `kept` and staged parts. If `commit` is set, this takes effect once it succeeds."""
        parts = [*kept, *staged.parts]
        sources = [follows] if isinstance(follows, Table) else follows
        upstream_versions = {
            **self._followed,
            **{source.name: source.version for source in sources},
        }
        state = {
            "version": self.version + 1,
            "by": self.by,
            "timed_by": self._timed_by,
            "then_by": self._then_by,
            "sorted_by": self._sorted_by,
            "format": self._format,
            "schema": staged.schema.jsonValue(),
            "parts": parts,
            "followed": upstream_versions,
        }
        # Abort any pending commit, because this write is based on the state that preceded it.
        if self._open_commit and self._decide(self._open_commit, "abandoned"):
            raise ConcurrentWriteError(self.path)
        manifest = (
            {**state, "commit": commit, "before": self._state} if commit else state
        )
        try:
            self._files.create_text(
                f"{self.path}/_versions/{self.version + 1:012d}.json",
                json.dumps(manifest),
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(self.path) from error
        self.version += 1
        self._state, self._open_commit = state, None
        self.schema, self._parts, self._followed = (
            staged.schema,
            parts,
            upstream_versions,
        )

    @staticmethod
    def publish_together(staged_writes: Mapping[Table, StagedWrite]) -> None:
        """Atomically overwrite several tables in the same lake, using a single commit marker."""
        commit = uuid.uuid4().hex
        for table, staged in staged_writes.items():
            table.publish(staged, kept=[], commit=commit)
        if staged_writes and not next(iter(staged_writes))._decide(commit, "committed"):
            raise ConcurrentWriteError(", ".join(table.path for table in staged_writes))

    def unused_folders(self) -> list[str]:
        """List directories orphaned by old versions or failed writes. Call only while no job is writing the table."""
        return sorted(
            {f"{self._data}/{folder}" for folder in self._folders_of("write=*")}
            - set(self.folders())
        )

    def _decide(self, commit: str, status: str) -> bool:
        """Record the commit's status if it has none yet, and return whether it is committed."""
        with suppress(FileExistsError):
            self._files.create_text(f"{self._commits}/{commit}", status)
        return self._is_committed(commit)

    def _is_committed(self, commit: str) -> bool:
        marker_path = f"{self._commits}/{commit}"
        return (
            self._files.exists(marker_path)
            and self._files.read_text(marker_path) == "committed"
        )

    def _near(
        self, df: DataFrame, margin: int = 0, until: int | None = None
    ) -> tuple[list[Part], Column]:
        """Return the parts for `read_near` to scan, and a time filter for Parquet predicate pushdown."""
        parts = self.parts(until=until)
        if not (parts and self.by):
            return parts, lit(True)
        if not self._timed_by:
            return self.parts(
                None if margin else distinct_days(df, self.by), until=until
            ), lit(True)
        time_col = expr(self._timed_by)
        day_ts_pairs = [(col(self.by), time_col)]
        day_ts_pairs += [
            (utc_day(time_col + float(offset)), time_col + float(offset))
            for offset in (-margin, margin)
            if offset
        ]
        partitions = array(
            *(
                struct(day.alias("day"), _partition_hour(day, ts).alias("hour"))
                for day, ts in day_ts_pairs
            )
        )
        partitions_df = df.select(
            time_col.alias("time"), inline(array_distinct(partitions))
        )
        hourly_bounds = (
            partitions_df.groupBy("day", "hour")
            .agg(F.min("time"), F.max("time"))
            .collect()
        )
        target_partitions = {
            (day.isoformat() if day else _NULL_DAY_PARTITION, hour)
            for day, hour, *_ in hourly_bounds
        }
        ranges = {
            (min_ts - margin, max_ts + margin)
            for _, hour, min_ts, max_ts in hourly_bounds
            if hour is not None
        }
        time_filter = lit(True)
        if len(ranges) <= _MAX_PUSHDOWN_RANGES and all(
            hour is not None for _, hour in target_partitions
        ):
            time_filter = reduce(
                or_, (time_col.between(*bounds) for bounds in ranges), lit(False)
            )
        return [
            part for part in parts if (part.day, part.hour) in target_partitions
        ], time_filter

    def _divided_by(self) -> list[str]:
        return [name for name in (self.by, self._timed_by and _HOUR_COLUMN) if name]

    def _folders_of(self, write_glob: str) -> list[str]:
        segments = [write_glob, *(f"{name}=*" for name in self._divided_by())]
        return self._files.names("/".join([self._data, *segments]), len(segments))

    def _new_part(self, folder: str) -> Part:
        partition_values = dict(segment.split("=", 1) for segment in folder.split("/"))
        hour = partition_values.get(_HOUR_COLUMN, _NULL_DAY_PARTITION)
        return Part(
            folder,
            partition_values.get(self.by),
            self.version + 1,
            None if hour == _NULL_DAY_PARTITION else int(hour),
        )

    def _without(self, parts: Sequence[Part]) -> list[Part]:
        excluded = set(parts)
        return [part for part in self._parts if part not in excluded]

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        read_schema = StructType(list(self.schema)).add("write", "string")
        read_schema = (
            read_schema.add(_HOUR_COLUMN, "integer") if self._timed_by else read_schema
        )
        if not parts:
            return create_local_df(self.spark, [], read_schema)
        reader = (
            self.spark.read.format(self._format)
            .schema(read_schema)
            .option("basePath", self._data)
        )
        reader = (
            reader.options(**csv_files.READ_OPTIONS)
            if self._format == "csv"
            else reader
        )
        return reader.load([f"{self._data}/{part.folder}" for part in parts])

    def _day_names(self, days: Days) -> set[str]:
        if not self.by:
            raise ValueError(f"{self.name} is not kept by day.")
        return {day.isoformat() if day else _NULL_DAY_PARTITION for day in days}

    def _in_stored_shape(self, df: DataFrame) -> DataFrame:
        if not self._parts:
            return df
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in self.schema
        }:
            raise ValueError(
                f"{self.name} holds {self.schema.simpleString()}, not {df.schema.simpleString()}."
            )
        return df.select(*self.schema.names)


UpstreamTables = Table | Sequence[Table]


def _partition_hour(day_col: Column, time_col: Column) -> Column:
    return when(day_col.isNotNull(), utc_hour(time_col))


def _parse_declared_schema(spec: TableSpec) -> StructType | None:
    return StructType.fromDDL(spec.schema) if spec.schema else None
