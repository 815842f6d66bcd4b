"""Streaming job runner, with builders for jobs backed by Spark's state store or a ledger table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.frames import create_local_df, repartition_across_cores
from wakeline.sources.lake import Lake
from wakeline.sources.sinks import insert_missing_into, replace_groups_in
from wakeline.sources.table import Table, TableSpec

# Every batch adds files. Compact a day or hour partition once a tier exceeds this many parts.
MAX_PARTS_ALIKE = 20


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler, result table and any side output tables."""

    lake: Lake
    result: TableSpec
    stream: DataFrame
    apply_batch: Callable[[DataFrame], None]
    side_tables: Sequence[TableSpec] = ()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every `interval` if set, otherwise process the backlog and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option(
                "checkpointLocation", self.lake.path(f"checkpoints/{self.result.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result table."""
        self.start().awaitTermination()
        if not self.lake.open(self.result).exists:
            self.apply_batch(create_local_df(self.lake.spark, [], self.stream.schema))
        return self.lake.read(self.result)

    def _on_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        self.apply_batch(batch_df)
        for spec in (self.result, *self.side_tables):
            self.lake.open(spec).compact(above=MAX_PARTS_ALIKE)


def build_aggregate_job(
    lake: Lake, result_spec: TableSpec, aggregated_df: DataFrame, keys: Sequence[str]
) -> StreamJob:
    """Build a job that upserts the groups of a streaming aggregation updated by each batch."""

    def apply_batch(batch_df: DataFrame) -> None:
        # The state store has a fixed partition count; repartition to avoid writing one file per state partition.
        replace_groups_in(
            lake.open(result_spec), repartition_across_cores(batch_df, *keys), keys
        )

    return StreamJob(lake, result_spec, aggregated_df, apply_batch)


def build_ledger_job(
    lake: Lake,
    result_spec: TableSpec,
    entries: DataFrame,
    record: Callable[[Table, DataFrame], None],
    update_result: Callable[[Table, Table], None],
    time: str = "ts",
) -> StreamJob:
    """Build a job that calls `record(ledger, batch_df)`, then `update_result(result, ledger)`, per batch of `entries`.

    The ledger is partitioned by `event_day` and the hour of `time`. `update_result` must write with `follows=ledger`
    so that each ledger row is processed exactly once, even if the job stops between the two writes.
    """
    ledger_spec = TableSpec(
        f"ledgers/{result_spec.name}", by="event_day", timed_by=time, sorted_by=(time,)
    )

    def apply_batch(batch_df: DataFrame) -> None:
        ledger = lake.open(ledger_spec)
        record(ledger, batch_df)
        update_result(lake.open(result_spec), ledger)

    return StreamJob(lake, result_spec, entries, apply_batch, [ledger_spec])


def make_deduplicating_writer(*keys: str) -> Callable[[Table, DataFrame], None]:
    """Return a `record` callback that skips rows whose keys are already in the ledger."""
    return lambda ledger, batch_df: insert_missing_into(ledger, batch_df, keys)
