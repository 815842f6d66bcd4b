"""Access to the tables under a data lake root, and specs for tables shared across jobs."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.scratch import scratch_path
from wakeline.sources.table import Days, Table, TableSpec

AIRCRAFT = TableSpec("serving/aircraft", schema=schemas.AIRCRAFT)
STATISTICS = TableSpec("serving/statistics", schema=schemas.STATISTICS)
DAILY_COUNTS = TableSpec(
    "serving/daily_counts", by="batch_day", schema=schemas.DAILY_COUNTS
)
FUEL_RATES = TableSpec("serving/fuel_rates", schema=schemas.FUEL_RATES)

TRACK_SORT_COLUMNS = ("icao", "ts")

# Partitioned by the timestamp in the id. The key determines the partition, so upserts can prune all other hours.
POSITIONS = TableSpec(
    "serving/positions",
    by="id_day",
    timed_by="try_cast(substring_index(id, '_', -1) AS double)",
    schema=f"{schemas.POSITIONS}, id_day date",
    sorted_by=TRACK_SORT_COLUMNS,
)

SERVING_TABLES = (AIRCRAFT, POSITIONS, STATISTICS, DAILY_COUNTS, FUEL_RATES)

OBSERVATIONS = TableSpec(
    "silver/observations", by="batch_day", schema=schemas.OBSERVATIONS
)
GOLD_AIRCRAFT = TableSpec("gold/first_sightings", by="batch_day")
REGISTRY_HISTORY = TableSpec(
    "gold/registry_history", by="dump_day", schema=schemas.REGISTRY_HISTORY
)


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake in the cluster's shared storage for the lifetime of this process."""
        return cls(spark, scratch_path(spark, "lake"))

    def open(self, table: TableSpec | str) -> Table:
        """Return a handle to a table's current version. An existing table can be opened by name alone."""
        return Table(
            self.spark, self.root, TableSpec(table) if isinstance(table, str) else table
        )

    def read(self, table: TableSpec | str, days: Days | None = None) -> DataFrame:
        """Read a table. Raise `FileNotFoundError` if it does not exist, so it is not mistaken for an empty table."""
        handle = self.open(table)
        if not handle.exists:
            raise FileNotFoundError(f"There is no table at {handle.path}.")
        return handle.read(days)

    def path(self, name: str) -> str:
        """Return the path for a non-table artifact, such as a model or a streaming checkpoint."""
        return f"{self.root}/{name}"

    def ensure_tables(
        self,
        specs: Iterable[TableSpec] = SERVING_TABLES,
        recreate: Collection[TableSpec] = (),
    ) -> list[Table]:
        """Open tables, creating any that are missing and truncating those listed in `recreate`."""
        tables = {spec: self.open(spec) for spec in specs}
        for spec, table in tables.items():
            if not table.exists or spec in recreate:
                table.create()
        return list(tables.values())
