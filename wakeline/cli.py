"""Run loads, streams and queries from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans import (
    backfill,
    database,
    download,
    emissions,
    fuel,
    gold,
    landing,
    observations,
    positions,
    prepare,
    quarantine,
    registry,
    requests,
    summaries,
)
from wakeline.plans.aircraft import (
    AIRCRAFT_DETAILS,
    build_aircraft_details,
    insert_missing_aircraft,
    upsert_seen_aircraft,
)
from wakeline.queries.catalog import QUERIES
from wakeline.reports import inventory, lookups
from wakeline.session import build_session
from wakeline.sources.archive import Archive, RetryingArchive, WebArchive
from wakeline.sources.dataset import Dataset
from wakeline.sources.folders import stream_dated_files
from wakeline.sources.fuel import fetch_fuel_documents, read_fuel_documents
from wakeline.sources.lake import AIRCRAFT, FUEL_RATES, POSITIONS, STATISTICS, Lake
from wakeline.sources.registry import fetch_registry_lines, read_registry_lines
from wakeline.sources.table import TableSpec
from wakeline.streaming import aircraft, ingest, traffic
from wakeline.streaming.runner import StreamJob

Reader = Callable[[SparkSession, dict[date, str]], DataFrame]


class RunContext(argparse.Namespace):
    """Parsed CLI options, with accessors for the Spark session, lake and sources they configure."""

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.master)

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.lake_root)

    @property
    def data(self) -> Dataset:
        if not self.data_dir:
            raise SystemExit(f"{self.command}: name a source; see --help")
        return Dataset(self.spark, self.data_dir)

    @property
    def data_or_lake(self) -> Dataset:
        return Dataset(self.spark, self.data_dir or self.lake_root)

    @property
    def archive(self) -> Archive:
        """The source archive. Only web requests are retried, since a mirror's responses are deterministic."""
        return (
            RetryingArchive(self.source, self.retries, self.retry_wait)
            if self.url
            else self.source
        )

    @property
    def source(self) -> Archive:
        if not self.url:
            return self.data.archive()
        if not self.feeds:
            raise SystemExit(f"{self.command}: --url needs --feeds")
        return WebArchive(
            self.spark, self.url, self.feeds, self.timeout, self.max_parallel
        )

    def answers_from_prepared(self, serving_spec: TableSpec) -> bool:
        """Return whether to read the prepared tables: --prepared is set or the serving table does not exist."""
        return self.prepared or not self.lake.open(serving_spec).exists

    def snapshots(self, table: str) -> DataFrame | str:
        """Resolve the snapshot source, preferring --folder, then the --data table, then the lake's raw layer."""
        return self.folder or (
            self.data.documents(table)
            if self.data_dir
            else self.lake.read(download.RAW)
        )

    @property
    def registry_lines(self) -> DataFrame:
        return self._dated_input(
            "registry_lines", self.dumps, read_registry_lines, fetch_registry_lines
        )

    @property
    def fuel_documents(self) -> DataFrame:
        return self._dated_input(
            "fuel_documents", self.rates, read_fuel_documents, fetch_fuel_documents
        )

    def _dated_input(
        self,
        table: str,
        files: list[tuple[date, str]] | None,
        read: Reader,
        fetch: Reader,
    ) -> DataFrame:
        if not files:
            return self.data.documents(table)
        has_url = any(
            location.startswith(("http://", "https://")) for _, location in files
        )
        return (fetch if has_url else read)(self.spark, dict(files))


def _parse_day(text: str) -> date:
    return date.fromisoformat(f"{text}-01" if len(text) == len("YYYY-MM") else text)


def _parse_dated_file(text: str) -> tuple[date, str]:
    day, path = text.split("=", 1)
    return _parse_day(day), path


def _build_stream_job(run: RunContext) -> StreamJob:
    if run.job == "snapshots" and run.folder:
        return ingest.ingest_new_snapshots(
            stream_dated_files(run.spark, run.folder, run.files_per_batch), run.lake
        )
    build_job, stream_table, *lookup_tables = _STREAM_JOBS[run.job]
    return build_job(
        run.data.stream(stream_table, run.files_per_batch),
        *run.data.tables(*lookup_tables),
        run.lake,
    )


# Job name -> (job builder, streaming source table, *static lookup tables).
_STREAM_JOBS = {
    "snapshots": (ingest.ingest_new_snapshots, "raw_snapshots"),
    "positions": (ingest.deduplicate_positions, "observations"),
    "registry": (ingest.update_registry, "registry_lines"),
    "state": (aircraft.track_aircraft_state, "observations"),
    "alerts": (aircraft.raise_emergency_alerts, "observations", "aircraft"),
    "co2": (aircraft.update_daily_co2, "observations", "aircraft", "fuel_rates"),
    "windows": (traffic.count_traffic_windows, "observations"),
    "sessions": (traffic.track_contact_sessions, "observations"),
    "near-emergency": (traffic.match_traffic_near_emergency, "observations"),
}

# Target name -> (function that builds the derived table, *input tables).
_BUILD_TARGETS = {
    "seen-aircraft": (upsert_seen_aircraft, "observations"),
    "missing-aircraft": (insert_missing_aircraft, "stored_positions", "observations"),
    "aircraft-details": (build_aircraft_details, "observations", "registry_history"),
    "registry-versions": (registry.build_registry_versions, "registry_history"),
    "daily-statistics": (summaries.build_daily_statistics, "observations"),
    "all-time-statistics": (summaries.merge_statistics, "observations"),
    "density-tiles": (summaries.build_density_tiles, "observations"),
    "aircraft-sketches": (summaries.build_aircraft_sketches, "observations"),
    "address-filter": (summaries.build_seen_address_filter, "observations"),
}

_OPTIONS = {
    "target": {"choices": _BUILD_TARGETS},
    "query": {
        "choices": QUERIES,
        "metavar": "QUERY",
        "help": "a name that `list` shows",
    },
    "job": {"choices": _STREAM_JOBS},
    "icao": {"help": "the aircraft's address"},
    "day": {"type": _parse_day, "help": "YYYY-MM-DD"},
    "first": {"type": _parse_day, "help": "YYYY-MM or YYYY-MM-DD"},
    "last": {"type": _parse_day, "help": "likewise, and included"},
    "jdbc_url": {"help": "such as jdbc:postgresql://host/name"},
    "root": {"help": "the folder to list"},
    "table": {"help": "a table's path in the lake, such as serving/aircraft"},
    "--lake": {
        "dest": "lake_root",
        "required": True,
        "help": "the root folder of the lake",
    },
    "--data": {"dest": "data_dir", "help": "a folder of input tables, or a lake"},
    "--folder": {"help": "a folder of snapshot files, in place of --data"},
    "--dumps": {
        "type": _parse_dated_file,
        "nargs": "+",
        "metavar": "DAY=PATH",
        "help": "registry files or URLs",
    },
    "--rates": {
        "type": _parse_dated_file,
        "nargs": "+",
        "metavar": "DAY=PATH",
        "help": "fuel-rate files or URLs",
    },
    "--url": {"help": "the archive's base URL, in place of --data"},
    "--feeds": {"nargs": "+", "help": "the feeds to fetch from --url"},
    "--timeout": {
        "type": float,
        "default": 30,
        "help": "seconds to wait for a response",
    },
    "--max-parallel": {
        "type": int,
        "default": 10,
        "help": "requests that may be open at once",
    },
    "--retries": {
        "type": int,
        "default": 1,
        "help": "how often to repeat a failed request",
    },
    "--retry-wait": {
        "type": float,
        "default": 5,
        "help": "seconds to wait before repeating failed requests",
    },
    "--prepared": {
        "action": "store_true",
        "help": "use the prepared CSV tables even if there are serving tables",
    },
    "--reload": {
        "action": "store_true",
        "help": "replace whole tables, which also drops rows that the lake has lost",
    },
    "--days": {
        "type": _parse_day,
        "nargs": "+",
        "help": "YYYY-MM-DD; by default all that the source has",
    },
    "--months": {
        "type": _parse_day,
        "nargs": "+",
        "help": "YYYY-MM; by default all that the source has",
    },
    "--file-limit": {"type": int, "help": "the most files to take per feed and day"},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad file instead of quarantining it",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--files-per-batch": {"type": int, "default": 100},
    "--num-results": {
        "type": int,
        "default": argparse.SUPPRESS,
        "help": "rows per page",
    },
    "--page": {"type": int, "default": argparse.SUPPRESS, "help": "counted from 0"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}
_SOURCE_OPTIONS = (
    "--lake",
    "--data",
    "--url",
    "--feeds",
    "--timeout",
    "--max-parallel",
    "--retries",
    "--retry-wait",
)
_ARCHIVE_OPTIONS = (*_SOURCE_OPTIONS, "--file-limit")
_SNAPSHOT_OPTIONS = ("--lake", "--data", "--folder")

_MAX_DISPLAY_ROWS = 1_000

Command = Callable[[RunContext], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_register_command("list")
def _list_queries(run: RunContext) -> None:
    """Name and describe all queries."""
    for name, query in QUERIES.items():
        print(f"{name:<30} {query.__doc__.splitlines()[0]}")


@_register_command("query", "query", "--data", "--output")
def _run_query(run: RunContext) -> DataFrame:
    """Run a query over a folder of input tables, or over a lake."""
    return QUERIES[run.query](run.spark, run.data.folder)


@_register_command("download", *_ARCHIVE_OPTIONS, "--days", "--output")
def _download(run: RunContext) -> DataFrame:
    """Replace days of the raw layer with the archive's files."""
    return download.download_day(run.archive, run.lake, run.days, run.file_limit).drop(
        "files"
    )


@_register_command("complete", *_SOURCE_OPTIONS, "--days", "--output")
def _download_missing(run: RunContext) -> DataFrame:
    """Fetch only the files that bronze lacks, giving each failed request further tries."""
    return landing.retry_failed_downloads(
        run.source, run.lake, run.days, run.retries, run.retry_wait
    )


@_register_command("prepare", *_SNAPSHOT_OPTIONS, "--days", "--strict")
def _prepare(run: RunContext) -> None:
    """Turn raw files into each day's aircraft, positions and statistics as CSV."""
    prepare.prepare_day(run.snapshots("raw_snapshots"), run.lake, run.days, run.strict)


@_register_command("answer", "--lake", "--data", "--output")
def _answer_requests(run: RunContext) -> DataFrame:
    """Answer the requests in --data from the prepared tables."""
    return requests.serve_from_prepared(run.data.table("api_requests"), run.lake)


@_register_command("download-and-answer", *_ARCHIVE_OPTIONS, "--days", "--output")
def _download_and_answer(run: RunContext) -> DataFrame:
    """Download, prepare and answer the requests in --data, in one go."""
    requests_df = run.data.table("api_requests")
    return requests.download_prepare_answer(
        run.archive, requests_df, run.lake, run.days, run.file_limit
    )


@_register_command("refresh", *_SNAPSHOT_OPTIONS, "--strict")
def _refresh(run: RunContext) -> None:
    """Rebuild the served aircraft, positions and statistics from raw files."""
    prepare.refresh_serving_tables(run.snapshots("raw_snapshots"), run.lake, run.strict)


@_register_command("silver", *_SNAPSHOT_OPTIONS, "--days", "--strict")
def _build_silver(run: RunContext) -> None:
    """Flatten snapshot files into the typed silver table."""
    prepare.bronze_to_silver(
        run.snapshots("source_files"), run.lake, run.days, run.strict
    )


@_register_command("audit", *_SNAPSHOT_OPTIONS, "--days", "--output")
def _audit(run: RunContext) -> DataFrame:
    """Judge every downloaded file, and show the files and errors of each feed and day."""
    quarantine.audit_snapshot_files(run.snapshots("source_files"), run.lake, run.days)
    return run.lake.read(quarantine.FILE_AUDIT_SUMMARY, run.days)


@_register_command("load-observations", *_SNAPSHOT_OPTIONS, "--days", "--strict")
def _load_observations(run: RunContext) -> None:
    """Turn snapshot files into the observations that queries read."""
    observations.load_observations(
        run.snapshots("raw_snapshots"), run.lake, run.days, run.strict
    )


@_register_command("load-positions", *_ARCHIVE_OPTIONS, "--months", "--strict")
def _load_positions(run: RunContext) -> None:
    """Land the archive's new files and upsert their positions."""
    positions.load_positions(
        run.archive, run.lake, run.months, run.file_limit, strict=run.strict
    )


@_register_command("daily-gold", *_ARCHIVE_OPTIONS, "--months")
def _build_daily_gold(run: RunContext) -> None:
    """Build gold from the archive, and upsert seen aircraft and daily counts."""
    gold.build_daily_gold(run.archive, run.lake, run.months, run.file_limit)


@_register_command("load-registry", "--lake", "--data", "--dumps", "--days")
def _load_registry(run: RunContext) -> None:
    """Load registry dumps."""
    registry.load_registry(run.registry_lines, run.lake, run.days)


@_register_command("load-fuel-rates", "--lake", "--data", "--rates", "--days")
def _load_fuel_rates(run: RunContext) -> None:
    """Load fuel-rate documents."""
    fuel.load_fuel_rates(run.fuel_documents, run.lake, run.days)


@_register_command("raw-to-co2", *_SNAPSHOT_OPTIONS, "--rates", "--output")
def _raw_to_co2(run: RunContext) -> DataFrame:
    """Go from raw snapshots and fuel documents to stored daily CO2."""
    return emissions.raw_to_co2(
        run.snapshots("raw_snapshots"), run.fuel_documents, run.lake
    )


@_register_command(
    "backfill", "first", "last", *_ARCHIVE_OPTIONS, "--dumps", "--rates", "--output"
)
def _backfill(run: RunContext) -> DataFrame:
    """Run all four loads over a range of months."""
    sources = backfill.BackfillSources(
        run.archive, run.registry_lines, run.fuel_documents
    )
    return backfill.monthly_backfill(
        sources, run.lake, run.first, run.last, run.file_limit
    )


@_register_command("build", "target", "--lake", "--data")
def _build(run: RunContext) -> None:
    """Derive a table from the lake's own tables, or from --data."""
    build_table, *input_tables = _BUILD_TARGETS[run.target]
    build_table(*run.data_or_lake.tables(*input_tables), run.lake)


@_register_command("reprocess", "first", "last", "--lake", "--data")
def _reprocess(run: RunContext) -> None:
    """Clear and refill a range of days of the positions."""
    positions.replace_position_days(
        run.data_or_lake.table("observations"), run.lake, run.first, run.last
    )


@_register_command("export", "--lake", "--data")
def _export(run: RunContext) -> None:
    """Export all positions as sorted CSV, and name the folder."""
    print(
        positions.export_sorted_positions(
            run.data_or_lake.table("observations"), run.lake
        )
    )


@_register_command("publish", "jdbc_url", "--lake", "--reload")
def _publish(run: RunContext) -> None:
    """Merge what is new in the serving tables into a relational database."""
    database.publish_serving_tables(run.lake, run.jdbc_url, reload=run.reload)


@_register_command("publish-batches", "jdbc_url", "--lake", "--data")
def _publish_batches(run: RunContext) -> None:
    """Merge each new day of sightings and each new registry dump into a relational database."""
    tables = run.data_or_lake.tables("observations", "registry_history")
    database.publish_batches(*tables, database.Publisher(run.spark, run.jdbc_url))


@_register_command("stream", "job", *_SNAPSHOT_OPTIONS, "--every", "--files-per-batch")
def _run_stream(run: RunContext) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    _build_stream_job(run).start(run.every).awaitTermination()


@_register_command(
    "aircraft", "--lake", "--prepared", "--num-results", "--page", "--output"
)
def _show_aircraft(run: RunContext) -> DataFrame:
    """Show a page of the served or prepared aircraft."""
    if run.answers_from_prepared(AIRCRAFT):
        return lookups.list_aircraft(
            prepare.prepared_aircraft(run.lake), **_get_pagination_args(run)
        )
    return lookups.list_aircraft_details(
        run.lake.read(AIRCRAFT), **_get_pagination_args(run)
    )


@_register_command("details", "--lake", "--num-results", "--page", "--output")
def _show_details(run: RunContext) -> DataFrame:
    """Show a page of the seen aircraft with their registry details, after `build aircraft-details`."""
    return lookups.list_aircraft_details(
        run.lake.read(AIRCRAFT_DETAILS), **_get_pagination_args(run)
    )


@_register_command(
    "positions", "icao", "--lake", "--prepared", "--num-results", "--page", "--output"
)
def _show_positions(run: RunContext) -> DataFrame:
    """Show a page of an aircraft's positions."""
    tracks = (
        prepare.prepared_positions(run.lake)
        if run.answers_from_prepared(POSITIONS)
        else run.lake.read(POSITIONS)
    )
    return lookups.aircraft_positions(tracks, run.icao, **_get_pagination_args(run))


@_register_command("day", "icao", "day", "--lake", "--output")
def _show_aircraft_day(run: RunContext) -> DataFrame:
    """Show the served positions behind an aircraft's hours on a day."""
    return lookups.aircraft_day(run.lake.read(POSITIONS), run.icao, run.day).orderBy(
        "row_no"
    )


@_register_command("stats", "icao", "--lake", "--prepared", "--output")
def _show_stats(run: RunContext) -> DataFrame:
    """Show an aircraft's highest altitude, highest speed and emergency flag."""
    if run.answers_from_prepared(STATISTICS):
        return lookups.aircraft_statistics(
            prepare.prepared_statistics(run.lake), run.icao
        )
    return lookups.aircraft_statistics(run.lake.read(STATISTICS), run.icao)


@_register_command("co2", "icao", "day", "--lake", "--output")
def _show_co2(run: RunContext) -> DataFrame:
    """Show an aircraft's flight hours and CO2 on a day."""
    return lookups.aircraft_co2(
        *map(run.lake.read, (POSITIONS, AIRCRAFT, FUEL_RATES)), run.icao, run.day
    )


@_register_command("show", "table", "--lake", "--days", "--output")
def _show_table(run: RunContext) -> DataFrame:
    """Show any table of the lake."""
    return run.lake.read(run.table, run.days)


@_register_command("unused", "table", "--lake")
def _list_unused_folders(run: RunContext) -> None:
    """List the folders that a table no longer needs."""
    for folder in run.lake.open(run.table).unused_folders():
        print(folder)


@_register_command("inventory", "root", "--output")
def _show_inventory(run: RunContext) -> DataFrame:
    """Summarise a folder of dated files by layer, feed and day."""
    return inventory.lake_inventory(run.spark, run.root)


def _get_pagination_args(run: RunContext) -> dict[str, int]:
    return {name: getattr(run, name) for name in ("num_results", "page") if name in run}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    run = parser.parse_args(argv, RunContext())
    try:
        result_df = _COMMANDS[run.command][0](run)
    except FileNotFoundError as error:
        raise SystemExit(f"{run.command}: {error}") from error
    if result_df is not None and run.output:
        result_df.write.parquet(run.output)
    elif result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
