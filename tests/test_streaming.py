"""Streams end with the same table however their input is batched, and wherever they are stopped."""

from collections import defaultdict
from functools import partial
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    JANUARY,
    MIDNIGHT,
    assert_matches_sql,
    assert_rows,
    crash_before_publishing,
    create_df,
    create_observations_df,
    make_snapshot_json,
    collect_sorted,
    write_files,
)
from wakeline import Dataset, Lake, schemas
from wakeline.parallel import run_concurrently
from wakeline.queries import read_query_sql
from wakeline.sources.folders import stream_dated_files
from wakeline.sources.table import Table
from wakeline.streaming import aircraft, ingest, runner, traffic
from wakeline.streaming.runner import StreamJob


@pytest.fixture
def run_with_stops(spark, awkward_dir, tmp_path):
    """Deliver a table in three unordered parts. Stop once before a batch's write, and once after it."""

    def run(table, make_job):
        rows = pq.read_table(Path(awkward_dir) / f"{table}.parquet")
        inbox = tmp_path / f"{table}.parquet"
        inbox.mkdir()

        def deliver(part):
            pq.write_table(
                rows.take(list(range(part, len(rows), 3))), inbox / f"{part}.parquet"
            )
            return make_job(Dataset(spark, tmp_path).stream(table, files_per_batch=1))

        def apply_and_crash(batch):
            job.apply_batch(batch)
            raise RuntimeError("planned crash")

        deliver(0).catch_up()
        job = deliver(1)
        with crash_before_publishing(job.result):
            job.catch_up()
        with pytest.raises(Exception, match="planned crash"):
            StreamJob(job.lake, job.result, job.stream, apply_and_crash).catch_up()
        query = deliver(2).start()
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return job.lake.read(job.result)

    return run


@pytest.mark.parametrize(
    "name, build, lookups",
    [
        ("stream_daily_co2", aircraft.update_daily_co2, ["aircraft", "fuel_rates"]),
        ("stream_aircraft_state", aircraft.track_aircraft_state, []),
        ("stream_emergency_alerts", aircraft.raise_emergency_alerts, ["aircraft"]),
        ("stream_traffic_windows", traffic.count_traffic_windows, []),
        ("stream_contact_sessions", traffic.track_contact_sessions, []),
        ("stream_traffic_near_emergency", traffic.match_traffic_near_emergency, []),
    ],
)
def test_interrupted_stream_matches_its_sql(
    run_with_stops, awkward, lake, name, build, lookups
):
    result = run_with_stops(
        "observations", lambda stream: build(stream, *awkward.tables(*lookups), lake)
    )
    assert_matches_sql(
        result.drop("start_day", "end_day"), awkward.folder, read_query_sql(name)
    )


@pytest.mark.parametrize(
    "table, build, compared, quarantine",
    [
        (
            "raw_snapshots",
            ingest.ingest_new_snapshots,
            "*",
            ingest.QUARANTINED_SNAPSHOTS,
        ),
        (
            "registry_lines",
            ingest.update_registry,
            "*",
            ingest.QUARANTINED_REGISTRY_LINES,
        ),
        (
            "observations",
            ingest.deduplicate_positions,
            "id",
            ingest.QUARANTINED_POSITIONS,
        ),
    ],
)
def test_interrupted_load_matches_a_single_batch(
    run_with_stops, awkward, lake, table, build, compared, quarantine
):
    at_once = Lake.scratch(lake.spark)
    expected = build(awkward.stream(table), at_once).catch_up()
    result = run_with_stops(table, lambda stream: build(stream, lake))
    assert_rows(result.select(compared), collect_sorted(expected.select(compared)))
    assert lake.read(quarantine).count() == at_once.read(quarantine).count() > 0


def test_a_folder_of_snapshot_files_is_streamed_a_few_at_a_time(spark, tmp_path, lake):
    files = {
        f"north/day=20240101/{n}.json.gz": make_snapshot_json(5, {"hex": "a", "lat": n})
        for n in (3, 1, 2)
    }
    stream = stream_dated_files(
        spark, str(write_files(tmp_path / "raw", files)), files_per_batch=2
    )
    query = ingest.ingest_new_snapshots(stream, lake).start()
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert_rows(
        lake.read(ingest.SNAPSHOT_POSITIONS).select("id", "lat"), [("a_5.0", 3.0)]
    )


@pytest.mark.parametrize(
    "name, build",
    [
        ("stream_traffic_windows", traffic.count_traffic_windows),
        ("stream_traffic_near_emergency", traffic.match_traffic_near_emergency),
    ],
)
def test_merging_files_between_batches_changes_no_result(
    run_with_stops, awkward, lake, monkeypatch, name, build
):
    monkeypatch.setattr(runner, "MAX_PARTS_ALIKE", 1)
    result = run_with_stops("observations", lambda stream: build(stream, lake))
    assert_matches_sql(result.drop("start_day"), awkward.folder, read_query_sql(name))
    ledger = lake.open(f"ledgers/live/{name.removeprefix('stream_')}")
    assert len(ledger.parts()) == len(
        {(part.day, part.hour, part.n_merges) for part in ledger.parts()}
    )
    assert any(part.n_merges for part in ledger.parts())


def test_a_batch_reads_and_rewrites_no_more_as_the_day_fills(spark, awkward, tmp_path):
    """Twenty batches of one day, an hour apart, each of which also repeats a report of the one before."""
    n_batches, touched = 20, defaultdict(set)
    scan = Table._scan

    def recording_scan(table, parts):
        touched[table.path.removesuffix(f"/{table.name}")].update(
            part.folder for part in parts
        )
        return scan(table, parts)

    def reports(hour):
        rows = [
            {
                "obs_id": 2 * at + number,
                "hex": icao,
                "ts": MIDNIGHT + 3_600 * at + 1_800,
                "emergency": "general",
            }
            for at in {max(hour - 1, 0), hour}
            for number, icao in enumerate("ab")
        ]
        return create_observations_df(
            spark, [row | {"lat": 1.0, "lon": 2.0} for row in rows]
        )

    def files(hour):
        bodies = {
            f"{hour}/{at}": make_snapshot_json(MIDNIGHT + 3_600 * at, {"hex": "a"})
            for at in {max(hour - 1, 0), hour}
        }
        rows = [
            (path, "north", JANUARY, "a.json.gz", None, body)
            for path, body in bodies.items()
        ]
        return create_df(spark, schemas.RAW_SNAPSHOTS, rows)

    def parts_per_batch(batch_of, build, *lookups):
        lake = Lake(spark, tmp_path / build.__name__)
        counts = []
        for hour in range(n_batches):
            job = build(batch_of(hour).coalesce(1), *awkward.tables(*lookups), lake)
            job.apply_batch(job.stream)
            counts.append(len(touched.pop(lake.root, ())))
        return counts

    with patch.object(Table, "_scan", recording_scan):
        costs = run_concurrently(
            partial(parts_per_batch, files, ingest.ingest_new_snapshots),
            partial(parts_per_batch, reports, ingest.deduplicate_positions),
            partial(
                parts_per_batch,
                reports,
                aircraft.update_daily_co2,
                "aircraft",
                "fuel_rates",
            ),
            partial(parts_per_batch, reports, traffic.count_traffic_windows),
            partial(parts_per_batch, reports, traffic.track_contact_sessions),
            partial(parts_per_batch, reports, traffic.match_traffic_near_emergency),
        )
    for counts in costs:
        assert set(counts[2:]) == {counts[2]} and 0 < counts[2] <= 4, costs


def test_a_batch_rewrites_no_more_rows_as_its_hour_fills(spark, awkward, tmp_path):
    """Each batch brings a new aircraft, and changes what the batch before has stored about its own."""
    n_batches = 5

    def sightings(number):
        return [
            (f"a{at}", MIDNIGHT + 360 * (at + 1), number - at)
            for at in {max(number - 1, 0), number}
        ]

    def reports(number):
        rows = [
            {"obs_id": 2 * number + age, "hex": icao, "ts": ts + 10 * age}
            for icao, ts, age in sightings(number)
        ]
        return create_observations_df(spark, rows)

    def files(number):
        bodies = {
            f"{number}/{icao}": make_snapshot_json(ts, {"hex": icao})
            for icao, ts, _ in sightings(number)
        }
        rows = [
            (path, "north", JANUARY, "a.json.gz", None, body)
            for path, body in bodies.items()
        ]
        return create_df(spark, schemas.RAW_SNAPSHOTS, rows)

    def rows_written(batch_of, build, *lookups):
        lake = Lake(spark, tmp_path / build.__name__)
        totals = []
        for number in range(n_batches):
            job = build(batch_of(number).coalesce(1), *awkward.tables(*lookups), lake)
            job.apply_batch(job.stream)
            written = (tmp_path / build.__name__ / job.result.name).rglob(
                "part-*.parquet"
            )
            totals.append(sum(pq.read_metadata(file).num_rows for file in written))
        return [after - before for before, after in pairwise(totals[1:])], lake.read(
            job.result
        ).count()

    assert run_concurrently(
        partial(rows_written, files, ingest.ingest_new_snapshots),
        partial(
            rows_written, reports, aircraft.update_daily_co2, "aircraft", "fuel_rates"
        ),
        partial(rows_written, reports, traffic.track_contact_sessions),
        partial(rows_written, reports, traffic.count_traffic_windows),
    ) == [([3, 3, 3], 5)] * 3 + [([15, 15, 15], 25)]


def test_a_missing_table_is_not_taken_for_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="observations"):
        Dataset(spark, tmp_path).stream("observations")
