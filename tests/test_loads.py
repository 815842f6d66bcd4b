"""Tests for load behavior beyond the output data: quarantine, file limits, reruns and crash recovery.

All input files are synthetic, and some are deliberately corrupted.
"""

import gzip
import json
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import length, lit

from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    MIDNIGHT,
    assert_rows,
    crash_before_publishing,
    create_df,
    create_observations_df,
    make_snapshot_json,
    collect_sorted,
    write_files,
)
from wakeline import Dataset, Lake, WebArchive, schemas
from wakeline.plans import (
    backfill,
    download,
    emissions,
    fuel,
    gold,
    landing,
    positions,
    prepare,
    quarantine,
    registry,
    summaries,
)
from wakeline.plans.observations import load_observations
from wakeline.plans.requests import (
    UNANSWERED_REQUESTS,
    serve_from_prepared,
    serve_requests,
)
from wakeline.sources import snapshots
from wakeline.sources.documents import with_document
from wakeline.sources.fuel import fetch_fuel_documents
from wakeline.sources.lake import (
    AIRCRAFT,
    DAILY_COUNTS,
    FUEL_RATES,
    OBSERVATIONS,
    POSITIONS,
    STATISTICS,
)
from wakeline.sources.registry import fetch_registry_lines
from wakeline.sources.snapshots import (
    TimePolicy,
    UnusableFileError,
    explode_snapshots,
    read_snapshots,
    silver_records,
)

SNAPSHOTS = {
    "north/2024/01/01/000000Z.json.gz": gzip.compress(
        make_snapshot_json(MIDNIGHT, {"hex": "b", "t": "OLD", "lat": 1}).encode()
    ),
    "north/2024/01/01/000005Z.json.gz": make_snapshot_json(
        MIDNIGHT + 5, {"hex": "b", "lat": 2, "gs": 90}, {"hex": "a"}
    ),
    "north/2024/01/01/000010Z.json.gz": '{"now": 1, "aircraft": [{"hex": "cut',
    "north/2024/01/01/000015Z.json.gz": "",
    "north/2024/02/01/000000Z.json.gz": make_snapshot_json(
        MIDNIGHT + 31 * 86_400, {"hex": "b", "t": "NEW", "lat": 3}
    ),
}
PAGES = {JANUARY: ["000005", "000000", "000010", "000020"], FEBRUARY: ["000000"]}


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "files", SNAPSHOTS)


@pytest.fixture
def archive(spark, folder):
    for day, names in PAGES.items():
        (folder / f"north/{day:%Y/%m/%d}/index.html").write_text(
            "".join(f"<a href={n}Z.json.gz>" for n in names)
        )
    return WebArchive(spark, folder.as_uri(), ["north"])


def read_csv_lines(folder):
    """Return the header followed by the data lines of each CSV file in the folder, ordered by file name."""
    files = [
        path.read_text().splitlines() for path in sorted(Path(folder).glob("*.csv"))
    ]
    return [files[0][0], *(line for lines in files for line in lines[1:])]


def get_table_versions(lake, *specs):
    return [lake.open(spec).version for spec in specs]


def test_prepare_writes_sorted_csv_and_quarantines_bad_files(folder, lake):
    prepare.prepare_day(str(folder), lake, [JANUARY])
    (aircraft_dir,) = lake.open(prepare.PREPARED_AIRCRAFT).folders()
    (positions_dir,) = lake.open(prepare.PREPARED_POSITIONS).folders()
    assert read_csv_lines(aircraft_dir) == [
        "icao,registration,type",
        "a,,",
        "b,,OLD",
        "b,,",
    ]
    assert read_csv_lines(positions_dir) == [
        "icao,ts,lat,lon",
        "a,1.704067205E9,,",
        "b,1.7040672E9,1.0,",
        "b,1.704067205E9,2.0,",
    ]
    assert_rows(
        lake.read(prepare.PREPARE_QUARANTINE).select(
            "feed", "file_name", "verdict", length("content")
        ),
        [
            ("north", "000010Z.json.gz", "bad_json", 36),
            ("north", "000015Z.json.gz", "empty_file", 0),
        ],
    )


def test_prepare_overwrites_day_partition_even_with_no_records(spark, lake):
    def create_snapshots_df(*bodies):
        rows = [
            (str(day), "north", day, "a.json.gz", None, body) for day, body in bodies
        ]
        return create_df(spark, schemas.RAW_SNAPSHOTS, rows)

    prepare.prepare_day(
        create_snapshots_df(
            (JANUARY, make_snapshot_json(1, {"hex": "a"})),
            (FEBRUARY, make_snapshot_json(2, {"hex": "b"})),
        ),
        lake,
    )
    prepare.prepare_day(create_snapshots_df((JANUARY, make_snapshot_json(1))), lake)
    assert_rows(
        prepare.prepared_summary(lake), [(FEBRUARY, "b", 1, 1, None, None, False)]
    )


@pytest.mark.parametrize(
    "job",
    [prepare.prepare_day, prepare.refresh_serving_tables, prepare.bronze_to_silver],
)
def test_strict_mode_raises_on_bad_file(folder, lake, job):
    with pytest.raises(UnusableFileError, match="bad_json|empty_file"):
        job(str(folder), lake, strict=True)


@pytest.mark.parametrize("days", [None, [JANUARY]])
def test_every_input_file_is_loaded_or_quarantined(tmp_path, lake, days):
    body = make_snapshot_json(MIDNIGHT, {"hex": "a"})
    files = {
        f"north/2024/01/01/{name}": body
        for name in ("_a.json.gz", ".b.json.gz", "_SUCCESS")
    }
    root = write_files(
        tmp_path / "raw files",
        files | {"flat.json.gz": body, "north/2024/02/30/c.json.gz": body},
    )
    prepare.bronze_to_silver(str(root), lake, days)
    assert_rows(
        lake.read(prepare.SILVER_RECORDS).select("file_name"),
        [("_a.json.gz",), (".b.json.gz",)],
    )
    assert_rows(
        lake.read(prepare.SILVER_QUARANTINE).select("file_name", "verdict"),
        [
            ("_SUCCESS", "not_snapshot"),
            ("flat.json.gz", "undated"),
            ("c.json.gz", "undated"),
        ],
    )
    assert quarantine.audit_snapshot_files(str(root), lake, days).count() == 5
    with pytest.raises(UnusableFileError, match="undated"):
        prepare.bronze_to_silver(str(root), lake, days, strict=True)


def test_refresh_updates_serving_tables_atomically(tmp_path, folder, lake):
    def get_served_icaos():
        return [
            {row.icao for row in lake.read(spec).collect()}
            for spec in (AIRCRAFT, POSITIONS, STATISTICS)
        ]

    prepare.refresh_serving_tables(str(folder), lake)
    body = make_snapshot_json(MIDNIGHT, {"hex": "new"})
    write_files(
        tmp_path, {"flat/a.json.gz": body, "dated/north/2024/01/01/a.json.gz": body}
    )
    with pytest.raises(UnusableFileError, match="only undated"):
        prepare.refresh_serving_tables(str(tmp_path / "flat"), lake)
    for spec in (AIRCRAFT, POSITIONS, STATISTICS):
        with crash_before_publishing(spec):
            prepare.refresh_serving_tables(str(tmp_path / "dated"), lake)
        assert get_served_icaos() == [{"a", "b"}] * 3
    prepare.refresh_serving_tables(str(tmp_path / "dated"), lake)
    assert get_served_icaos() == [{"new"}] * 3


def test_common_dirty_values_do_not_require_fallback_parse(spark):
    dirty_records = [
        {"nic": 7.5, "gs": "90"},
        {"nic": 8.0, "gs": 450.0},
        {"nic": "8", "lastPosition": {"nic": 0.5}},
    ]
    raw_df = create_df(
        spark,
        schemas.RAW_SNAPSHOTS,
        [
            {
                "file_name": "a.json.gz",
                "body": make_snapshot_json(5, *dirty_records, {"nic": 8}),
            }
        ],
    )

    def with_null_document(df, _text):
        return with_document(df, lit(None).cast("string"))

    with patch.object(snapshots, "with_document", with_null_document):
        records_df = explode_snapshots(read_snapshots(raw_df))
    assert_rows(
        records_df.select("nic", "gs"),
        [(None, "90"), (None, "450"), (None, None), (8, None)],
    )


def test_trailing_content_after_json_document_is_rejected(spark):
    suffixes = [',{"wakeline_end_of_text":true}] junk', ',{"end":true}]}', "] ", ", 1"]
    rows = [
        {"file_name": "a.json.gz", "body": make_snapshot_json(5, {"hex": "a"}) + suffix}
        for suffix in suffixes
    ]
    assert_rows(
        read_snapshots(create_df(spark, schemas.RAW_SNAPSHOTS, rows)).select("verdict"),
        [("bad_json",)] * 4,
    )


def test_malformed_record_does_not_affect_parsing_of_other_records(spark):
    values = {
        "string": "é\n",
        "number": -1.5e-3,
        "number or string": 450.0,
        "string array": ["x"],
    }
    values |= {"integer": 2**40, "unreliable integer": 8}
    record = {
        key: values.get(str(kind), {"lat": 1.5, "rc": 2})
        for key, kind in schemas.RECORD_FIELDS.items()
    }
    bodies = {
        "regular": make_snapshot_json(5, record),
        "irregular": make_snapshot_json(5, record, "no record"),
    }
    rows = [
        {"file_path": path, "file_name": "a.json.gz", "body": body}
        for path, body in bodies.items()
    ]
    silver_df = silver_records(
        read_snapshots(create_df(spark, schemas.RAW_SNAPSHOTS, rows)),
        TimePolicy.SNAPSHOT,
    )
    first, second = silver_df.filter("pos = 0").select(*schemas.RECORD_FIELDS).collect()
    assert first == second
    assert None not in first


def test_non_string_json_values_are_not_coerced_to_strings(spark):
    cases = {
        '"hex": "7", "mlat": ["a\\"]", null]': ("7", ['a"]', None]),
        '"hex": 7, "mlat": []': (None, []),
        '"hex"\n:\ttrue': (None, None),
        '"hex": {"a": "b"}, "mlat": "a"': (None, None),
        '"hex": ["a"]': (None, None),
        '"h\\u0065x": -7': (None, None),
        '"h\\u0065x": "a"': ("a", None),
        '"hex": 7, "hex": "a"': ("a", None),
        '"hex": "a", "mlat": ["]", null, 1, ["b"]]': ("a", ["]", None, None, None]),
        '"hex": "a", "acas_ra": {"hex": 1}': ("a", None),
    }
    rows = [
        {
            "file_path": text,
            "file_name": "a.json.gz",
            "body": f'{{"aircraft": [{{{text}}}]}}',
        }
        for text in cases
    ]
    records_df = explode_snapshots(
        read_snapshots(create_df(spark, schemas.RAW_SNAPSHOTS, rows))
    )
    assert_rows(
        records_df.select("file_path", "hex", "mlat"),
        [(text, *expected) for text, expected in cases.items()],
    )


def test_observation_ids_stay_unique_and_ordered_when_days_are_loaded_separately(
    folder, lake
):
    for day in (FEBRUARY, JANUARY, JANUARY):
        load_observations(str(folder), lake, [day])
    observations = (
        Dataset(lake.spark, lake.root).table("observations").orderBy("obs_id").collect()
    )
    assert [(row.hex, row.lat) for row in observations] == [
        ("b", 1),
        ("b", 2),
        ("a", None),
        ("b", 3),
    ]
    assert len({row.obs_id for row in observations}) == 4


def test_downloaded_observations_have_received_at_and_deterministic_ids(archive, lake):
    download.download_day(archive, lake, [JANUARY, FEBRUARY], file_limit=4)
    load_observations(lake.read(download.RAW), lake)
    full_load_rows = collect_sorted(
        lake.read(OBSERVATIONS).dropna(subset="received_at")
    )
    load_observations(lake.read(download.RAW), lake, [FEBRUARY])
    assert (
        len(full_load_rows) == 4
        and collect_sorted(lake.read(OBSERVATIONS)) == full_load_rows
    )


def test_audit_writes_summary_and_quarantines_bad_files(folder, lake):
    quarantine.audit_snapshot_files(str(folder), lake)
    assert_rows(
        lake.read(quarantine.FILE_AUDIT_SUMMARY),
        [
            ("north", JANUARY, 4, 3, 2, {"bad_json": 1, "empty_file": 1}),
            ("north", FEBRUARY, 1, 1, 0, {}),
        ],
    )
    assert lake.read(quarantine.AUDIT_QUARANTINE).count() == 2


def test_positions_load_with_file_limit_ingests_next_file_in_listing_order(
    archive, lake
):
    positions.load_positions(archive, lake, [date(2024, 1, 20)], file_limit=1)
    assert_rows(
        lake.read(POSITIONS).select("id"), [("a_1704067205.0",), ("b_1704067205.0",)]
    )
    positions.load_positions(archive, lake, [JANUARY], file_limit=1)
    assert lake.read(POSITIONS).count() == 3


@pytest.mark.parametrize(
    "last_step", [landing.SILVER, POSITIONS], ids=lambda spec: spec.name
)
def test_positions_load_recovers_landed_files_after_crash(archive, lake, last_step):
    with crash_before_publishing(last_step):
        positions.load_positions(archive, lake, [JANUARY])
    positions.load_positions(archive, lake, [JANUARY])
    tables = (
        landing.BRONZE,
        landing.SILVER,
        POSITIONS,
        landing.QUARANTINE,
        landing.FAILED_DOWNLOADS,
    )
    assert [lake.read(spec).count() for spec in tables] == [3, 3, 3, 1, 1]


def test_strict_positions_load_raises_on_failed_download(archive, lake):
    with pytest.raises(OSError, match="000020Z"):
        positions.load_positions(archive, lake, [JANUARY], strict=True)
    assert not lake.open(landing.BRONZE).exists


def test_gold_resumes_from_missing_output_then_ingests_late_arriving_file(
    archive, folder, lake
):
    with crash_before_publishing(gold.GOLD_COUNTS):
        gold.build_daily_gold(archive, lake, [JANUARY])
    committed_versions = get_table_versions(
        lake, landing.SILVER, gold.GOLD_AIRCRAFT, AIRCRAFT
    )
    gold.build_daily_gold(archive, lake, [JANUARY])
    assert (
        get_table_versions(lake, landing.SILVER, gold.GOLD_AIRCRAFT, AIRCRAFT)
        == committed_versions
    )
    assert_rows(lake.read(DAILY_COUNTS), [("a", JANUARY, 1), ("b", JANUARY, 2)])

    write_files(
        folder,
        {"north/2024/01/01/000020Z.json.gz": make_snapshot_json(None, {"hex": "b"})},
    )
    gold.build_daily_gold(archive, lake, [JANUARY])
    assert_rows(lake.read(DAILY_COUNTS), [("a", JANUARY, 1), ("b", JANUARY, 3)])
    assert lake.read(landing.SILVER).filter("now = 0").count() == 1


def test_incremental_load_parses_only_late_file_and_rewrites_only_affected_hour(
    archive, folder, lake
):
    existing_rows = [
        (f"z_{MIDNIGHT + 3_600 * hour}", "z", None, None, None, 5.0, None)
        for hour in range(3)
    ]
    positions.import_positions(
        create_df(lake.spark, schemas.POSITIONS, existing_rows), lake
    )
    jobs = gold.build_daily_gold, positions.load_positions
    for job in jobs:
        job(archive, lake, [JANUARY])
    parts_before = set(lake.open(POSITIONS).parts())

    late_snapshot = make_snapshot_json(
        MIDNIGHT + 20,
        {"hex": "b"},
        {"hex": "z", "timestamp": MIDNIGHT + 3_600, "lat": 9},
    )
    write_files(folder, {"north/2024/01/01/000020Z.json.gz": late_snapshot})
    with patch.object(landing, "read_snapshots", wraps=read_snapshots) as read_spy:
        for job in jobs:
            job(archive, lake, [JANUARY])
    assert [call.args[0].count() for call in read_spy.call_args_list] == [1]
    assert [part.hour for part in parts_before - set(lake.open(POSITIONS).parts())] == [
        1
    ]
    assert_rows(
        lake.read(POSITIONS).filter("lat = 9").select("altitude_baro"), [(5.0,)]
    )
    counts_df = gold.served_counts(lake).select("icao", "n_records", "type")
    assert_rows(counts_df, [("a", 1, None), ("b", 3, "OLD"), ("z", 1, None)])


def test_gold_keeps_latest_identity_when_months_are_loaded_out_of_order(archive, lake):
    for month in (FEBRUARY, JANUARY):
        gold.build_daily_gold(archive, lake, [month], file_limit=1)
    assert_rows(
        gold.served_counts(lake),
        [("b", day, 1, None, "NEW", None) for day in (JANUARY, FEBRUARY)],
    )


def test_gold_writes_nothing_for_an_empty_day(archive, lake):
    gold.build_daily_gold(archive, lake, [MARCH])
    assert get_table_versions(
        lake, landing.SILVER, gold.GOLD_AIRCRAFT, gold.GOLD_COUNTS
    ) == [0, 0, 0]
    assert gold.served_counts(lake).isEmpty()


def test_registry_loads_each_day_once_and_keeps_latest_record(tmp_path, lake):
    def write_dump(name, *lines):
        return str(
            write_files(tmp_path, {name: gzip.compress("\n".join(lines).encode())})
            / name
        )

    lines = [json.dumps({"icao": "~a", "reg": f"N{n}"}) for n in range(50)]
    registry.load_registry({FEBRUARY: write_dump("1.json.gz", *lines, "", "[]")}, lake)
    versions_before = get_table_versions(lake, AIRCRAFT)
    registry.load_registry(
        {
            FEBRUARY: write_dump("2.json.gz", '{"icao": "z"}'),
            MARCH: write_dump("3.json.gz", "junk"),
        },
        lake,
    )
    assert get_table_versions(lake, AIRCRAFT) == versions_before
    registry.load_registry(
        {
            JANUARY: write_dump(
                "4.json.gz", '{"icao": "a", "reg": "OLDER"}', '{"icao": "b"}'
            )
        },
        lake,
    )

    assert_rows(
        lake.read(AIRCRAFT).select("icao", "registration", "type"),
        [("a", "N49", ""), ("b", "", "")],
    )
    assert lake.open(registry.SILVER).days() == {JANUARY, FEBRUARY}
    assert_rows(
        lake.read(registry.SKIPPED_LINES).select("reason"),
        [("blank",), ("not_object",), ("bad_json",)],
    )


def test_fuel_load_reports_skipped_entries(tmp_path, lake):
    bodies = {
        JANUARY: '{"A": {"galph": "85"},\n"B": "see sheet", "C": {"galph": "n/a"}}',
        FEBRUARY: '{"A": {"gal',
    }
    write_files(tmp_path, {f"{day}.json": body for day, body in bodies.items()})
    fuel.load_fuel_rates({day: str(tmp_path / f"{day}.json") for day in bodies}, lake)
    assert_rows(lake.read(FUEL_RATES), [("A", None, 85.0, None, None)])
    assert lake.open(fuel.SILVER).days() == {JANUARY}
    assert_rows(
        lake.read(fuel.SKIPPED_ENTRIES),
        [
            (JANUARY, "B", "entry_not_object"),
            (JANUARY, "C", "no_numeric_rate"),
            (FEBRUARY, None, "bad_json"),
        ],
    )


def test_registry_and_fuel_files_can_be_downloaded(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "dump": gzip.compress(b"one\r\n\nthree\n"),
            "rates": "{}",
            "broken": b"\x1f\x8b",
        },
    )
    urls = {
        name: {JANUARY: (tmp_path / name).as_uri()}
        for name in ("dump", "rates", "broken", "absent")
    }
    lines_df = fetch_registry_lines(spark, urls["dump"])
    assert_rows(
        lines_df, [(0, JANUARY, "one"), (1, JANUARY, ""), (2, JANUARY, "three")]
    )
    assert_rows(fetch_fuel_documents(spark, urls["rates"]), [(JANUARY, "{}")])
    with pytest.raises(OSError, match="absent"):
        fetch_fuel_documents(spark, urls["absent"])
    for name in ("absent", "broken"):
        with pytest.raises(OSError, match=name):
            fetch_registry_lines(spark, urls[name])
    with pytest.raises(Exception, match="Broken gzip"):
        fetch_fuel_documents(spark, urls["broken"]).collect()


def test_raw_to_co2_resumes_without_rerunning_completed_stages(awkward, lake):
    sources = awkward.tables("raw_snapshots", "fuel_documents")
    with crash_before_publishing(emissions.AIRCRAFT):
        emissions.raw_to_co2(*sources, lake)
    committed_versions = get_table_versions(lake, emissions.POSITIONS, FUEL_RATES)
    assert not emissions.raw_to_co2(*sources, lake).isEmpty()
    assert (
        get_table_versions(lake, emissions.POSITIONS, FUEL_RATES) == committed_versions
    )


def test_resumed_backfill_matches_sequential_loads(spark, awkward, lake, tmp_path):
    sources = backfill.BackfillSources(
        awkward.archive(), *awkward.tables("registry_lines", "fuel_documents")
    )
    date_range = JANUARY, date(2024, 6, 30)
    with crash_before_publishing(registry.SILVER):
        backfill.monthly_backfill(sources, lake, *date_range)
    committed_versions = get_table_versions(
        lake, landing.BRONZE, landing.SILVER, fuel.BRONZE
    )
    report_df = backfill.monthly_backfill(
        sources, lake, *date_range, months_per_batch=4
    )
    assert (
        get_table_versions(lake, landing.BRONZE, landing.SILVER, fuel.BRONZE)
        == committed_versions
    )

    baseline_lake = Lake(spark, tmp_path / "plain")
    positions.load_positions(sources.archive, baseline_lake, [JANUARY, FEBRUARY, MARCH])
    gold.build_daily_gold(sources.archive, baseline_lake, [JANUARY, FEBRUARY, MARCH])
    registry.load_registry(sources.registry_lines, baseline_lake)
    fuel.load_fuel_rates(sources.fuel_documents, baseline_lake)
    for spec in (POSITIONS, AIRCRAFT, DAILY_COUNTS, FUEL_RATES):
        assert_rows(lake.read(spec), collect_sorted(baseline_lake.read(spec)))
    assert report_df.count() == 6 * 4
    assert (date(2024, 6, 1), "registry", 1, 0, 1, 0) in collect_sorted(report_df)


@pytest.mark.parametrize("months_per_batch", [1, 12])
def test_backfill_fetches_each_url_once_and_serves_latest_identity(
    spark, archive, lake, months_per_batch
):
    lines = [
        (line_no, JANUARY, json.dumps({"icao": icao, "icaotype": "DUMP"}))
        for line_no, icao in enumerate("ab")
    ]
    registry_df = create_df(spark, schemas.REGISTRY_LINES, lines)
    empty_fuel_df = create_df(spark, schemas.FUEL_DOCUMENTS, [])
    sources = backfill.BackfillSources(archive, registry_df, empty_fuel_df)
    with patch.object(archive, "fetch", wraps=archive.fetch) as fetch_spy:
        backfill.monthly_backfill(
            sources, lake, JANUARY, FEBRUARY, months_per_batch=months_per_batch
        )
    requested_urls = [
        row.url for call in fetch_spy.call_args_list for row in call.args[0].collect()
    ]
    assert len(requested_urls) == len(set(requested_urls)) == 5
    assert_rows(
        lake.read(AIRCRAFT).select("icao", "type"), [("a", "DUMP"), ("b", "NEW")]
    )


def test_backfill_rerun_loads_late_arriving_data(spark, archive, folder, lake):
    def run_backfill(*fuel_documents):
        inputs = create_df(spark, schemas.REGISTRY_LINES, []), create_df(
            spark, schemas.FUEL_DOCUMENTS, fuel_documents
        )
        backfill.monthly_backfill(
            backfill.BackfillSources(archive, *inputs), lake, MARCH, MARCH
        )

    run_backfill()
    files = {
        "index.html": "<a href=a.json.gz>",
        "a.json.gz": make_snapshot_json(5, {"hex": "a"}),
    }
    write_files(folder / "north/2024/03/01", files)
    run_backfill((MARCH, '{"B738": {"galph": 850}}'))
    assert [
        lake.read(spec).count() for spec in (FUEL_RATES, POSITIONS, DAILY_COUNTS)
    ] == [1, 1, 1]


@pytest.mark.usefixtures("many_tasks")
def test_export_is_globally_sorted_and_overwrites_previous_export(spark, lake):
    positions.export_sorted_positions(
        create_observations_df(spark, [{"hex": "earlier", "ts": 1.0}]), lake
    )
    observations_df = create_observations_df(
        spark, [{"hex": f"{n * 37 % 500:06d}", "ts": 0.5} for n in range(500)]
    )
    folder = positions.export_sorted_positions(observations_df, lake)
    assert len(list(Path(folder).glob("*.csv"))) > 1
    assert read_csv_lines(folder) == [
        "icao,ts,lat,lon",
        *(f"{n:06d},0.5,," for n in range(500)),
    ]
    assert_rows(
        positions.read_position_export(lake),
        [(n, f"{n:06d}", 0.5, None, None) for n in range(500)],
    )


def test_merge_statistics_is_incremental_and_skips_processed_batches(spark, lake):
    summaries.merge_statistics(
        create_observations_df(
            spark, [{"hex": "a", "batch_day": MARCH, "alt_baro": "900"}]
        ),
        lake,
    )
    incoming_rows = [
        {"hex": "a", "batch_day": MARCH, "alt_baro": "99999"},
        {"hex": "a", "gs": "70", "emergency": "nordo"},
    ]
    merged_df = summaries.merge_statistics(
        create_observations_df(spark, incoming_rows), lake
    )
    assert_rows(merged_df, [("a", 900.0, 70.0, True, JANUARY, MARCH, 2)])


def test_daily_statistics_overwrite_only_days_present_in_input(spark, lake):
    summaries.build_daily_statistics(
        create_observations_df(
            spark, [{"hex": "a", "ts": 0.0}, {"hex": "b", "ts": MIDNIGHT}]
        ),
        lake,
    )
    statistics_df = summaries.build_daily_statistics(
        create_observations_df(spark, [{"hex": "c", "ts": MIDNIGHT}]), lake
    )
    assert_rows(
        statistics_df.select("icao", "event_day"),
        [("a", date(1970, 1, 1)), ("c", JANUARY)],
    )


def test_invalid_requests_are_quarantined_with_rejection_reason(spark, awkward, lake):
    request_params = [("a", "2024-1-1"), ("a", "20240101"), (None, "2024-01-01")]
    rows = [
        {"request_id": n, "endpoint": "co2", "icao": icao, "day_text": day}
        for n, (icao, day) in enumerate(request_params)
    ]
    serve_requests(create_df(spark, schemas.API_REQUESTS, rows), "co2", awkward, lake)
    quarantined_df = lake.read("quarantine/requests/co2").select(
        "request_id", "problem"
    )
    assert_rows(quarantined_df, [(1, "invalid_day"), (2, "missing_icao")])


def test_serve_from_prepared_requires_tables_and_records_unanswered_requests(
    spark, folder, lake
):
    request_params = [
        ("stats", "b", None),
        ("stats", "B", None),
        ("list", None, -1),
        ("co2", "b", None),
    ]
    rows = [
        (n, None, endpoint, icao, None, None, page)
        for n, (endpoint, icao, page) in enumerate(request_params)
    ]
    requests_df = create_df(spark, schemas.API_REQUESTS, rows)
    with pytest.raises(FileNotFoundError, match="prepared"):
        serve_from_prepared(requests_df, lake)
    prepare.prepare_day(str(folder), lake)
    assert_rows(
        serve_from_prepared(requests_df, lake).select("request_id", "max_ground_speed"),
        [(0, 90.0)],
    )
    unanswered_df = lake.read(UNANSWERED_REQUESTS).select("request_id", "problem")
    assert_rows(unanswered_df, [(1, "unknown_aircraft"), (2, "negative_paging")])
