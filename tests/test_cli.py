from pathlib import Path

import pytest

from tests.support import MIDNIGHT, make_snapshot_json, write_files
from wakeline.cli import main
from wakeline.queries.catalog import QUERIES


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and parses the printed table into rows of cells."""

    def run_command(*args):
        main(list(map(str, args)))
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


def test_download_and_query_end_to_end(run, tmp_path):
    record = {
        "hex": "a1",
        "r": "N1",
        "t": "B738",
        "alt_baro": 900,
        "gs": 140.5,
        "lat": 1,
        "lon": 2,
    }
    files = {
        f"web/north/2024/01/01/0000{5 * n:02d}Z.json.gz": make_snapshot_json(
            MIDNIGHT + 5 * n, record
        )
        for n in range(5)
    }
    write_files(tmp_path, files | {"rates.json": '{"B738": {"galph": 850}}'})
    lake_args = ("--lake", tmp_path / "lake")
    web_args = ("--url", (tmp_path / "web").as_uri(), "--feeds", "north")

    (report,) = run(
        "download", *lake_args, *web_args, "--days", "2024-01-01", "--file-limit", 4
    )
    assert report[:3] == ["north", "2024-01-01", "4"]
    run("refresh", *lake_args)
    run("load-fuel-rates", *lake_args, "--rates", f"2024-01-01={tmp_path}/rates.json")

    assert run("aircraft", *lake_args) == [["a1", "N1", "B738", "NULL", "NULL", "NULL"]]
    assert run("positions", "a1", *lake_args, "--num-results", 3, "--page", 1) == [
        ["a1", "1.704067215E9", "1.0", "2.0"]
    ]
    assert run("stats", "a1", *lake_args) == [["a1", "900.0", "140.5", "false"]]
    assert run("co2", "a1", "2024-01-01", *lake_args) == [["a1", "0.01", "0.09"]]
    assert [row[1] for row in run("day", "a1", "2024-01-01", *lake_args)] == [
        "0",
        "1",
        "2",
        "3",
    ]


def test_lookups_read_prepared_tables_and_fail_on_missing_tables(run, tmp_path):
    files = {
        f"web/north/2024/{month:02d}/01/000000Z.json.gz": make_snapshot_json(
            month, {"hex": "a1", "r": "N1", **record}
        )
        for month, record in (
            (1, {"alt_baro": 2300, "emergency": "general"}),
            (2, {"gs": 184.1, "lat": 1}),
        )
    }
    lake_args = ("--lake", tmp_path / "lake")
    web_args = ("--url", (write_files(tmp_path, files) / "web").as_uri())
    commands = [["aircraft"], ["positions", "a1"], ["stats", "a1"]]
    for command in [
        *commands,
        ["co2", "a1", "2024-01-01"],
        ["day", "a1", "2024-01-01"],
    ]:
        with pytest.raises(SystemExit, match="no table"):
            run(*command, *lake_args)

    run(
        "download",
        *lake_args,
        *web_args,
        "--feeds",
        "north",
        "--days",
        "2024-01-01",
        "2024-02-01",
        "--file-limit",
        1,
    )
    run("prepare", *lake_args)
    assert [run(*command, *lake_args) for command in commands] == [
        [["a1", "N1", "NULL"]],
        [["a1", "1.0", "NULL", "NULL"], ["a1", "2.0", "1.0", "NULL"]],
        [["a1", "2300.0", "184.1", "true"]],
    ]


def test_builds_reports_and_derived_tables_without_archive(run, tmp_path, capsys):
    files = {
        f"raw/north/day=20240101/0000{5 * n:02d}Z.json.gz": make_snapshot_json(
            MIDNIGHT + 5 * n, {"hex": "a1", "alt_baro": altitude}
        )
        for n, altitude in enumerate(["ground", 100, 300])
    }
    write_files(
        tmp_path,
        files | {"dump.json": '{"icao": "A1", "reg": "N1", "ownop": "Example Air"}'},
    )
    lake_args = ("--lake", tmp_path / "lake")

    assert run("audit", *lake_args, "--folder", tmp_path / "raw") == [
        ["north", "2024-01-01", "3", "3", "0", "{}"]
    ]
    run("load-observations", *lake_args, "--folder", tmp_path / "raw")
    run("load-registry", *lake_args, "--dumps", f"2024-01-01={tmp_path}/dump.json")
    run("build", "aircraft-details", *lake_args)
    run("reprocess", "2024-01-01", "2024-01-01", *lake_args)

    assert run("details", *lake_args) == [
        ["a1", "N1", "NULL", "Example Air", "NULL", "NULL"]
    ]
    assert len(run("show", "serving/position_days", *lake_args)) == 3
    (leg,) = run("query", "flight_legs", "--data", tmp_path / "lake")
    assert leg[4:] == ["2", "300.0", "NULL", "true", "false"]
    main(["export", *map(str, lake_args)])
    assert any(Path(capsys.readouterr().out.strip()).glob("*.csv"))


def test_stream_writes_table_readable_by_show(run, tmp_path, awkward_dir):
    run("stream", "alerts", "--lake", tmp_path, "--data", awkward_dir)
    assert run(
        "show", "live/emergency_alerts", "--lake", tmp_path, "--days", "2024-01-01"
    )


def test_query_output_contains_all_rows(spark, run, tmp_path, sample_dir):
    run("query", "fleet_co2", "--data", sample_dir, "--output", tmp_path / "out")
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == QUERIES["fleet_co2"](spark, sample_dir).count()
    )


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_missing_source_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="name a source"):
        run("daily-gold", "--lake", tmp_path)
