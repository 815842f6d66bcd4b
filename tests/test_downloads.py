"""Download tests using a local directory in place of the web server. All payloads, including corrupt ones, are synthetic."""

from unittest.mock import patch
from urllib.error import HTTPError

import pytest

from tests.support import FEBRUARY, JANUARY, assert_rows, create_df, write_files
from wakeline import MirrorArchive, RetryingArchive, WebArchive, schemas
from wakeline.plans import download, landing
from wakeline.reports.inventory import lake_inventory
from wakeline.sources import archive

FILES = {
    "north/2024/01/01/000000Z.json.gz": b"\x1f\x8b\x00 not really gzip",
    "north/2024/01/01/000010Z.json.gz": b"",
    "north/2024/01/01/000015Z.json.gz": b"beyond the limit",
    "north/2024/02/01/000005Z.json.gz": b"{}",
}


@pytest.fixture
def web(spark, tmp_path):
    return WebArchive(
        spark, write_files(tmp_path / "web", FILES).as_uri(), ["north"], max_parallel=2
    )


def test_stores_raw_payloads_and_failure_statuses(web, lake):
    report_df = download.download_day(web, lake, [JANUARY], file_limit=3)
    assert_rows(
        report_df,
        [("north", JANUARY, 2, 19, ["000000Z.json.gz", "000010Z.json.gz"], 1, 0)],
    )
    assert_rows(
        lake.read(download.RAW).select("content"),
        [(b"\x1f\x8b\x00 not really gzip",), (b"",)],
    )
    assert_rows(
        lake.read(download.FAILED_DOWNLOADS).select("file_name", "status"),
        [("000005Z.json.gz", 404)],
    )


def test_download_overwrites_only_requested_day(web, lake):
    download.download_day(web, lake, [JANUARY, FEBRUARY], file_limit=4)
    download.download_day(web, lake, [JANUARY], file_limit=1)
    stored_df = lake.read(download.RAW).select("batch_day", "file_name")
    assert_rows(
        stored_df, [(JANUARY, "000000Z.json.gz"), (FEBRUARY, "000005Z.json.gz")]
    )


def test_day_is_cleared_when_all_downloads_fail(spark, lake):
    for status in (200, 503):
        responses_df = create_df(
            spark,
            schemas.SOURCE_FILES,
            [("u", "north", JANUARY, "000000Z.json.gz", status, b"x")],
        )
        report_df = download.download_day(MirrorArchive(responses_df), lake)
    assert_rows(report_df, [("north", JANUARY, 0, 0, [], 1, 17_279)])
    assert lake.read(download.RAW).isEmpty()


def test_download_succeeds_on_retry_after_503(spark, lake):
    unavailable_archive, recovered_archive = (
        MirrorArchive(
            create_df(
                spark,
                schemas.SOURCE_FILES,
                [("u", "north", JANUARY, "000000Z.json.gz", status, b"x")],
            )
        )
        for status in (503, 200)
    )
    with patch.object(unavailable_archive, "fetch", recovered_archive.fetch):
        report_df = download.download_day(
            RetryingArchive(unavailable_archive, wait_seconds=0), lake
        )
    assert_rows(report_df.select("n_files", "n_failed"), [(1, 0)])


def test_retry_requests_only_missing_or_empty_files(web, lake, tmp_path):
    day_dir = tmp_path / "web/north/2024/01/01"
    write_files(
        day_dir,
        {
            "index.html": "".join(
                f"<a href=0000{second:02d}Z.json.gz>" for second in (0, 5, 10, 20)
            )
        },
    )

    def retry_downloads():
        report_df = landing.retry_failed_downloads(
            web, lake, [JANUARY], retries=2, wait_seconds=7
        )
        return report_df.selectExpr(
            "int(substr(file_name, 5, 2))", "n_attempts", "status", "n_bytes"
        )

    with patch.object(archive, "time") as mock_time:
        mock_time.sleep.side_effect = lambda _: write_files(
            day_dir, {"000005Z.json.gz": b"late"}
        )
        assert_rows(
            retry_downloads(),
            [(0, 1, 200, 19), (5, 2, 200, 4), (10, 1, 200, 0), (20, 3, 404, None)],
        )
        assert_rows(retry_downloads(), [(10, 1, 200, 0), (20, 3, 404, None)])
    mock_time.sleep.assert_called_with(7)
    assert_rows(lake.read(landing.BRONZE).select("size_bytes"), [(19,), (4,), (0,)])
    assert_rows(
        lake.read(landing.FAILED_DOWNLOADS).select("file_name", "status"),
        [("000020Z.json.gz", 404)],
    )


@pytest.mark.parametrize(
    "limit, size", [(None, 17_280), (0, 0), (100, 100), (99_999, 17_280)]
)
def test_manifest_is_capped_by_limit_and_slots_per_day(spark, limit, size):
    assert (
        archive.snapshot_manifest(spark, limit).select("file_name").distinct().count()
        == size
    )


def test_fetch_rejects_file_urls_by_default(spark, tmp_path):
    url = (write_files(tmp_path, {"private.json.gz": "x"}) / "private.json.gz").as_uri()
    responses_df = archive.fetch_files(create_df(spark, "url string", [(url,)]))
    assert_rows(responses_df, [(url, None, None, "scheme not allowed")])


@pytest.mark.parametrize(
    "failure, expected",
    [
        (HTTPError("u", 503, "busy", {}, None), (503, None, "HTTP 503")),
        (TimeoutError("slow"), (None, None, "slow")),
    ],
)
def test_server_errors_and_timeouts_are_returned_as_responses(failure, expected):
    with patch.object(archive, "urlopen", side_effect=failure) as mock_urlopen:
        assert archive.download("https://archive.example/a", 7, ["https"]) == expected
    assert mock_urlopen.call_args.kwargs == {"timeout": 7}


def test_inventory_includes_empty_files_and_success_markers(spark, tmp_path):
    files = {f"bronze/{name}": content for name, content in FILES.items()}
    files |= {
        "gold/north/2024-01-01/_SUCCESS": "",
        "raw/süd west/day=20240101/a.json.gz": "abc",
        "notes.txt": "hello",
    }
    assert_rows(
        lake_inventory(spark, str(write_files(tmp_path / "a lake", files))),
        [
            ("bronze", "north", JANUARY, 3, 3, 1, 35),
            ("bronze", "north", FEBRUARY, 1, 1, 0, 2),
            ("gold", "north", JANUARY, 1, 0, 1, 0),
            ("raw", "süd west", JANUARY, 1, 1, 0, 3),
            (None, None, None, 1, 0, 0, 5),
        ],
    )
