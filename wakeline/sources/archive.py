"""Clients for the archive that publishes snapshot files at `<base>/<feed>/YYYY/MM/DD/<name>`.

Jobs use the `Archive` protocol, so they run unchanged against a web server or a stored mirror.
"""

from __future__ import annotations

import gzip
import io
import shutil
import time
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial
from http.client import HTTPException
from itertools import product
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    make_valid_utf8,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from wakeline.filesystem import FileSystem
from wakeline.functions.file_names import (
    SLOTS_PER_DAY,
    index_url,
    is_snapshot_name,
    slot_to_file_name,
)
from wakeline.operators.frames import create_local_df, filter_by_days, union_batches
from wakeline.scratch import materialize, scratch_path
from wakeline.sources.documents import decode_text
from wakeline.sources.index_pages import listed_files
from wakeline.task_files import generate_attempt_file_name, create_file

REQUEST_COLUMNS = ["url", "feed", "batch_day", "file_name"]

_WEB_SCHEMES = ("http", "https")


class Archive(Protocol):
    """Archive interface. Responses have the `REQUEST_COLUMNS`, `status` (null if no response), `content` and `error`."""

    def folders(self, days: Sequence[date] | None) -> DataFrame:
        """Return the (`feed`, `batch_day`) pairs to download."""

    def index_pages(self, days: Sequence[date] | None) -> DataFrame:
        """Return the index pages for `days`, with the schema `schemas.INDEX_PAGES`."""

    def snapshot_urls(self, days: Sequence[date] | None) -> DataFrame:
        """Return one request per snapshot file that the archive lists for `days`."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return one response for each of the distinct URLs in `requests`."""

    def fetch_manifest(
        self, days: Sequence[date] | None, manifest: DataFrame
    ) -> DataFrame:
        """Fetch the files named in a `snapshot_manifest` from every folder for `days`."""


class MirrorArchive:
    """An archive backed by tables of stored responses (`schemas.SOURCE_FILES`) and index pages."""

    def __init__(self, responses: DataFrame, pages: DataFrame | None = None):
        status = col("status")
        error = when(status.isNull(), "no response").when(
            status != 200, concat(lit("HTTP "), status)
        )
        self._responses = responses.withColumn("error", error)
        self._pages = pages

    def folders(self, days: Sequence[date] | None) -> DataFrame:
        return (
            filter_by_days(self._responses, "batch_day", days)
            .select("feed", "batch_day")
            .distinct()
        )

    def index_pages(self, days: Sequence[date] | None) -> DataFrame:
        if self._pages is None:
            raise ValueError("This mirror has no directory pages.")
        return filter_by_days(self._pages, "batch_day", days)

    def snapshot_urls(self, days: Sequence[date] | None) -> DataFrame:
        return (
            filter_by_days(self._responses, "batch_day", days)
            .filter(is_snapshot_name("file_name"))
            .select(*REQUEST_COLUMNS)
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        # Unlike an outer join, a semi join plus an anti join can avoid shuffling payloads when there are few requests.
        matched = self._responses.join(requests, "url", "left_semi")
        unmatched = requests.select(*REQUEST_COLUMNS).join(
            self._responses, "url", "left_anti"
        )
        return union_batches(
            matched,
            unmatched.withColumns({"status": lit(404), "error": lit("not mirrored")}),
        )

    def fetch_manifest(
        self, days: Sequence[date] | None, manifest: DataFrame
    ) -> DataFrame:
        file_names = broadcast(manifest.limit(SLOTS_PER_DAY))
        return filter_by_days(self._responses, "batch_day", days).join(
            file_names, "file_name", "left_semi"
        )


class WebArchive:
    """An archive served from a base URL, fetched by executors with at most `max_parallel` concurrent requests."""

    def __init__(
        self,
        spark: SparkSession,
        base_url: str,
        feeds: Sequence[str],
        timeout: float = 30,
        max_parallel: int = 10,
    ):
        self._spark = spark
        self._feeds = sorted(set(feeds))
        self._folder_url = index_url(base_url, "feed", "batch_day")
        # Restrict URL schemes so that a link on a web page cannot make an executor read its local files.
        schemes = (*_WEB_SCHEMES, urlsplit(base_url).scheme)
        self._fetch = partial(
            fetch_files, timeout=timeout, max_parallel=max_parallel, schemes=schemes
        )

    def folders(self, days: Sequence[date] | None) -> DataFrame:
        if days is None:
            raise ValueError(
                "A web archive cannot list its days; name the ones to load."
            )
        return create_local_df(
            self._spark, product(self._feeds, set(days)), "feed string, batch_day date"
        )

    def index_pages(self, days: Sequence[date] | None) -> DataFrame:
        """Fetch index pages, treating a 404 as an empty listing. Other failures raise to avoid silently losing a day."""
        pages = self._fetch(self.folders(days).withColumn("url", self._folder_url))
        raise_on_failure(pages.filter(~col("status").eqNullSafe(404)))
        html = make_valid_utf8(col("content").cast("string"))
        return pages.select(
            col("url").alias("page_url"), "feed", "batch_day", html.alias("html")
        )

    def snapshot_urls(self, days: Sequence[date] | None) -> DataFrame:
        return listed_files(self.index_pages(days)).select(*REQUEST_COLUMNS)

    def fetch(self, requests: DataFrame) -> DataFrame:
        return self._fetch(requests.select(*REQUEST_COLUMNS))

    def fetch_manifest(
        self, days: Sequence[date] | None, manifest: DataFrame
    ) -> DataFrame:
        file_names = (
            manifest.limit(SLOTS_PER_DAY).agg(collect_list("file_name")).scalar()
        )
        files = (
            self.folders(days)
            .withColumn("names", file_names)
            .withColumn("file_name", explode("names"))
        )
        return self.fetch(
            files.withColumn("url", concat(self._folder_url, "file_name"))
        )


class RetryingArchive:
    """An archive wrapper that retries failed requests up to `retries` times, `wait_seconds` apart.

    Each attempt's failures are retried as one batch, so no executor sleeps. Responses also include `n_attempts`.
    """

    def __init__(self, archive: Archive, retries: int = 1, wait_seconds: float = 5):
        if retries < 0 or wait_seconds < 0:
            raise ValueError("retries and wait_seconds must not be negative.")
        self._archive = archive
        self._retries = retries
        self._wait_seconds = wait_seconds

    def folders(self, days: Sequence[date] | None) -> DataFrame:
        return self._archive.folders(days)

    def index_pages(self, days: Sequence[date] | None) -> DataFrame:
        return self._list_patiently(partial(self._archive.index_pages, days))

    def snapshot_urls(self, days: Sequence[date] | None) -> DataFrame:
        return self._list_patiently(partial(self._archive.snapshot_urls, days))

    def fetch(self, requests: DataFrame) -> DataFrame:
        return self._repeat_failures(self._archive.fetch(requests))

    def fetch_manifest(
        self, days: Sequence[date] | None, manifest: DataFrame
    ) -> DataFrame:
        return self._repeat_failures(self._archive.fetch_manifest(days, manifest))

    def _list_patiently(self, list_func: Callable[[], DataFrame]) -> DataFrame:
        for _ in range(self._retries):
            try:
                return list_func()
            except OSError:
                time.sleep(self._wait_seconds)
        return list_func()

    def _repeat_failures(self, responses: DataFrame) -> DataFrame:
        successes_by_attempt = []
        while len(successes_by_attempt) < self._retries:
            failed = materialize(
                responses.filter(~is_download_successful()).select(*REQUEST_COLUMNS),
                "requests",
            )
            if failed.isEmpty():
                break
            successes_by_attempt.append(responses.filter(is_download_successful()))
            time.sleep(self._wait_seconds)
            responses = self._archive.fetch(failed)
        attempts = enumerate([*successes_by_attempt, responses], 1)
        return union_batches(
            *(df.withColumn("n_attempts", lit(attempt)) for attempt, df in attempts)
        )


def snapshot_manifest(spark: SparkSession, file_limit: int | None = None) -> DataFrame:
    """Return the `slot` and `file_name` of every file in a full day, or of only the first `file_limit` files."""
    slots = spark.range(manifest_size(file_limit), numPartitions=1).toDF("slot")
    return slots.withColumn("file_name", slot_to_file_name("slot"))


def manifest_size(file_limit: int | None) -> int:
    if file_limit is not None and file_limit < 0:
        raise ValueError("file_limit must not be negative.")
    return SLOTS_PER_DAY if file_limit is None else min(file_limit, SLOTS_PER_DAY)


def is_download_successful() -> Column:
    return col("status").eqNullSafe(200)


def raise_on_failure(responses: DataFrame) -> None:
    if (
        failure := responses.filter(~is_download_successful())
        .select("url", "error")
        .first()
    ):
        raise OSError(f"Could not download {failure.url}: {failure.error}")


def fetch_files(
    requests: DataFrame,
    timeout: float = 30,
    max_parallel: int = 10,
    schemes: Sequence[str] = _WEB_SCHEMES,
) -> DataFrame:
    """Download each `url` once, adding `status`, `content` and `error`. A failed download does not fail the job."""
    schema = (
        StructType(list(requests.schema))
        .add("status", "integer")
        .add("content", "binary")
    )
    download_partition = partial(_download_batches, timeout, schemes)
    responses = requests.repartition(max_parallel, "url").mapInArrow(
        download_partition, schema.add("error", "string")
    )
    return materialize(responses, "responses")


def fetch_texts(
    spark: SparkSession, urls: Mapping[date, str], timeout: float = 60
) -> DataFrame:
    """Download each day's gzip or plain file and return `day` and the decoded `text`. Any failure fails the job."""
    requests = create_local_df(spark, urls.items(), "day date, url string")
    responses = fetch_files(requests, timeout, schemes=(*_WEB_SCHEMES, "file"))
    raise_on_failure(responses)
    decode_error = raise_error(concat(lit("Broken gzip or UTF-8 in "), "url"))
    return responses.select(
        "day", coalesce(decode_text(col("content")), decode_error).alias("text")
    )


def fetch_unzipped(
    spark: SparkSession, urls: Mapping[date, str], timeout: float = 60
) -> dict[date, str]:
    """Stream each day's gzip or plain file to shared storage and return the paths by day.

    Files are decompressed so that Spark can split them. Any failure raises OSError.
    """
    folder = scratch_path(spark, "downloads")
    requests = create_local_df(spark, urls.items(), "day date, url string")
    download_partition = partial(
        _download_batches_to_storage, FileSystem(spark, folder).uri(folder), timeout
    )
    results = requests.mapInArrow(
        download_partition, "day date, url string, name string, error string"
    ).collect()
    for file in results:
        if file.error:
            raise OSError(f"Could not download {file.url}: {file.error}")
    return {file.day: f"{folder}/{file.name}" for file in results}


def download(
    url: str, timeout: float, schemes: Sequence[str]
) -> tuple[int | None, bytes | None, str | None]:
    """Fetch a URL and return (status, content, error). As on a web server, a local folder resolves to its index.html."""
    url += "index.html" if url.startswith("file:") and url.endswith("/") else ""
    try:
        if urlsplit(url).scheme not in schemes:
            return None, None, "scheme not allowed"
        with urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read(), None
    except HTTPError as error:
        return error.code, None, f"HTTP {error.code}"
    except (OSError, HTTPException, ValueError) as error:
        is_missing_file = isinstance(getattr(error, "reason", None), FileNotFoundError)
        return 404 if is_missing_file else None, None, str(error)


def _download_batches(
    timeout: float, schemes: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Yield one row at a time so that a task never holds more than one payload in memory.
        for index, url in enumerate(batch["url"].to_pylist()):
            status, content, error = download(url, timeout, schemes)
            yield (
                batch.slice(index, 1)
                .append_column("status", pa.array([status], pa.int32()))
                .append_column("content", pa.array([content], pa.binary()))
                .append_column("error", pa.array([error], pa.string()))
            )


def _download_batches_to_storage(
    folder: str, timeout: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [generate_attempt_file_name(".txt") for _ in range(len(batch))]
        errors = [
            _store(url, folder, name, timeout)
            for url, name in zip(batch["url"].to_pylist(), names, strict=True)
        ]
        yield batch.append_column("name", pa.array(names)).append_column(
            "error", pa.array(errors, pa.string())
        )


def _store(url: str, folder: str, name: str, timeout: float) -> str | None:
    try:
        with urlopen(url, timeout=timeout) as response, create_file(
            folder, name
        ) as file:
            payload = io.BufferedReader(response)
            is_gzipped = payload.peek(2)[:2] == b"\x1f\x8b"
            shutil.copyfileobj(
                gzip.GzipFile(fileobj=payload, mode="rb") if is_gzipped else payload,
                file,
            )
            if getattr(response, "length", None):
                return "the connection closed before the end"
    except (OSError, HTTPException, ValueError, EOFError, zlib.error) as error:
        return repr(error)
    return None
