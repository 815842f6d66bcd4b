"""Parse the archive's directory index pages and select the files to download."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import posexplode, row_number

from wakeline.functions.file_names import is_snapshot_name, last_segment, url_path
from wakeline.functions.links import anchor_hrefs, resolve_url, unescape_attribute
from wakeline.operators.frames import evaluate_once
from wakeline.operators.keyed import first_per_key
from wakeline.operators.ordering import first_n_per_group

FOLDER_KEY = ["feed", "batch_day"]

NAME_ORDER = ["file_name", "page_url", "anchor_no"]
PAGE_ORDER = ["page_url", "anchor_no"]


def snapshot_links(pages: DataFrame) -> DataFrame:
    """Return one row per snapshot link, including duplicates. `anchor_no` increases in page order."""
    anchors = pages.select(
        "page_url",
        *FOLDER_KEY,
        posexplode(anchor_hrefs("html")).alias("anchor_no", "escaped"),
    )
    links = evaluate_once(anchors, href=unescape_attribute("escaped")).filter(
        is_snapshot_name("href")
    )
    resolved = evaluate_once(links.drop("escaped"), url=resolve_url("page_url", "href"))
    return resolved.withColumn("file_name", last_segment(url_path("url")))


def index_links(pages: DataFrame) -> DataFrame:
    """Return each page's snapshot links as absolute URLs, numbered from 0."""
    # Each page is a single input row, which bounds the size of each window partition.
    link_no = row_number().over(Window.partitionBy("page_url").orderBy("anchor_no")) - 1
    return snapshot_links(pages).select(
        "page_url", link_no.alias("link_no"), "href", "url", "file_name"
    )


def listed_files(pages: DataFrame) -> DataFrame:
    """Deduplicate snapshot links by `url`, keeping the folder and position of the first occurrence."""
    return first_per_key(snapshot_links(pages).drop("href"), ["url"], PAGE_ORDER)


def pending_files(files: DataFrame, existing: DataFrame, join_key: str) -> DataFrame:
    """Return the files with no match in `existing` on `join_key`."""
    return files.join(existing, join_key, "left_anti").select(*files.columns)


def first_n_files(files: DataFrame, n: int | None, order: list[str]) -> DataFrame:
    """Return the first `n` files per feed and day with their `queue_no`, or all files if `n` is None.

    Applying the limit before `pending_files` selects the same files on every run. Applying it afterwards
    selects the next batch on each run.
    """
    return (
        files
        if n is None
        else first_n_per_group(files, FOLDER_KEY, order, n, "queue_no")
    )
