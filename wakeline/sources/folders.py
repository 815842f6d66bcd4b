"""List and read raw files in a directory tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, regexp_extract, when
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.filesystem import FileSystem
from wakeline.functions.days import DAY_FOLDER_PATTERN, day_literal, parse_folder_day
from wakeline.functions.file_names import is_snapshot_name, last_segment
from wakeline.operators.frames import create_local_df, repartition_across_cores
from wakeline.scratch import materialize
from wakeline.task_files import resolve_filesystem

# List the top levels (layer, feed, year or day) one at a time, repartitioning their subfolders across tasks.
_REPARTITIONED_LEVELS = 3

# Gzipped text expands about 10x, so assign fewer bytes per task than Spark's default.
_BYTES_PER_TASK = 16 * 2**20
_READ_CHUNK_BYTES = 4 * 2**20
_FILE_OPEN_COST_BYTES = 16 * 2**10

_ENTRY_SCHEMA = f"{schemas.LAKE_OBJECTS}, is_folder boolean"
_DATED_PATH_PATTERN = rf"([^/]*)/({DAY_FOLDER_PATTERN})/[^/]*\z"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under `root` as `schemas.LAKE_OBJECTS`. Runs on executors and reads no file contents.

    Spark's built-in file sources would skip empty files and markers such as _SUCCESS.
    """
    root_uri = FileSystem(spark, root).uri(root)
    entries = create_local_df(spark, [("", None, None, True)], _ENTRY_SCHEMA)
    for level in range(_REPARTITIONED_LEVELS + 1):
        expand = partial(_expand_folders, root_uri, level == _REPARTITIONED_LEVELS)
        entries = (
            repartition_across_cores(entries, "object_key") if level else entries
        ).mapInArrow(expand, _ENTRY_SCHEMA)
    return entries.filter(~col("is_folder")).drop("is_folder")


def list_dated_files(
    spark: SparkSession, root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """List files under `root` with their `file_path`, `feed`, `batch_day`, `file_name`, `stored_at`, key and size.

    The day is parsed from the parent folder (YYYY/MM/DD, YYYY-MM-DD or day=YYYYMMDD) and the feed from the
    folder above it. If `days` is given, files from other days are excluded. Files outside a dated folder are
    always included, with `is_dated` false, so that validation can report them.
    """
    path = concat_ws("/", lit(FileSystem(spark, root).qualified(root)), "object_key")
    listing = _select_file_metadata(
        list_files(spark, root).withColumn("path", path),
        "modified_at",
        "object_key",
        "size_bytes",
    )
    if days is None:
        return listing
    return listing.filter(
        ~col("is_dated") | col("batch_day").isin([day_literal(day) for day in days])
    )


def read_dated_files(
    spark: SparkSession, root: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Read the raw `content` of the files from `list_dated_files`. Tasks open the listed files directly."""
    listing = materialize(list_dated_files(spark, root, days), "file-listing")
    n_bytes = (
        listing.agg(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK)
    # Don't read undated files without a snapshot name: they could have any format and size.
    should_read = col("is_dated") | is_snapshot_name("file_name")
    repartitioned = listing.withColumn(
        "object_key", when(should_read, col("object_key"))
    ).repartition(n_tasks, "file_path")
    schema = StructType(list(repartitioned.schema)).add("content", "binary")
    read_batches = partial(_read_files, FileSystem(spark, root).uri(root))
    return repartitioned.mapInArrow(read_batches, schema).drop(
        "object_key", "size_bytes"
    )


def stream_dated_files(
    spark: SparkSession, root: str, files_per_batch: int = 100
) -> DataFrame:
    """Stream new files under `root` with the same columns as `read_dated_files`.

    Spark treats empty files and names starting with '.' or '_' as in-progress writes and skips them.
    """
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _select_file_metadata(
        reader.schema(schema).load(root), "modificationTime", "content"
    )


def _select_file_metadata(
    files: DataFrame, stored_at_column: str, *passthrough_columns: str
) -> DataFrame:
    day = parse_folder_day(regexp_extract("path", _DATED_PATH_PATTERN, 2))
    return files.select(
        col("path").alias("file_path"),
        regexp_extract("path", _DATED_PATH_PATTERN, 1).alias("feed"),
        day.alias("batch_day"),
        last_segment("path").alias("file_name"),
        day.isNotNull().alias("is_dated"),
        col(stored_at_column).alias("stored_at"),
        *passthrough_columns,
    )


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = resolve_filesystem(root)

    def read_file(key: str) -> bytes:
        with filesystem.open_input_file(f"{base_path.rstrip('/')}/{key}") as file:
            return file.read()

    for batch in batches:
        files_per_chunk = max(
            1, _READ_CHUNK_BYTES // max(1, *batch["size_bytes"].to_pylist())
        )
        for start in range(0, len(batch), files_per_chunk):
            files = batch.slice(start, files_per_chunk)
            contents = [
                key and read_file(key) for key in files["object_key"].to_pylist()
            ]
            yield files.append_column("content", pa.array(contents, pa.binary()))


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through unchanged."""
    filesystem, base_path = resolve_filesystem(root)
    base_path = base_path.rstrip("/")
    for batch in batches:
        is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
        yield batch.filter(~is_folder)
        for folder in batch["object_key"].filter(is_folder).to_pylist():
            entries = filesystem.get_file_info(
                fs.FileSelector(
                    f"{base_path}/{folder}".rstrip("/"), recursive=recursive
                )
            )
            columns = [
                [entry.path[len(base_path) + 1 :] for entry in entries],
                [entry.size for entry in entries],
                [entry.mtime for entry in entries],
                [entry.type == fs.FileType.Directory for entry in entries],
            ]
            yield pa.record_batch(columns, schema=batch.schema)
