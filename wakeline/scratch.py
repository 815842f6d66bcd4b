"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wakeline.filesystem import FileSystem

_run_folders: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's subfolder of the shared folder."""
    parent = shared_folder(spark)
    if parent not in _run_folders:
        _run_folders[parent] = FileSystem(spark, parent).temporary_folder(parent)
    return f"{_run_folders[parent]}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, truncating lineage and giving Spark size statistics."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, prefix))


def materialize_with_size(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the stored size in bytes."""
    path = scratch_path(rows.sparkSession, prefix)
    return _write_and_read(rows, path), FileSystem(rows.sparkSession, path).size(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
