"""Direct file I/O from tasks, for formats that Spark has no writer for.

Each task attempt writes to unique file names and returns them as rows. Spark keeps the output of exactly
one attempt, so orphaned files from failed or speculative attempts are never listed or read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def generate_attempt_file_name(suffix: str) -> str:
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def create_file(folder_uri: str, name: str) -> pa.NativeFile:
    filesystem, folder = resolve_filesystem(folder_uri)
    filesystem.create_dir(folder)
    return filesystem.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=2**20
    )


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for `uri`, mapping Hadoop's s3a and s3n schemes to Arrow's s3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
