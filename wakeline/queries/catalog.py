"""Catalog of queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.queries import (
    airfields,
    emissions,
    estimates,
    files,
    fleet,
    loads,
    reading_steps,
    registry,
    requests,
    streams,
    table_steps,
    tracks,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    loads,
    emissions,
    requests,
    files,
    fleet,
    registry,
    tracks,
    airfields,
    streams,
    estimates,
)
_STEP_MODULES = (reading_steps, table_steps)

QUERIES: dict[str, Query] = {
    name: member
    for module in (*_TOPIC_MODULES, *_STEP_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
