"""SparkSession factory with defaults tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Large enough to broadcast a table with one row per aircraft worldwide.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Opening files dominates a small write to many hourly partitions, so avoid coalescing it into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Listing a few days of hourly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Let AQE coalesce the small partitions of a cached batch as well.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Micro-batches and graph iterations repeat the same plans, whose compiled code overflows the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("wakeline").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
