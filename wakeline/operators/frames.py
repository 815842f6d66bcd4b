"""DataFrame and query plan utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.functions.days import day_literal


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows that has a known size and needs no Python worker to be read."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.createDataFrame([], struct).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is computed once per row.

    Catalyst pushes filters below a projection by inlining its expressions into them. It cannot do
    that through a generator, so the values are passed through a one-element array.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    replaced = [f"`{name}`" for name in df.columns if name in columns]
    passthrough = expr(f"* EXCEPT ({', '.join(replaced)})") if replaced else "*"
    return df.select(passthrough, inline(array(values)))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows across all cores before work that is far more expensive than the input size suggests."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def with_partition_row_number(df: DataFrame, output_column: str) -> DataFrame:
    """Number each partition's rows consecutively, so that a shuffle can separate even exact duplicates.

    The rows are sorted first. Otherwise a retried task could number them differently, causing data loss.
    """
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns), *df.columns)
    return sorted_df.withColumn(
        output_column, monotonically_increasing_id() + spark_partition_id()
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def conform_columns(
    source: DataFrame, target_columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Select the `target_columns` that exist in the source, in target order."""
    missing_keys = [key for key in keys if key not in source.columns]
    if missing_keys:
        raise ValueError(f"The source lacks the key columns {missing_keys}.")
    return source.select(*(name for name in target_columns if name in source.columns))


def filter_by_days(
    df: DataFrame, column: str, days: Iterable[date] | None
) -> DataFrame:
    """Filter to the given days, or return all rows if `days` is None."""
    return (
        df
        if days is None
        else df.where(col(column).isin([day_literal(day) for day in days]))
    )


def distinct_days(df: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct values of a date column. Dates have low cardinality, so they fit in driver memory."""
    return {row[0] for row in df.select(column).distinct().collect()}
