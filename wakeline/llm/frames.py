"""Helpers for reading corpus tables and adding result columns to DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from wakeline.filesystem import FileSystem
from wakeline.operators.frames import repartition_across_cores

# Typical row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_path(base_dir, name))


def read_texts(
    spark: SparkSession, base_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for compute-heavy processing, repartitioning it if its file layout would leave cores idle."""
    df = read_table(spark, base_dir, name)
    path = _path(base_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    too_few_splits = (
        len(df.inputFiles()) < n_cores
        and FileSystem(spark, path).size(path) < n_cores * _ROW_GROUP_BYTES
    )
    return repartition_across_cores(df, df.columns[0]) if too_few_splits else df


def other_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of `df` not in `names`, ignoring case as Spark does by default."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a column for each field of `struct_col`, which is evaluated once per row."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(*other_columns(df, field_names), inline(array(struct_col)))


def _path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"
