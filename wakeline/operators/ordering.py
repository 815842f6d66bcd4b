"""Global sorting, row numbering, pagination and medians without moving a table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from wakeline.functions.columns import nulls_last
from wakeline.operators.frames import (
    create_local_df,
    repartition_across_cores,
    with_partition_row_number,
)
from wakeline.scratch import materialize

# Large integer ranges are split into chunks of this size so they can be distributed across tasks.
RANGE_CHUNK_SIZE = 16_384


def salted_sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort by `order_by` with a salt to avoid skew. A plain sort would send all duplicates of a row to one task."""
    return (
        with_partition_row_number(df, "_turn").orderBy(*order_by, "_turn").drop("_turn")
    )


def expand_range(df: DataFrame, start: str, end: str, output_col: str) -> DataFrame:
    """Explode each range [`start`, `end`) into one row per integer in `output_col`, distributed across the cluster."""
    chunk_starts = sequence(
        col(start).cast("bigint"), col(end) - 1, lit(RANGE_CHUNK_SIZE).cast("bigint")
    )
    chunks = df.filter(col(start) < col(end)).withColumn(
        "_piece", explode(chunk_starts)
    )
    values = sequence("_piece", least(col("_piece") + RANGE_CHUNK_SIZE, end) - 1)
    return (
        repartition_across_cores(chunks, *chunks.columns)
        .withColumn(output_col, explode(values))
        .drop(start, end, "_piece")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], is_unique: bool = False
) -> tuple[DataFrame, int]:
    """Add a zero-based global `row_no` in sort order (nulls last). Return the result and the row count.

    Set `is_unique` when the sort key has no duplicates to skip salting, which saves a sort.
    """
    sorted_df = (
        df.orderBy(*nulls_last(*order_by))
        if is_unique
        else salted_sort(df, nulls_last(*order_by))
    )
    return number_in_blocks(sorted_df, [spark_partition_id()])


def number_in_blocks(
    df: DataFrame, block_exprs: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Number rows by `block_exprs`, then by read order within each block.

    A block is a partition or a file split, so the block count is bounded by the number of tasks or files.
    Rows are first materialized with provisional IDs, which keeps counts and row numbers consistent even
    when tasks are retried.
    """
    block_cols = {f"_block{index}": column for index, column in enumerate(block_exprs)}
    indexed_df = materialize(
        df.withColumns({**block_cols, "_id": monotonically_increasing_id()}), "numbered"
    )
    block_stats = (
        indexed_df.groupBy(*block_cols).agg(F.min("_id"), count("*")).collect()
    )
    offsets, n_rows = [], 0
    for *block_key, first_id, block_size in sorted(block_stats):
        offsets.append((*block_key, n_rows - first_id))
        n_rows += block_size
    schema = StructType([indexed_df.schema[name] for name in block_cols]).add(
        "_shift", "long"
    )
    joined_df = indexed_df.join(
        broadcast(create_local_df(df.sparkSession, offsets, schema)), list(block_cols)
    )
    return (
        joined_df.select((col("_id") + col("_shift")).alias("row_no"), *df.columns),
        n_rows,
    )


def paginate(
    df: DataFrame, order_by: Sequence[str], num_results: int, page: int = 0
) -> DataFrame:
    """Return the given zero-based page. `order_by` should define a total order, or pages may overlap."""
    if num_results < 0 or page < 0:
        raise ValueError("num_results and page must not be negative.")
    start = page * num_results
    end = (page + 1) * num_results
    if end <= RANGE_CHUNK_SIZE:
        return df.orderBy(*nulls_last(*order_by)).offset(start).limit(num_results)
    # For large offsets, a top-k would pull every row up to the requested page into one task.
    numbered_df, n_rows = number_rows(df, order_by)
    is_on_page = col("row_no").between(min(start, n_rows), min(end, n_rows) - 1)
    return numbered_df.filter(is_on_page).orderBy("row_no").drop("row_no")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of a non-null column per key. The sort for one key can span multiple tasks."""
    numbered_df, _ = number_rows(df.select(*keys, value_col), [*keys, value_col])
    bound_sums = numbered_df.groupBy(*keys).agg(
        (F.min("row_no") + F.max("row_no")).alias("both")
    )
    midpoints = array(shiftright("both", 1), shiftright(col("both") + 1, 1))
    median_indices = bound_sums.select(explode(midpoints).alias("row_no"))
    return (
        numbered_df.join(median_indices, "row_no")
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def first_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark recognises this pattern and, for small `n`, keeps only `n` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
