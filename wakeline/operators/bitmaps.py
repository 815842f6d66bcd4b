"""Bitmap-based exact distinct counts for numbers that are mostly evenly spaced.

Nearly all timestamps and IDs are unique, so a plain `distinct` shuffles nearly every row. However,
a feed reports every five seconds and numbers its rows consecutively. Up to 64 such values can therefore
be packed into one row, as a base value and a bitmap with one bit for each step from that base.
Irregular values are still counted exactly, but compress less well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    floor,
    lit,
    when,
)

_WORD_BITS = 64
# Between zero and this limit, subtracting whole steps from a double causes no rounding error.
_MAX_EXACT_VALUE = 2**52


def count_distinct_steps(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    step: int,
    output_column: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Count the distinct values of the non-null `column` per key, as `output_column`.

    `extra_aggs` are additional aggregates that can be reapplied to their own output, such as `max(x).alias(x)`.
    """
    return _count_bits(
        build_step_bitmaps(df, keys, column, step, extra_aggs),
        keys,
        output_column,
        extra_aggs,
    )


def build_step_bitmaps(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    step: int,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Encode each key's values as rows of a base value (`first`) and a bitmap of step offsets (`word`)."""
    value = col(column)
    bit = (
        when(value.between(0, _MAX_EXACT_VALUE), floor(value / step) % _WORD_BITS)
        .otherwise(0)
        .cast("int")
    )
    bitmap = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit))
    return df.groupBy(*keys, (value - bit * step).alias("first")).agg(
        bitmap.alias("word"), *extra_aggs
    )


def count_new_values(
    bitmaps: DataFrame, existing: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Count the distinct values per key that are in `bitmaps` but not in `existing`, omitting keys with none.

    Both inputs hold results of `build_step_bitmaps`, which may overlap.
    """
    zero = lit(0).cast("bigint")
    combined = bitmaps.withColumn("known", zero).unionByName(
        existing.withColumns({"known": col("word"), "word": zero})
    )
    new_bits = bit_or("word").bitwiseAND(bitwise_not(bit_or("known")))
    return _count_bits(
        combined.groupBy(*keys, "first")
        .agg(new_bits.alias("word"))
        .filter("word <> 0"),
        keys,
        output_column,
    )


def _count_bits(
    bitmaps: DataFrame,
    keys: Sequence[str],
    output_column: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    return bitmaps.groupBy(*keys).agg(
        F.sum(bit_count("word")).alias(output_column), *extra_aggs
    )
