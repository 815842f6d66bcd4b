"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key.

A shuffle join sends all rows of a key to one task. Adaptive query execution can split that task, but not
when the other side comes directly from an aggregation on the same key, as it does whenever rows are
joined back to their own aggregates.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wakeline.operators.frames import with_partition_row_number
from wakeline.scratch import materialize_with_size

# Salt this many of the most frequent keys, so that no unsalted key holds more than 1/200 of the rows.
MAX_SALTED_KEYS = 200

# Salts are hashed to partitions. With too few, half of a hot key's rows can still land in one task.
MIN_SALTS = 64

# Each hash takes eight bytes.
MAX_BROADCAST_HASHES = 2_000_000


class Lookup:
    """A materialized lookup table whose size determines whether joins use broadcasting or salting."""

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        max_broadcast_bytes: int | None = None,
    ):
        self.table, size_bytes = materialize_with_size(table, "lookup")
        self._keys = list(keys)
        threshold = (
            _broadcast_threshold(table.sparkSession)
            if max_broadcast_bytes is None
            else max_broadcast_bytes
        )
        self._is_small = size_bytes <= threshold

    def attach_to(
        self, df: DataFrame, how: str = "inner", row_id: str | None = None
    ) -> DataFrame:
        """Compute `df.join(table, keys, how)`, for join types that do not emit unmatched lookup rows.

        A table within the broadcast threshold, by default the session's, is broadcast. Otherwise `df` is
        scanned an extra time to find its hot keys, which are salted across all shuffle partitions. Pass
        a column that identifies each row as `row_id` to avoid the sort that salting otherwise needs.
        """
        if self._is_small:
            return df.join(broadcast(self.table), self._keys, how)
        key_hash = _key_hash(self.table, self._keys)
        key_counts = df.groupBy(key_hash.alias("key")).count().orderBy(desc("count"))
        is_hot_key = key_hash.isin(
            [row.key for row in key_counts.take(MAX_SALTED_KEYS)]
        )
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_salts = when(is_hot_key, max(n_partitions, MIN_SALTS)).otherwise(1)
        with_raw_salt = (
            df.withColumn("_salt", xxhash64(row_id))
            if row_id
            else with_partition_row_number(df, "_salt")
        )
        salted = with_raw_salt.withColumn("_salt", pmod("_salt", n_salts))
        replicated = self.table.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(replicated.hint("merge"), [*self._keys, "_salt"], how).drop(
            "_salt"
        )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Reduce a later shuffle by dropping rows that match no row of `keys_df` on its columns.

    This is a best-effort optimisation, and correctness must not depend on it: hash collisions can keep
    a few unmatched rows, and nothing is filtered if `keys_df` is too large to broadcast.
    """
    key_hash = _key_hash(keys_df, keys_df.columns)
    hashes = keys_df.select(key_hash.alias("_wanted")).distinct()
    if hashes.count() > MAX_BROADCAST_HASHES:
        return df
    return df.join(broadcast(hashes), key_hash == col("_wanted"), "left_semi")


def _key_hash(table: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting to `table`'s types, because equal numbers of different types hash differently."""
    return xxhash64(*(col(key).try_cast(table.schema[key].dataType) for key in keys))


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
