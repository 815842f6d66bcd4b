"""Key-based deduplication, upserts and pre-load constraint checks.

Deduplication uses aggregation instead of a ranking window, so each task shuffles one candidate
per key, however many duplicates it has read. A window is used only for rows that have already
been shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    first,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
    to_json,
    when,
)

from wakeline.operators.frames import conform_columns, union_batches
from wakeline.operators.lookup import Lookup


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest `order` per key, preserving null values. `order` columns must be non-null."""
    return _select_per_key(df, keys, order, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the highest `order` per key, preserving null values. `order` columns must be non-null.

    `within` names columns that `df` is already partitioned by. Each of their groups is then deduplicated
    separately, using one sort that later windows over the group ordered by `keys` can reuse.
    """
    return (
        _last_per_key_within_partitions(df, keys, order, within)
        if within
        else _select_per_key(df, keys, order, max_by)
    )


def ensure_unique_keys(
    source: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Enforce a primary key constraint on the source.

    If `order` is given, keep the last row per key. Otherwise a duplicate key fails the job
    that reads the result. A null key fails the job in either case.
    """
    is_violation = _has_null(keys)
    if order:
        deduplicated = last_per_key(source, keys, order)
    else:
        value_aggs = [
            first(name).alias(name) for name in source.columns if name not in keys
        ]
        deduplicated = source.groupBy(*keys).agg(
            count("*").alias("_copies"), *value_aggs
        )
        is_violation |= col("_copies") > 1
    key_error = raise_error(
        concat(lit("Null or repeated key: "), to_json(struct(*keys)))
    )
    return deduplicated.filter(when(is_violation, key_error).otherwise(True)).select(
        *source.columns
    )


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Insert source rows with new keys and update matching rows. Source nulls overwrite target values.

    Columns missing from the source keep their existing value, and are null in inserted rows. Columns
    missing from the target are dropped. Duplicate keys are handled as in `ensure_unique_keys`.
    """
    shared_columns = conform_columns(source, target.columns, keys).columns
    projected = source.select(*dict.fromkeys([*shared_columns, *order]))
    incoming = ensure_unique_keys(projected, keys, order).select(*shared_columns)
    if shared_columns == target.columns:
        return (
            target.join(incoming, list(keys), "left_anti")
            .unionByName(incoming)
            .select(*shared_columns)
        )
    changes = incoming.select(*keys, struct(*shared_columns).alias("_new"))
    in_source = isnotnull("_new")
    updates = {
        name: when(in_source, col("_new")[name]).otherwise(col(name))
        for name in shared_columns
        if name not in keys
    }
    return (
        target.join(changes, list(keys), "full")
        .withColumns(updates)
        .select(*target.columns)
    )


def select_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one source row for each key that is not in the target."""
    return (
        source.dropDuplicates(list(keys))
        .join(target, list(keys), "left_anti")
        .select(*source.columns)
    )


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert source rows with new keys, leaving existing rows unchanged."""
    return union_batches(
        target,
        select_new_rows(target, conform_columns(source, target.columns, keys), keys),
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (matched, unmatched) rows by a null-safe key comparison with `keys_df`."""
    key_structs = keys_df.select(struct(*keys).alias("_key"))
    condition = struct(*keys) == col("_key")
    return df.join(key_structs, condition, "left_semi"), df.join(
        key_structs, condition, "left_anti"
    )


def find_key_violations(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str] = ()
) -> DataFrame:
    """Return null or duplicate primary keys, with their row counts and distinct counts of `value_columns`."""
    violation_type = when(_has_null(keys), "null_key").when(
        col("n_rows") > 1, "duplicate"
    )
    return (
        df.groupBy(*keys, *value_columns)
        .agg(count("*").alias("n_rows"))
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_variants"))
        .select(*keys, violation_type.alias("problem"), "n_rows", "n_variants")
        .filter(isnotnull("problem"))
    )


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows that violate a foreign key. As in SQL, null references are allowed.

    Only distinct keys are joined to the parent. Child rows are then joined to the orphan keys, which are usually few.
    """
    non_null_rows = child.filter(isnotnull(key))
    orphan_keys = Lookup(
        non_null_rows.select(key).distinct().join(parent, key, "left_anti"), [key]
    )
    return orphan_keys.attach_to(non_null_rows, "left_semi").select(*child.columns)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    if len(order) == 1:
        # Separate aggregates can be pruned, and run as a hash aggregation if all are fixed-width.
        deduplicated = df.groupBy(*keys).agg(
            *(agg_func(name, order[0]).alias(name) for name in value_columns)
        )
    else:
        selected_row = agg_func(struct(*value_columns), struct(*order)).alias("_winner")
        deduplicated = df.groupBy(*keys).agg(selected_row).select(*keys, "_winner.*")
    return deduplicated.select(*df.columns)


def _last_per_key_within_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], within: Sequence[str]
) -> DataFrame:
    key = struct(*keys)
    next_key = lead(key).over(Window.partitionBy(*within).orderBy(*keys, *order))
    deduplicated = (
        df.withColumn("_is_last", ~key.eqNullSafe(next_key))
        .filter("_is_last")
        .drop("_is_last")
    )
    # Match `max_by` by returning null values for a row with a null ordering column.
    value_columns = [name for name in df.columns if name not in (*within, *keys)]
    return deduplicated.withColumns(
        {name: when(~_has_null(order), col(name)) for name in value_columns}
    )


def _has_null(keys: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{key}` IS NULL" for key in keys))
