"""Idempotent table write operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wakeline.functions.days import day_literal
from wakeline.operators import keyed
from wakeline.operators.frames import union_batches
from wakeline.operators.lookup import prefilter_by_keys
from wakeline.parallel import run_concurrently
from wakeline.scratch import cached, materialize
from wakeline.sources.table import UpstreamTables, Part, Table


def upsert_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    follows: UpstreamTables = (),
) -> None:
    """Apply `keyed.upsert` to a stored table.

    For a table partitioned by day, only the source's days or hours are read, and only parts with a matching key
    are rewritten. The keys must therefore determine the day and time, both here and in the functions below.
    """
    parts = _parts_to_rewrite(table, source, keys)
    existing = source.limit(0) if table.schema is None else table.read_parts(parts)
    table.replace_parts(keyed.upsert(existing, source, keys, order), parts, follows)


def replace_groups_in(
    table: Table, groups: DataFrame, keys: Sequence[str], follows: UpstreamTables = ()
) -> None:
    """Write the aggregated `groups`, replacing existing rows with the same keys. Key matching is null-safe."""
    if not table.parts():
        table.overwrite(groups, follows)
        return
    with cached(groups):
        parts = _parts_to_rewrite(table, groups, keys)
        _, unmatched = keyed.split_by_keys(table.read_parts(parts), groups, keys)
        table.revise_parts(parts, unmatched, groups, follows)


def upsert_new_days(
    table: Table, sources: Sequence[Table], columns: Sequence[str], keys: Sequence[str]
) -> None:
    """Incrementally upsert `columns` from the days written to `sources` since `table` last synced with them.

    The latest day takes precedence, and ties go to the source listed last. All days from the earliest
    pending day onward are processed, even if already applied, so the result is independent of load order.
    """
    if pending_days := set().union(*map(table.days_behind, sources)):
        updates = [
            source.read(days).select(
                *columns, col(source.by).alias("_day"), lit(rank).alias("_rank")
            )
            for rank, source in enumerate(sources)
            if (days := [day for day in source.days() if day >= min(pending_days)])
        ]
        upsert_into(
            table, union_batches(*updates), keys, ["_day", "_rank"], follows=sources
        )


def upsert_latest_into(
    table: Table, source: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> None:
    """Keep the latest row per key by the table's `order` columns, regardless of arrival order."""
    parts = _parts_to_rewrite(table, source, keys)
    latest = keyed.last_per_key(source, keys, order)
    if not parts:
        table.replace_parts(latest, parts)
        return
    # A source referenced twice in one query plan can miss its cache, so materialize it to avoid reparsing.
    latest = materialize(latest, "latest")
    matched, unmatched = keyed.split_by_keys(table.read_parts(parts), latest, keys)
    table.revise_parts(
        parts, unmatched, keyed.last_per_key(matched.unionByName(latest), keys, order)
    )


def insert_missing_into(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Append one row per new key without rewriting existing data. Columns missing from the source are null."""
    deduplicated = source.dropDuplicates(list(keys))
    if not table.parts():
        table.append(_align_to_table_schema(deduplicated, table))
        return
    with cached(deduplicated):
        existing = prefilter_by_keys(
            table.read_near(deduplicated), deduplicated.select(*keys)
        )
        table.append(
            _align_to_table_schema(
                deduplicated.join(existing, list(keys), "left_anti"), table
            )
        )


def write_if_absent(table: Table, df: DataFrame) -> None:
    """Append only the day partitions missing from the table. Rows for existing days are not computed."""
    day, existing_days = col(table.by), table.days()
    is_new = ~day.isin(
        [day_literal(existing_day) for existing_day in existing_days if existing_day]
    )
    table.append(
        df.filter(
            is_new & day.isNotNull() if None in existing_days else is_new | day.isNull()
        )
    )


def write_if_nonempty(table: Table, df: DataFrame) -> None:
    """Overwrite the table unless `df` is empty."""
    if not df.isEmpty():
        table.overwrite(df)


def full_refresh(dfs_by_table: Mapping[Table, DataFrame]) -> None:
    """Atomically overwrite several tables in the same lake. On any failure, no table is changed.

    Existing columns are preserved, and any missing from the new data are filled with null.
    """
    staged = run_concurrently(
        *(
            partial(table.stage, _align_to_table_schema(df, table))
            for table, df in dfs_by_table.items()
        )
    )
    Table.publish_together(dict(zip(dfs_by_table, staged, strict=True)))


def _parts_to_rewrite(
    table: Table, source: DataFrame, keys: Sequence[str]
) -> list[Part]:
    return table.parts_holding(source, keys) if table.by else table.parts()


def _align_to_table_schema(df: DataFrame, table: Table) -> DataFrame:
    return df if table.schema is None else union_batches(table.read_parts([]), df)
