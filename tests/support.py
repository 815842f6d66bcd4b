"""Helpers for building small DataFrames and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, lit, raise_error, struct, to_json
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wakeline import schemas
from wakeline.operators.frames import create_local_df
from wakeline.sources.dataset import TABLE_SCHEMAS
from wakeline.sources.table import Table

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
MIDNIGHT = 1_704_067_200.0


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark,
        [
            tuple(map(row.get, columns)) if isinstance(row, dict) else row
            for row in rows
        ],
        schema,
    )


def create_observations_df(spark, rows):
    defaults = {
        "feed": "north",
        "batch_day": JANUARY,
        "received_at": datetime.fromtimestamp(MIDNIGHT, UTC),
    }
    return create_df(
        spark,
        schemas.OBSERVATIONS,
        [{"obs_id": n, **defaults, **row} for n, row in enumerate(rows)],
    )


def make_snapshot_json(now, *records):
    return json.dumps({"now": now, "aircraft": records})


def make_failing_df(df):
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return df.where(
        raise_error(concat(lit("planned failure "), to_json(struct("*")))).isNull()
    )


def collect_sorted(df):
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def read_table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual_df, zip(*expected.to_pydict().values(), strict=True))


def assert_rows(actual_df, expected):
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""
    actual = collect_sorted(actual_df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def crash_before_publishing(spec):
    """Simulate a crash just before a write to the given table is published, and assert that the block raises it."""
    original_publish = Table.publish

    def publish_or_crash(table, *args, **kwargs):
        if table.name == spec.name:
            raise RuntimeError("planned crash")
        original_publish(table, *args, **kwargs)

    with patch.object(Table, "publish", publish_or_crash), pytest.raises(
        Exception, match="planned crash"
    ):
        yield


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return root


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        # Cap the absolute difference: the relative tolerance alone would accept epoch times a fraction of a second apart.
        return a == b or (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) and abs(a - b) < 1e-5
        )
    return a == b


def _sort_key(row):
    return [
        (
            value is None,
            round(value, 6) if isinstance(value, float) else _to_sortable(value),
        )
        for value in row
    ]


def _to_sortable(value):
    return repr(value) if isinstance(value, list | dict | tuple | None) else value
