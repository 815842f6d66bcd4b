from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    MIDNIGHT,
    assert_rows,
    make_failing_df,
    create_df,
    collect_sorted,
)
from wakeline.functions.days import utc_day
from wakeline.scratch import materialize, shared_folder
from wakeline.sources import sinks
from wakeline.sources.table import ConcurrentWriteError, TableSpec

SCHEMA = "day date, key string, value int"
PARTITIONED_SPEC = TableSpec("daily", by="day", schema=SCHEMA)
UNPARTITIONED_SPEC = TableSpec("plain", schema=SCHEMA)
EXISTING_ROWS = [(JANUARY, "a", 1), (FEBRUARY, "b", 2), (None, "c", 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def table(lake, rows):
    lake.open(PARTITIONED_SPEC).overwrite(rows(*EXISTING_ROWS))
    return lake.open(PARTITIONED_SPEC)


def test_reads_table_by_name(lake, table):
    assert_rows(lake.read("daily"), EXISTING_ROWS)
    assert_rows(lake.read("daily", [None, FEBRUARY, MARCH]), EXISTING_ROWS[1:])
    with pytest.raises(FileNotFoundError):
        lake.read("absent")


def test_replace_days_overwrites_or_clears_only_target_partitions(lake, table, rows):
    untouched_files = table.read([None]).inputFiles()
    table.replace_days(rows((JANUARY, "new", 9)), [JANUARY, FEBRUARY])
    assert_rows(lake.read(PARTITIONED_SPEC), [(JANUARY, "new", 9), EXISTING_ROWS[2]])
    assert lake.read(PARTITIONED_SPEC, [None]).inputFiles() == untouched_files


def test_replace_days_rejects_rows_outside_target_partitions(lake, table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace_days(rows((MARCH, "stray", 0)), [JANUARY])
    assert_rows(lake.read(PARTITIONED_SPEC), EXISTING_ROWS)


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="holds"):
        table.append(rows(*EXISTING_ROWS).drop("value"))


@pytest.mark.parametrize("write", ["overwrite", "append", "replace_days"])
def test_failed_write_preserves_existing_rows(lake, table, write):
    with pytest.raises(Exception, match="planned failure"):
        getattr(table, write)(make_failing_df(table.read()))
    assert_rows(lake.read(PARTITIONED_SPEC), EXISTING_ROWS)


def test_overwrite_from_same_table_retains_old_files(lake, table):
    replaced_folders = table.folders()
    table.overwrite(table.read().filter("value > 1"))
    assert_rows(lake.read(PARTITIONED_SPEC), EXISTING_ROWS[1:])
    assert table.unused_folders() == sorted(replaced_folders)
    assert all(any(Path(folder).glob("*.parquet")) for folder in replaced_folders)


def test_second_concurrent_writer_fails(lake, table, rows):
    lake.open(PARTITIONED_SPEC).append(rows((MARCH, "first", 0)))
    with pytest.raises(ConcurrentWriteError):
        table.append(rows((MARCH, "second", 0)))
    assert_rows(lake.read(PARTITIONED_SPEC, [MARCH]), [(MARCH, "first", 0)])


def test_downstream_table_tracks_unprocessed_changes(lake, table, rows):
    lake.open(UNPARTITIONED_SPEC).overwrite(table.read(), follows=table)
    table.append(rows((JANUARY, "late", 4)))
    downstream = lake.open(UNPARTITIONED_SPEC)
    assert downstream.days_behind(table) == {JANUARY}
    assert_rows(table.read(since=downstream.progress(table)), [(JANUARY, "late", 4)])


def test_upsert_rewrites_only_affected_partitions(lake, table, rows):
    untouched_folders = table.folders([FEBRUARY, None])
    sinks.upsert_into(table, rows((JANUARY, "a", None), (JANUARY, "z", 5)), ["key"])
    assert_rows(
        lake.read(PARTITIONED_SPEC),
        [(JANUARY, "a", None), (JANUARY, "z", 5), *EXISTING_ROWS[1:]],
    )
    assert table.folders([FEBRUARY, None]) == untouched_folders


def test_upsert_latest_rewrites_only_parts_with_matching_keys(lake, table, rows):
    table.append(rows((JANUARY, "x", 5), (FEBRUARY, "y", 5)))
    parts_before = set(table.parts())
    sinks.upsert_latest_into(
        table,
        rows((JANUARY, "x", 4), (None, "c", 9), (FEBRUARY, "new", 0)),
        ["key"],
        ["value"],
    )
    assert_rows(
        lake.read(PARTITIONED_SPEC).drop("day"),
        [("a", 1), ("b", 2), ("c", 9), ("x", 5), ("y", 5), ("new", 0)],
    )
    assert len(parts_before - set(table.parts())) == 2


def test_compaction_preserves_rows_and_downstream_progress(lake, table, rows):
    table.append(rows((JANUARY, "x", 5)))
    lake.open(UNPARTITIONED_SPEC).overwrite(table.read(), follows=table)
    table.compact([JANUARY])
    assert len(table.parts([JANUARY])) == 1
    assert_rows(lake.read(PARTITIONED_SPEC), [*EXISTING_ROWS, (JANUARY, "x", 5)])
    assert not lake.open(UNPARTITIONED_SPEC).days_behind(table)


def test_compaction_preserves_sort_order_of_table_opened_by_name(lake, rows):
    spec = TableSpec("sorted", by="day", sorted_by=("key",))
    for keys in ("zxb", "ymc"):
        lake.open(spec).append(rows(*((JANUARY, key, 0) for key in keys)).coalesce(1))
    lake.open("sorted").compact()
    keys_per_file = [
        pq.ParquetFile(path).read()["key"].to_pylist()
        for path in Path(lake.root).rglob("*.parquet")
    ]
    assert sum(map(len, keys_per_file)) == 12 and keys_per_file == [
        sorted(keys) for keys in keys_per_file
    ]


def test_conditional_writes_skip_existing_partitions_and_empty_input(lake, table, rows):
    sinks.write_if_absent(
        table, rows((JANUARY, "again", 0), (None, "again", 0), (MARCH, "new", 4))
    )
    sinks.write_if_nonempty(table, rows())
    assert_rows(lake.read(PARTITIONED_SPEC), [*EXISTING_ROWS, (MARCH, "new", 4)])


def test_full_refresh_is_atomic_across_tables(lake, table, rows):
    (other_table,) = lake.ensure_tables([UNPARTITIONED_SPEC])
    with pytest.raises(Exception, match="planned failure"):
        sinks.full_refresh(
            {table: rows((MARCH, "new", 0)), other_table: make_failing_df(table.read())}
        )
    assert_rows(lake.read(PARTITIONED_SPEC), EXISTING_ROWS)


def test_uncommitted_refresh_is_invisible_and_aborts_on_concurrent_write(
    lake, table, rows
):
    first_table = lake.open(UNPARTITIONED_SPEC)
    last_table = lake.open(TableSpec("last", schema=SCHEMA))
    original_publish = last_table.publish

    def publish_after_concurrent_write(*args, **kwargs):
        assert not lake.open(UNPARTITIONED_SPEC).exists
        lake.open(PARTITIONED_SPEC).append(rows((MARCH, "meanwhile", 0)))
        original_publish(*args, **kwargs)

    last_table.publish = publish_after_concurrent_write
    with pytest.raises(ConcurrentWriteError):
        sinks.full_refresh(
            dict.fromkeys([first_table, table, last_table], rows((MARCH, "new", 0)))
        )
    assert_rows(lake.read(PARTITIONED_SPEC), [*EXISTING_ROWS, (MARCH, "meanwhile", 0)])
    with pytest.raises(FileNotFoundError):
        lake.read(UNPARTITIONED_SPEC)


def test_read_near_prunes_hourly_partitions_across_midnight(spark, lake):
    def create_events_df(*offsets):
        timestamps_df = create_df(
            spark, "ts double", [(MIDNIGHT + offset,) for offset in offsets]
        )
        return timestamps_df.withColumn("day", utc_day("ts"))

    table = lake.open(TableSpec("hourly", by="day", timed_by="ts"))
    table.append(create_events_df(-3_700, -11, -10, 0, 10, 11, 3_600, 1e300))
    nearby_df = table.read_near(create_events_df(0), margin=10)
    assert_rows(nearby_df, collect_sorted(create_events_df(-10, 0, 10)))
    assert len(nearby_df.inputFiles()) == 2
    assert_rows(
        table.read_near(create_events_df(1e300), margin=10),
        collect_sorted(create_events_df(1e300)),
    )
    assert table.unused_folders() == []


def test_compaction_does_not_rewrite_merged_parts_for_few_small_parts(lake, rows):
    table = lake.open(UNPARTITIONED_SPEC)
    for value in range(8):
        table.append(rows((JANUARY, "a", value)))
        table.compact(above=2)
    assert [part.n_merges for part in table.parts()] == [1, 1, 0, 0]
    assert_rows(table.read().select("value"), zip(range(8)))


def test_ensure_tables_truncates_only_recreated_tables(lake, table):
    lake.ensure_tables([PARTITIONED_SPEC, UNPARTITIONED_SPEC])
    assert (lake.read("daily").count(), lake.read("plain").count()) == (3, 0)
    lake.ensure_tables([PARTITIONED_SPEC], recreate=[PARTITIONED_SPEC])
    assert lake.read("daily").isEmpty()


def test_csv_round_trip_preserves_values(spark, lake):
    texts = [
        None,
        "",
        " padded ",
        "000123",
        "40e123",
        "NA",
        'a,"b"\\',
        "two\nlines",
        "cr\r\nlf\r",
        "#",
        "é",
    ]
    values = [
        (text, number)
        for text in texts
        for number in (0.1 + 0.2, 1_704_067_199.465, -1e-300, None)
    ]
    spec = TableSpec("export", format="csv")
    lake.open(spec).overwrite(create_df(spark, "text string, number double", values))
    assert sorted(map(repr, map(tuple, lake.read("export").collect()))) == sorted(
        map(repr, values)
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file://") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
