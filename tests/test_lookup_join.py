import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import assert_rows, create_df, collect_sorted
from wakeline.operators import lookup
from wakeline.operators.lookup import Lookup, prefilter_by_keys

N_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows are duplicates of a single row.

    Some join keys are null, and there are too many distinct keys for all of them to be salted.
    """
    number = when(col("id") % 2 == 0, 7).otherwise(col("id"))
    key = when(number % 11 > 0, number % 1_000).cast("int")
    return spark.range(N_ROWS, numPartitions=16).select(
        key.alias("key"), number.alias("number")
    )


@pytest.fixture
def table(spark):
    return create_df(
        spark,
        "key long, label string",
        [(None, "none"), *((key, f"#{key}") for key in range(900))],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", ["-1", "1k", "10MB"])
def test_lookup_matches_standard_join(rows, table, configure, threshold, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert_rows(
        Lookup(table, ["key"]).attach_to(rows, how),
        collect_sorted(rows.join(table, "key", how)),
    )


@pytest.mark.parametrize("threshold, is_broadcast", [("1k", False), ("1m", True)])
def test_lookup_table_is_broadcast_only_within_threshold(
    rows, table, configure, capsys, threshold, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    Lookup(table, ["key"]).attach_to(rows).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("n_splits", [1, 16])
def test_join_to_own_aggregate_spreads_hot_key_across_partitions(rows, n_splits):
    joined_df = Lookup(rows.groupBy("key").count(), ["key"]).attach_to(
        rows.coalesce(n_splits), "left"
    )
    partition_ids = joined_df.withColumn("task", spark_partition_id()).toPandas().task
    assert (
        len(partition_ids) == N_ROWS and partition_ids.value_counts().max() < N_ROWS / 3
    )


def test_prefilter_keeps_matching_rows_and_is_skipped_above_broadcast_limit(
    rows, table, monkeypatch
):
    keys_df = table.where("key < 20").select("key")
    assert_rows(
        prefilter_by_keys(rows, keys_df), collect_sorted(rows.where("key < 20"))
    )
    monkeypatch.setattr(lookup, "MAX_BROADCAST_HASHES", 19)
    assert prefilter_by_keys(rows, keys_df).count() == N_ROWS
