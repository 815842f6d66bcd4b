import random
import statistics

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from tests.by_hand import group_by_key
from tests.support import assert_rows, create_df
from wakeline.operators import ordering

pytestmark = pytest.mark.usefixtures("many_tasks")

N_ROWS = 3 * ordering.RANGE_CHUNK_SIZE + 7


@pytest.fixture
def shuffled(spark):
    return spark.range(N_ROWS).repartition(5, xxhash64("id"))


def test_row_numbers_are_consecutive_across_partitions(shuffled):
    numbered_df, n_rows = ordering.number_rows(shuffled, ["id"])
    assert n_rows == numbered_df.where("row_no = id").count() == N_ROWS


def test_number_rows_handles_empty_input(shuffled):
    numbered_df, n_rows = ordering.number_rows(shuffled.where("id < 0"), ["id"])
    assert (numbered_df.collect(), n_rows) == ([], 0)


def test_concatenated_pages_match_sorted_table_with_nulls_last(spark):
    rows = [("A", 1), ("a", 1), ("a", 1), ("a", 2), ("a", None), ("é", 0), (None, 0)]
    df = create_df(spark, "name string, n int", rows[::-1])
    pages = [
        ordering.paginate(df, ["name", "n"], 2, page).collect() for page in range(5)
    ]
    assert [row for page in pages for row in page] == rows


@pytest.mark.parametrize(
    "size, page", [(0, 3), (10, 4_000), (10, N_ROWS // 10), (2**31 - 1, 2**31 - 1)]
)
def test_paginate_handles_large_offsets_and_empty_pages(shuffled, size, page):
    actual_ids = [
        row.id for row in ordering.paginate(shuffled, ["id"], size, page).collect()
    ]
    assert actual_ids == list(range(N_ROWS)[page * size : (page + 1) * size])


@pytest.mark.parametrize("size, page", [(-1, 0), (1, -1)])
def test_paginate_rejects_negative_size_or_page(shuffled, size, page):
    with pytest.raises(ValueError, match="negative"):
        ordering.paginate(shuffled, ["id"], size, page)


def test_salted_sort_spreads_duplicates_across_partitions(spark):
    skewed_df = spark.range(200_000).select(
        when(col("id") < 3, col("id")).otherwise(1).alias("value")
    )
    sorted_pdf = (
        ordering.salted_sort(skewed_df, ["value"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert list(sorted_pdf.value) == [0] + [1] * 199_998 + [2]
    assert sorted_pdf.task.value_counts().max() < 200_000 / 3


def test_salted_sort_spreads_duplicates_in_high_cardinality_data(spark):
    skewed_df = spark.range(90_000).select(
        when(col("id") < 60_000, col("id")).otherwise(100).alias("value")
    )
    sorted_pdf = (
        ordering.salted_sort(skewed_df, ["value"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert list(sorted_pdf.value) == sorted([*range(60_000), *[100] * 30_000])
    assert sorted_pdf.task.value_counts().max() < 90_000 / 4


def test_expand_range_splits_large_range_across_partitions(spark):
    ranges_df = create_df(
        spark,
        "name string, start long, end long",
        [("long", 5, 200_005), ("empty", 9, 9), ("back", 9, 2)],
    )
    expanded_pdf = (
        ordering.expand_range(ranges_df, "start", "end", "n")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(expanded_pdf.n) == list(range(5, 200_005))
    assert expanded_pdf.task.nunique() > 1 or spark.sparkContext.defaultParallelism == 1


def test_median_is_exact_for_odd_even_and_repeated_values(spark):
    rng = random.Random(3)
    rows = [
        (size, rng.choice([0.25, 9.75, 10.0, rng.uniform(-50, 50)]))
        for size in range(1, 40)
        for _ in range(size)
    ]
    medians_df = ordering.exact_median(
        create_df(spark, "key int, value double", rows), ["key"], "value"
    )
    assert_rows(
        medians_df,
        [
            (key, statistics.median(values))
            for key, values in group_by_key(rows).items()
        ],
    )
