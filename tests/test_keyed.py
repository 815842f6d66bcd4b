import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import assert_rows, create_df
from wakeline.operators import keyed
from wakeline.operators.frames import conform_columns


@pytest.fixture
def target(spark):
    return create_df(spark, "k string, a int, b int", [("kept", 1, 1), ("hit", 2, 2)])


@pytest.mark.parametrize("order", [["n"], ["n", "m"]])
def test_first_and_last_per_key_preserve_nulls(spark, order):
    input_df = create_df(
        spark,
        "k int, n int, m int, v string",
        [(1, 1, 9, None), (1, 2, 5, "middle"), (1, 3, 0, None)],
    )
    assert_rows(keyed.first_per_key(input_df, ["k"], order), [(1, 1, 9, None)])
    assert_rows(keyed.last_per_key(input_df, ["k"], order), [(1, 3, 0, None)])


def test_upsert_overwrites_with_null_and_is_idempotent(spark, target):
    source_df = create_df(
        spark,
        "b int, k string, a int, extra int",
        [(None, "hit", 7, 0), (3, "new", 3, 0)],
    )
    expected = [("kept", 1, 1), ("hit", 7, None), ("new", 3, 3)]
    upserted_df = keyed.upsert(target, source_df, ["k"])
    assert_rows(upserted_df, expected)
    assert_rows(keyed.upsert(upserted_df, source_df, ["k"]), expected)


def test_upsert_preserves_columns_missing_from_source(spark, target):
    source_df = create_df(spark, "k string, a int", [("hit", None), ("new", 3)])
    assert_rows(
        keyed.upsert(target, source_df, ["k"]),
        [("kept", 1, 1), ("hit", None, 2), ("new", 3, None)],
    )


def test_upsert_requires_order_for_duplicate_keys(spark, target):
    source_df = create_df(
        spark, "k string, a int, n int", [("hit", 8, 2), ("hit", 9, 1)]
    )
    with pytest.raises(SparkRuntimeException, match='repeated key: {"k":"hit"}'):
        keyed.upsert(target, source_df, ["k"]).collect()
    assert_rows(
        keyed.upsert(target, source_df, ["k"], order=["n"]),
        [("kept", 1, 1), ("hit", 8, 2)],
    )


def test_upsert_rejects_null_key_even_with_order(spark, target):
    with pytest.raises(SparkRuntimeException, match="Null or repeated key"):
        keyed.upsert(
            target,
            create_df(spark, "k string, a int, b int", [(None, 1, 1)]),
            ["k"],
            order=["a"],
        ).collect()


def test_conform_columns_rejects_missing_key_column(target):
    with pytest.raises(ValueError, match="lacks the key"):
        conform_columns(target.drop("k"), target.columns, ["k"])


def test_insert_missing_leaves_existing_rows_unchanged(spark, target):
    source_df = create_df(spark, "k string", [("hit",), ("new",), ("new",)])
    assert_rows(
        keyed.insert_missing(target, source_df, ["k"]),
        [("kept", 1, 1), ("hit", 2, 2), ("new", None, None)],
    )
