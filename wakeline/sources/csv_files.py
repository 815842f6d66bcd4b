"""CSV reader and writer configured for lossless round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and '' as "". Spark reads both as null unless `nullValue` is
# non-empty, so it is set to a Unicode noncharacter.
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to `path`, which must not already exist."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with an explicit schema, preserving strings such as the address '40e123' and the registration 'NA'."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
