"""Read and parse fuel-rate documents: JSON objects that map each aircraft type to its details."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    size,
    when,
)

from wakeline.functions.days import day_literal
from wakeline.functions.json_values import members_type, cast_variant
from wakeline.functions.numbers import to_number
from wakeline.operators.frames import evaluate_once, union_batches
from wakeline.sources.archive import fetch_texts
from wakeline.sources.documents import document_sql, with_document

# Entry fields and their accepted JSON types. `galph` is the fuel burn in gallons per hour.
_ENTRY_FIELDS = {
    "name": "string",
    "galph": "number or string",
    "category": "string",
    "source": "string",
}


def read_fuel_documents(spark: SparkSession, files: Mapping[date, str]) -> DataFrame:
    """Read each day's file as `schemas.FUEL_DOCUMENTS`."""
    documents = [
        spark.read.text(path, wholetext=True)
        .select(day_literal(day), "value")
        .toDF("doc_day", "body")
        for day, path in files.items()
    ]
    return union_batches(*documents)


def fetch_fuel_documents(spark: SparkSession, urls: Mapping[date, str]) -> DataFrame:
    """Download each day's document, returning the same schema as `read_fuel_documents`."""
    return fetch_texts(spark, urls).toDF("doc_day", "body")


def unpivot_fuel_rates(documents: DataFrame) -> DataFrame:
    """Return one row per document and aircraft type, with any validation error in `fault`.

    An invalid or empty document produces a single row with a null aircraft type.
    """
    entries = expr(document_sql(f"map<string, {members_type(_ENTRY_FIELDS)}>"))
    parsed = evaluate_once(with_document(documents, "body"), entries=entries)
    document_error = (
        when(isnull("document"), "bad_json")
        .when(isnull("entries"), "not_object")
        .when(size("entries") == 0, "no_entries")
    )
    entry_error = when(isnull("entry"), "entry_not_object").when(
        isnull("galph"), "no_numeric_rate"
    )
    return (
        parsed.select("doc_day", document_error.alias("fault"), "entries")
        .select(
            "doc_day", "fault", explode_outer("entries").alias("aircraft_type", "entry")
        )
        .withColumns(
            {
                key: cast_variant(f"entry.{key}", json_type)
                for key, json_type in _ENTRY_FIELDS.items()
            }
        )
        .withColumn("galph", to_number("galph"))
        .select(
            "doc_day",
            "aircraft_type",
            *_ENTRY_FIELDS,
            coalesce("fault", entry_error).alias("fault"),
        )
    )


def drop_missing_rates(entries: DataFrame) -> DataFrame:
    """Drop entries without a numeric rate. Zero and negative rates are kept."""
    return entries.filter(isnotnull("galph")).drop("fault")


def skipped_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(isnotnull("fault")).select(
        "doc_day", "aircraft_type", col("fault").alias("reason")
    )
