"""Read and parse aircraft registry dumps: JSON Lines with one airframe per line."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lower,
    when,
)

from wakeline.functions.days import day_literal
from wakeline.functions.json_values import members_type, cast_variant
from wakeline.functions.telemetry import clean_icao
from wakeline.functions.text import blank_if_null, null_if_blank, strip
from wakeline.operators.frames import (
    evaluate_once,
    repartition_across_cores,
    union_batches,
)
from wakeline.operators.ordering import number_in_blocks
from wakeline.schemas import REGISTRY_ATTRIBUTES
from wakeline.sources.archive import fetch_unzipped
from wakeline.sources.documents import document_sql, with_document


def read_registry_lines(spark: SparkSession, dumps: Mapping[date, str]) -> DataFrame:
    """Read each day's dump (a gzip or plain file, or a folder of them) as `schemas.REGISTRY_LINES`."""
    dump_dfs = [
        spark.read.text(path).select(
            day_literal(day).alias("dump_day"),
            col("value").alias("line"),
            "_metadata.*",
        )
        for day, path in dumps.items()
    ]
    return _assign_line_ids(
        union_batches(*dump_dfs), ["dump_day", "file_path", "file_block_start"]
    )


def fetch_registry_lines(spark: SparkSession, urls: Mapping[date, str]) -> DataFrame:
    """Download each day's dump and read it with `read_registry_lines`."""
    return read_registry_lines(spark, fetch_unzipped(spark, urls))


def parse_registry_lines(lines: DataFrame) -> DataFrame:
    """Parse each line's `icao` (without '~') and attributes, recording any validation error in `fault`."""
    members = expr(document_sql(members_type(["icao", *REGISTRY_ATTRIBUTES.values()])))
    parsed = evaluate_once(with_document(lines, strip("line")), _members=members)
    raw_icao = cast_variant("_members.icao", "string")
    validation_error = (
        when(
            isnull("document"), when(strip("line") == "", "blank").otherwise("bad_json")
        )
        .when(isnull("_members"), "not_object")
        .when(isnull("_members.icao") | is_variant_null("_members.icao"), "no_icao")
        .when(raw_icao.isNull(), "icao_not_text")
        .when(clean_icao(raw_icao) == "", "empty_icao")
    )
    attributes = [
        cast_variant(f"_members.{key}", "string").alias(name)
        for name, key in REGISTRY_ATTRIBUTES.items()
    ]
    validated = evaluate_once(parsed, fault=validation_error, icao=clean_icao(raw_icao))
    return validated.select(*lines.columns, "fault", "icao", *attributes)


def drop_blank_icao(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-empty ICAO address, i.e. the parsed lines that passed validation."""
    return entries.filter(col("icao") != "")


def skipped_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(isnotnull("fault")).select(
        "line_id", "dump_day", col("fault").alias("reason"), "line"
    )


def normalize_registry(parsed: DataFrame) -> DataFrame:
    """Convert valid lines to `schemas.REGISTRY_HISTORY`, filling missing attributes with ''."""
    attributes = [blank_if_null(name).alias(name) for name in REGISTRY_ATTRIBUTES]
    return drop_blank_icao(parsed).select(
        col("line_id").alias("entry_id"), "dump_day", "icao", *attributes
    )


def normalize_for_comparison(entries: DataFrame) -> DataFrame:
    """Lowercase `icao` and convert empty attributes to null so entries can be compared across dumps."""
    attributes = {
        name: null_if_blank(name)
        for name in entries.columns
        if name in REGISTRY_ATTRIBUTES
    }
    return entries.withColumns({"icao": lower("icao"), **attributes})


def _assign_line_ids(lines: DataFrame, block_columns: list[str]) -> DataFrame:
    numbered, _ = number_in_blocks(
        lines.select(*block_columns, "line"), [col(name) for name in block_columns]
    )
    # Gzip is not splittable, so one task reads the whole file. Repartition to parse it in parallel.
    return repartition_across_cores(
        numbered.select(col("row_no").alias("line_id"), "dump_day", "line"), "line_id"
    )
