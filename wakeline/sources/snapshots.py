"""Validate, parse and flatten snapshot files.

A `files` DataFrame must have `file_name` and either a text `body` or binary `content` column. The
HTTP `status` and `is_dated` columns are optional. All other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from enum import Enum, IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode,
    when,
)

from wakeline.functions.file_names import is_snapshot_name
from wakeline.functions.json_values import (
    Layout,
    coercion_pattern,
    members_type,
    raw_members_sql,
    raw_type,
    cast_variant,
    typed_fields,
)
from wakeline.functions.numbers import to_number
from wakeline.functions.telemetry import is_on_ground
from wakeline.operators.frames import evaluate_once, filter_by_days
from wakeline.schemas import RECORD_FIELDS
from wakeline.sources.archive import is_download_successful
from wakeline.sources.documents import (
    decode_and_search,
    decode_text,
    document_sql,
    with_document,
    with_regular_object,
)
from wakeline.sources.folders import list_dated_files, read_dated_files

FILE_COLUMNS = ["file_path", "feed", "batch_day", "file_name"]

# Record arrival order, with the file path as the final tiebreaker.
ARRIVAL_ORDER = ["batch_day", "file_name", "feed", "pos", "file_path"]

USABLE_VERDICTS = ["ok", "no_records"]

_CLOCK_FIELDS = ["timestamp", "seen"]


class ValidationLevel(IntEnum):
    """Requirements a file must meet for a job to accept it. Each level includes the previous ones."""

    RECORDS = 1  # an object with an `aircraft` array, or a bare array
    ENVELOPE = 2  # must be an object; bare arrays are rejected
    NOW = 3  # `now` must be numeric
    RUNNING_CLOCK = 4  # `now` must be non-zero


class TimePolicy(Enum):
    """Strategy for resolving a record's timestamp."""

    SNAPSHOT = "the file's now, 0 if missing"
    RECORD = "the record's own timestamp, else a non-zero now"
    RECORD_OR_SEEN = (
        "as RECORD, but the age `seen` in a file that gives no record a time"
    )


class UnusableFileError(ValueError):
    """Raised when a file fails validation in strict mode."""


def snapshot_files(
    spark: SparkSession, source: DataFrame | str, days: Sequence[date] | None = None
) -> DataFrame:
    """Load the files for `days` from a folder, or from a DataFrame with a `file_path` or `url` column."""
    if not isinstance(source, DataFrame):
        return read_dated_files(spark, str(source), days)
    return filter_by_days(
        source.withColumnRenamed("url", "file_path"), "batch_day", days
    )


def file_names(
    spark: SparkSession, source: DataFrame | str, days: Sequence[date] | None = None
) -> DataFrame:
    """Return the `FILE_COLUMNS` of `snapshot_files` without opening any files."""
    if isinstance(source, DataFrame):
        return snapshot_files(spark, source, days).select(*FILE_COLUMNS)
    return list_dated_files(spark, str(source), days).select(*FILE_COLUMNS)


def filter_snapshot_files(files: DataFrame) -> DataFrame:
    return files.filter(is_snapshot_name("file_name"))


def with_decoded_text(files: DataFrame) -> DataFrame:
    """Add the decoded `text` of each successfully downloaded snapshot file."""
    payload = _snapshot_payload(files)
    return evaluate_once(
        files,
        text=decode_text(payload) if _payload_column(files) == "content" else payload,
    )


def read_snapshots(
    files: DataFrame,
    fields: Iterable[str] = RECORD_FIELDS,
    require: ValidationLevel = ValidationLevel.RECORDS,
) -> DataFrame:
    """Parse each file once and record its validation result in `verdict`.

    Also adds `now`, `has_envelope`, `records` with the given `fields`, `n_records` and, for rejected files,
    the raw bytes as `rejected_content`. Malformed values inside records never affect `verdict`, except that
    Spark's parser treats nesting deeper than 1,000 levels as invalid JSON.
    """
    snapshots = _parse_with_fallback(
        files, {name: RECORD_FIELDS[name] for name in [*fields, *_CLOCK_FIELDS]}
    )
    payload_column = _payload_column(files)
    checks = {
        "not_snapshot": ~is_snapshot_name("file_name"),
        "http_error": ~_is_downloaded(files),
        "undated": ~col("is_dated") if "is_dated" in files.columns else lit(False),
        "empty_file": coalesce(octet_length(payload_column), lit(0)) == 0,
        "bad_encoding": isnull("text"),
        "bad_json": ~col("is_json"),
        "bad_shape": isnull("n_records"),
    }
    if require >= ValidationLevel.ENVELOPE:
        checks["bare_array"] = ~col("has_envelope")
    if require >= ValidationLevel.NOW:
        checks["no_time"] = isnull(
            _nonzero_snapshot_time()
            if require >= ValidationLevel.RUNNING_CLOCK
            else "now"
        )
    checks["no_records"] = col("n_records") == 0
    verdict = coalesce(
        *(when(condition, name) for name, condition in checks.items()), lit("ok")
    )

    passthrough_columns = [name for name in files.columns if name != payload_column]
    rejected_content = when(~is_usable(), col(payload_column).cast("binary")).alias(
        "rejected_content"
    )
    validated = evaluate_once(snapshots, verdict=verdict, records=col("records"))
    return validated.select(
        *passthrough_columns,
        "verdict",
        "now",
        "has_envelope",
        "records",
        "n_records",
        rejected_content,
    )


def normalize_envelope(documents: DataFrame, record_type: str = "variant") -> DataFrame:
    """Extract `now` and `records` from a `document` that is either an object with `aircraft` or a bare array.

    `n_records` is 0 when `aircraft` is JSON null, and null for any unsupported structure.
    """
    wrapped_records, bare_records = (
        expr(document_sql(f"array<{record_type}>", path)) for path in (".aircraft", "")
    )
    extracted = evaluate_once(documents, _wrapped=wrapped_records, _bare=bare_records)
    is_aircraft_null = is_variant_null(expr(document_sql("variant", ".aircraft")))
    records = coalesce("_wrapped", "_bare")
    return extracted.withColumns(
        {
            "has_envelope": isnotnull("_wrapped") | is_aircraft_null,
            "now": cast_variant(document_sql("variant", ".now"), "number"),
            "records": records,
            "n_records": coalesce(array_size(records), when(is_aircraft_null, 0)).cast(
                "bigint"
            ),
        }
    ).drop("_wrapped", "_bare")


def is_usable() -> Column:
    return col("verdict").isin(USABLE_VERDICTS)


def split_malformed(
    snapshots: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid snapshots and rejected files, the latter with their `verdict` and `content`.

    In `strict` mode, raise `UnusableFileError` if a successfully downloaded snapshot file fails validation.
    """
    rejected = snapshots.filter(~is_usable()).select(
        *FILE_COLUMNS, "verdict", col("rejected_content").alias("content")
    )
    if strict:
        malformed = rejected.filter(~col("verdict").isin("not_snapshot", "http_error"))
        if file := malformed.select("file_path", "verdict").first():
            raise UnusableFileError(f"{file.file_path}: {file.verdict}")
    return snapshots.filter(is_usable()), rejected


def explode_snapshots(
    snapshots: DataFrame,
    policy: TimePolicy = TimePolicy.SNAPSHOT,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Explode snapshots into one row per record, with its array index `pos`, `ts`, `ts_source` and typed fields.

    Each row also keeps the `FILE_COLUMNS` and any file-level columns listed in `carried`.
    """
    file_columns = [*FILE_COLUMNS, *carried]
    layout = {
        name: RECORD_FIELDS[name]
        for name in snapshots.schema["records"].dataType.elementType.names
    }
    has_no_timestamps = (
        _nonzero_snapshot_time().isNull() & array_max("records.timestamp").isNull()
    )
    records = (
        snapshots.withColumn("uses_seen", has_no_timestamps)
        .select(
            *file_columns,
            "now",
            "uses_seen",
            posexplode("records").alias("pos", "record"),
        )
        .select("*", *typed_fields("record", layout))
    )
    return resolve_timestamp(records, policy).select(
        *file_columns, "pos", "ts", "ts_source", *layout
    )


def resolve_timestamp(records: DataFrame, policy: TimePolicy) -> DataFrame:
    """Add `ts` according to `policy`, with its origin in `ts_source`: 'record', the file's 'now', or 'seen'."""
    if policy is TimePolicy.SNAPSHOT:
        ts_candidates = {"now": coalesce("now", lit(0.0))}
    else:
        ts_candidates = {"record": col("timestamp"), "now": _nonzero_snapshot_time()}
    if policy is TimePolicy.RECORD_OR_SEEN:
        ts_candidates["seen"] = when(col("uses_seen"), col("seen"))
    ts_source = coalesce(
        *(when(ts.isNotNull(), name) for name, ts in ts_candidates.items())
    )
    return records.withColumns(
        {"ts": coalesce(*ts_candidates.values()), "ts_source": ts_source}
    )


def silver_records(
    snapshots: DataFrame, policy: TimePolicy, carried: Sequence[str] = ()
) -> DataFrame:
    """Return records with numeric `alt_baro` and `gs`. `on_ground` preserves the ground status lost in the cast."""
    return explode_snapshots(snapshots, policy, carried).withColumns(
        {
            "on_ground": is_on_ground("alt_baro"),
            "alt_baro": to_number("alt_baro"),
            "gs": to_number("gs"),
        }
    )


def _payload_column(files: DataFrame) -> str:
    return "content" if "content" in files.columns else "body"


def _snapshot_payload(files: DataFrame) -> Column:
    return when(
        is_snapshot_name("file_name") & _is_downloaded(files),
        col(_payload_column(files)),
    )


def _is_downloaded(files: DataFrame) -> Column:
    return is_download_successful() if "status" in files.columns else lit(True)


def _nonzero_snapshot_time() -> Column:
    return nullif("now", lit(0.0))


def _parse_with_fallback(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse each `text` with a fixed schema (fast path), falling back to permissive variant parsing on failure."""
    text, has_coercion_risk = decode_and_search(
        _snapshot_payload(files).cast("binary"), coercion_pattern(layout)
    )
    decoded = evaluate_once(files, text=text, is_suspicious=has_coercion_risk)
    fast_path_text = when(~col("is_suspicious"), col("text"))
    fast_parsed = with_regular_object(
        decoded, fast_path_text, f"now: double, aircraft: array<{raw_type(layout)}>"
    )
    matches_schema = isnotnull("regular.aircraft")
    parsed = normalize_envelope(
        with_document(fast_parsed, when(~matches_schema, col("text"))),
        members_type(layout),
    )
    fallback_records = expr(
        f"transform(records, members -> {raw_members_sql('members', layout)})"
    )
    return parsed.withColumns(
        {
            "is_json": matches_schema | isnotnull("document"),
            "has_envelope": matches_schema | col("has_envelope"),
            "now": coalesce("regular.now", "now"),
            "records": coalesce("regular.aircraft", fallback_records),
            "n_records": coalesce(array_size("regular.aircraft"), "n_records"),
        }
    )
