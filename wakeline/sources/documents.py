"""Decompress and decode binary payloads and parse them as JSON."""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    substring,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import BinaryType

from wakeline.functions.columns import ColumnOrName
from wakeline.operators.frames import evaluate_once

_GZIP_MAGIC = b"\x1f\x8b"
_MAX_COMPRESSED_CHUNK_BYTES = 2**20

# The sentinel key is random so that input text cannot spoof it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}


def is_gzip(content: ColumnOrName) -> Column:
    return substring(content, 1, len(_GZIP_MAGIC)).eqNullSafe(lit(_GZIP_MAGIC))


def decode_text(content: Column) -> Column:
    """Decode plain or gzipped bytes to text, returning null for corrupt gzip or invalid UTF-8.

    Spark's readers pick a codec by file extension, but archives serve both formats with the same extension.
    Only gzipped payloads are sent to the Python UDF.
    """
    return _decode_utf8(
        content,
        arrow_udf(_gunzip_batches, BinaryType())(when(is_gzip(content), content)),
    )


def decode_and_search(content: Column, pattern: str) -> tuple[Column, Column]:
    """Return the decoded text, as in `decode_text`, and whether it contains a match for the regex `pattern`.

    Arrow searches long strings about ten times as fast as `rlike`, even with the overhead of transfer to Python.
    """

    def gunzip_and_search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for payloads in _chunk_batches(batches):
            decompressed = _gunzip_array(payloads)
            has_match = pc.match_substring_regex(
                pc.coalesce(decompressed, payloads), pattern
            )
            yield pa.StructArray.from_arrays(
                [decompressed, has_match], ["unzipped", "found"]
            )

    result = arrow_udf(gunzip_and_search, "unzipped binary, found boolean")(content)
    return _decode_utf8(content, result.unzipped), result.found


def with_document(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Parse `text` into a `document` variant, null unless it is exactly one JSON value. Read it with `document_sql`.

    Duplicate keys resolve to the last value, as in most parsers. Spark only supports this through a session
    config, which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = evaluate_once(df, document=try_parse_json(_append_sentinel(text)))
    is_fully_parsed = try_variant_get("document", f"$[1].{_END_SENTINEL}", "boolean")
    return parsed.withColumn("document", when(is_fully_parsed, col("document")))


def document_sql(target_type: str, path: str = "") -> str:
    """Build SQL that extracts `document`, or a path in it such as '.now', as `target_type`; null if the cast fails."""
    return f"try_variant_get(document, '$[0]{path}', '{target_type}')"


def with_regular_object(df: DataFrame, text: ColumnOrName, fields: str) -> DataFrame:
    """Parse `text` into the struct `regular`, null unless it is exactly one JSON object compatible with `fields`.

    This is about twice as fast as `with_document`, but cannot report why other input fails to parse.
    """
    schema = (
        f"marked array<struct<{fields}, {_END_SENTINEL}: boolean>>, irregular string"
    )
    parsed = from_json(
        concat(lit('{"marked":'), _append_sentinel(text), lit("}")),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    is_valid = isnull("regular.irregular") & get("regular.marked", 1)[_END_SENTINEL]
    return evaluate_once(df, regular=parsed).withColumn(
        "regular", when(is_valid, get("regular.marked", 0))
    )


def _decode_utf8(content: Column, decompressed: Column) -> Column:
    return try_validate_utf8(
        when(is_gzip(content), decompressed).otherwise(content).cast("string")
    )


def _append_sentinel(text: ColumnOrName) -> Column:
    """Wrap `text` as `[text, sentinel]` to detect content after the first value, which Spark's parsers ignore."""
    return concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":true}}]'))


def _gunzip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return map(_gunzip_array, _chunk_batches(batches))


def _chunk_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into small chunks to limit memory use, since text expands about tenfold when decompressed."""
    for payloads in batches:
        chunk_size = max(
            1, len(payloads) * _MAX_COMPRESSED_CHUNK_BYTES // max(1, payloads.nbytes)
        )
        for start in range(0, len(payloads), chunk_size):
            yield payloads.slice(start, chunk_size)


def _gunzip_array(payloads: pa.Array) -> pa.Array:
    return pa.array(
        [payload and _gunzip(payload) for payload in payloads.to_pylist()],
        payloads.type,
    )


def _gunzip(payload: bytes) -> bytes | None:
    try:
        return gzip.decompress(payload)
    except (OSError, EOFError, zlib.error):
        return None
