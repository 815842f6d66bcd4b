"""Read and write web archives (WARC 1.1) as a chunk table, so no record has to fit in memory or in a single row.

A record consists of the rows sharing a `record_id`, numbered by `chunk_no` from 0 to the row flagged `is_last`.
Chunk 0 holds the WARC and HTTP headers in `head`, and every chunk holds a slice of the payload in `data`.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    isnotnull,
    isnull,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wakeline.filesystem import FileSystem
from wakeline.llm.columnar import text_slices
from wakeline.operators.frames import evaluate_once, union_batches
from wakeline.operators.lookup import Lookup
from wakeline.scratch import materialize
from wakeline.task_files import generate_attempt_file_name, create_file, open_file

CHUNK_BYTES = 2**20
FILE_BYTES = 2**30

_COMPRESSION_LEVEL = 3
_MAX_HEAD_BYTES = 16 * 2**20
_BATCH_BYTES = 4 * 2**20
_ORIGINAL_COPY = 1
_END_OF_RECORD = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Header fields that are parsed into columns. Page-ID is a custom field defined by this library.
_HEADER_FIELDS = {
    "record_id": b"warc-record-id",
    "record_type": b"warc-type",
    "url": b"warc-target-uri",
    "date": b"warc-date",
    "refers_to": b"warc-refers-to",
    "stated_digest": b"warc-payload-digest",
    "page_id": b"page-id",
}

_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "error": pa.string(),
    }
)


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row under `path` and return its `list_archives` result.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated: the page with
    the smallest `page_id` becomes a response record, and the others become revisit records that reference it.
    Records are timestamped with `captured_at`, which defaults to the current time.

    Null HTML becomes an empty payload. A null or empty URL becomes `about:blank`, and spaces, tabs and line breaks
    in URLs are percent-encoded. Null ids sort last, and ties are broken by row hash. Duplicate rows each get their
    own record with a unique id. Empty input produces no archives, and extra columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _build_records(_with_payload_metadata(pages), min_revisit_bytes).select(
        _record_header(date).alias("head"), "payload"
    )
    last_chunk_no = expr(
        f"greatest(octet_length(payload) - 1, 0) DIV {chunk_bytes:d}"
    ).cast("int")
    slices = transform(
        sequence(lit(0), last_chunk_no),
        lambda n: substring("payload", n * chunk_bytes + 1, chunk_bytes),
    )
    chunks = records.select("head", last_chunk_no.alias("last"), slices.alias("pieces"))
    chunks = chunks.select(
        "head", "last", posexplode("pieces").alias("chunk_no", "data")
    )
    return _write_in_order(
        chunks.withColumn("is_last", col("chunk_no") == col("last")), path, file_bytes
    )


def write_chunks(
    chunks: DataFrame, path: str, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write a chunk table, such as filtered `read_chunks` output, to `path` and return its `list_archives` result.

    Record ids must be unique. Each record is one gzip member, and files roll over once they reach `file_bytes`.
    The write fails if a record has a missing or duplicate chunk.
    """
    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    return _write_in_order(sorted_chunks, path, file_bytes)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file`, `n_records` and `n_bytes` of each committed archive under `path`."""
    path = str(path).rstrip("/")
    manifest = spark.read.schema(
        "name string, n_records bigint, n_bytes bigint"
    ).parquet(f"{path}/manifest")
    base_uri = f"{FileSystem(spark, path).uri(path)}/"
    return manifest.select(
        concat(lit(base_uri), "name").alias("file"), "n_records", "n_bytes"
    )


def read_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True
) -> DataFrame:
    """Stream the plain or gzipped archives at the URIs in the `file` column into a chunk table, one task per file.

    Every chunk includes its record's `record_type`, `url`, `date`, `refers_to`, `stated_digest` and `page_id`.
    `bytes_so_far` and `digest_so_far` are the payload's running length and base32 SHA-1 through that chunk. An empty
    payload produces one chunk. If `with_data` is False, `head` and `data` are null.

    Blank lines between records are skipped. If an archive is truncated or otherwise malformed, the rest of it is
    replaced by a single row with only `file` and `error` set.
    """
    files = archives.select("file").dropna().distinct()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["file"].to_pylist())
        return _to_record_batches(
            chunk
            for uri in uris
            for chunk in _read_file_chunks(uri, chunk_bytes, with_data)
        )

    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(
        read_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )


def resolve_pages(chunks: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url` per response or revisit.

    Sizes and digests are computed during the read. A revisit inherits them from the response it references, and
    `refers_to` is that response's page id; all three are null if the response is missing from `chunks`. The job
    fails if an archive is unreadable or a payload does not match the SHA-1 in its record header.
    """
    expected_digest = nullif(
        regexp_extract("stated_digest", "^sha1:([A-Z2-7]{32})$", 1), lit("")
    )
    is_response = col("record_type") == "response"
    has_digest_mismatch = is_response & (expected_digest != col("digest_so_far"))
    error = coalesce(
        "error", when(has_digest_mismatch, concat(lit("wrong digest in "), "record_id"))
    )
    is_valid = when(
        isnotnull(error), raise_error(concat_ws(": ", "file", error))
    ).otherwise(True)
    is_page_or_error = isnotnull("error") | (
        col("is_last") & col("record_type").isin("response", "revisit")
    )
    records = chunks.where(when(is_page_or_error, is_valid)).select(
        col("page_id").try_cast("bigint"),
        col("bytes_so_far").alias("payload_bytes"),
        col("digest_so_far").alias("payload_digest"),
        *("record_type", "record_id", "url"),
        col("refers_to").alias("response_id"),
    )
    records = materialize(records, "records")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.where(is_response)
    revisits = records.where(~is_response).drop(*payload_cols)
    originals = responses.selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_cols
    )
    originals = originals.join(
        revisits.select("response_id").distinct(), "response_id", "left_semi"
    )
    resolved = Lookup(originals.distinct(), ["response_id"]).attach_to(
        revisits, "left", row_id="record_id"
    )
    pages = resolved.unionByName(responses, allowMissingColumns=True)
    return pages.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _with_payload_metadata(pages: DataFrame) -> DataFrame:
    """Normalize pages and add sizes and hashes. Deduplication uses SHA-256 because SHA-1 collisions can be crafted."""
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("bigint"), url.alias("url"), payload.alias("payload")
    )
    return evaluate_once(pages, content=unhex(sha2("payload", 256))).withColumns(
        {
            "identity": md5(concat_ws(" ", F.hex("content"), "url", "page_id")),
            "size": octet_length("payload").cast("bigint"),
            "sha1": F.sha1("payload"),
        }
    )


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with the `payload` to write, a `copy` id to distinguish duplicates, and each revisit's `original`.

    Originals are selected from a narrow DataFrame, which also supplies the revisits and the payloads too small to
    deduplicate. It is materialized with its generated ids so that task retries cannot reassign them.
    """
    is_dedup_eligible = col("size") >= min_revisit_bytes
    narrow_pages = pages.withColumn(
        "payload", when(is_dedup_eligible, lit(b"")).otherwise(col("payload"))
    )
    narrow_pages = materialize(
        narrow_pages.withColumn(
            "copy", monotonically_increasing_id() + _ORIGINAL_COPY + 1
        ),
        "digests",
    )
    sort_key = struct(
        isnull("page_id").alias("unnamed"), "page_id", "identity", "copy", "url"
    )
    groups = (
        narrow_pages.where(is_dedup_eligible)
        .groupBy("content")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("n"))
    )
    originals_lookup = Lookup(groups.where("n > 1").drop("n"), ["content"])
    revisits = originals_lookup.attach_to(narrow_pages, row_id="copy").where(
        "copy <> original.copy"
    )
    originals = _exclude_revisits(pages.where(is_dedup_eligible), revisits).withColumn(
        "copy", lit(_ORIGINAL_COPY)
    )
    return union_batches(originals, revisits, narrow_pages.where(~is_dedup_eligible))


def _exclude_revisits(pages: DataFrame, revisits: DataFrame) -> DataFrame:
    """Return the pages that are not revisits. Rows are deduplicated first to avoid hot keys in the anti join."""
    is_original = (col("identity") == col("original.identity")).alias("is_original")
    revisit_counts = materialize(
        revisits.groupBy("identity", is_original).count(), "revisiting"
    )
    duplicate_keys = revisit_counts.where("is_original OR count > 1").select("identity")
    if not duplicate_keys.isEmpty():
        duplicates_lookup = Lookup(duplicate_keys, ["identity"])
        pages = duplicates_lookup.attach_to(pages, "left_anti").union(
            duplicates_lookup.attach_to(pages, "left_semi").distinct()
        )
    return pages.join(revisit_counts.where("NOT is_original"), "identity", "left_anti")


def _record_header(date: str) -> Column:
    is_revisit = isnotnull("original")
    size = col("size")
    http_header = _header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("identity"), col("copy"), date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(
            col("original.identity"), lit(_ORIGINAL_COPY), date
        ),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    return concat(_header_block("WARC/1.1", fields), http_header).cast("binary")


def _header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a CRLF-delimited header block, omitting fields with null values."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(row_hash: Column, copy_id: Column, date: str) -> Column:
    """Build a deterministic name-based UUID, so a revisit can reference its response across tasks and retries."""
    hex_digest = md5(concat(row_hash, lit(date), copy_id.cast("string")))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping every 10 hex digits to 8 base32 digits."""
    groups = regexp_extract_all(sha1, lit(".{10}"), 0)
    digits = array_join(
        transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _write_in_order(chunks: DataFrame, path: str, file_bytes: int) -> DataFrame:
    path = str(path).rstrip("/")
    output_dir = FileSystem(chunks.sparkSession, path).uri(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_batches = (
            batch[row_slice].to_pydict().values()
            for batch in batches
            for row_slice in text_slices(batch["data"])
        )
        chunk_iter = (
            chunk for columns in column_batches for chunk in zip(*columns, strict=True)
        )
        for first_chunk in chunk_iter:
            file_name = generate_attempt_file_name(".warc.gz")
            with create_file(output_dir, file_name) as file:
                n_records, n_bytes = _write_archive_file(
                    file, chain([first_chunk], chunk_iter), file_bytes
                )
            yield pa.record_batch(
                {"name": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}
            )

    ordered = chunks.select("chunk_no", "is_last", "head", "data")
    ordered.mapInArrow(
        write_partition, "name string, n_records bigint, n_bytes bigint"
    ).write.parquet(f"{path}/manifest")
    return list_archives(chunks.sparkSession, path)


def _write_archive_file(
    file: pa.NativeFile, chunks: Iterator[tuple], file_bytes: int
) -> tuple[int, int]:
    """Write complete records from `chunks` until the file reaches `file_bytes`. Return the record and byte counts."""
    n_records = n_bytes = expected_chunk_no = 0
    for chunk_no, is_last, header, data in chunks:
        if chunk_no != expected_chunk_no:
            raise ValueError(
                f"Chunk {chunk_no} of a record came where chunk {expected_chunk_no} was due."
            )
        if chunk_no == 0:
            compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=31)
            n_bytes += file.write(compressor.compress(header))
        n_bytes += file.write(compressor.compress(data))
        expected_chunk_no = 0 if is_last else chunk_no + 1
        if is_last:
            n_bytes += file.write(
                compressor.compress(_END_OF_RECORD) + compressor.flush()
            )
            n_records += 1
            if n_bytes >= file_bytes:
                break
    if expected_chunk_no:
        raise ValueError("The last chunk of a record is missing.")
    return n_records, n_bytes


def _read_file_chunks(uri: str, chunk_bytes: int, with_data: bool) -> Iterator[dict]:
    with io.BufferedReader(open_file(uri), 2**20) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2)[:2] == b"\x1f\x8b"
            else file
        )
        try:
            for first_line in filter(
                bytes.strip, iter(lambda: stream.readline(100), b"")
            ):
                for chunk in _read_record_chunks(stream, first_line, chunk_bytes):
                    yield chunk | (
                        {"file": uri}
                        if with_data
                        else {"file": uri, "head": None, "data": None}
                    )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"file": uri, "error": str(error)}


def _read_record_chunks(
    stream: BinaryIO, first_line: bytes, chunk_bytes: int
) -> Iterator[dict]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"A record begins with {first_line!r}.")
    lines = _read_header_lines(stream, _MAX_HEAD_BYTES)
    fields = _parse_fields(lines)
    if not fields.get(b"content-length", b"").isdigit():
        raise ValueError("A record has no Content-Length.")
    n_bytes = int(fields[b"content-length"])
    if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
        http_lines = _read_header_lines(stream, min(n_bytes, _MAX_HEAD_BYTES))
        lines = lines + http_lines
        n_bytes = n_bytes - sum(map(len, http_lines))

    record = {
        column: fields[name].decode(errors="replace")
        for column, name in _HEADER_FIELDS.items()
        if name in fields
    }
    digest = hashlib.sha1(usedforsecurity=False)
    bytes_read = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, n_bytes - bytes_read)
        data = stream.read(read_size)
        bytes_read += len(data)
        if len(data) < read_size or (
            bytes_read == n_bytes and stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD
        ):
            raise ValueError(
                f"The record {record.get('record_id')} does not have the length that it states."
            )
        digest.update(data)
        yield record | {
            "chunk_no": chunk_no,
            "is_last": bytes_read == n_bytes,
            "head": None if chunk_no else b"".join([first_line, *lines]),
            "data": data,
            "bytes_so_far": bytes_read,
            "digest_so_far": base64.b32encode(digest.digest()).decode(),
        }
        if bytes_read == n_bytes:
            return


def _read_header_lines(stream: BinaryIO, max_bytes: int) -> list[bytes]:
    """Read lines up to and including the first blank line, consuming at most `max_bytes`."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return lines


def _parse_fields(lines: list[bytes]) -> dict[bytes, bytes]:
    """Parse header lines into a dict keyed by lowercase field name. Leading whitespace marks a continuation line."""
    fields, name = {}, b""
    for line in lines:
        if line.startswith((b" ", b"\t")):
            fields[name] = (fields.get(name, b"") + b" " + line.strip()).strip()
        else:
            name, _, value = line.partition(b":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def _to_record_batches(chunks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffer_bytes += (
            1_000 + len(chunk.get("head") or b"") + len(chunk.get("data") or b"")
        )
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
