"""All pages and archives in these tests are synthetic, and the malformed ones are intentional."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df
from wakeline.llm.warc import (
    archive_pages,
    list_archives,
    read_chunks,
    resolve_pages,
    write_chunks,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
THIRD_PARTY_RECORD = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Record-ID: <urn:x:1>\r\nCONTENT-LENGTH: 5\r\n\r\nhello\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_pages(rows, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        original_id = first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), digest(payload), *(
            ("revisit", original_id) if is_revisit else ("response", None)
        )


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def write_and_read_chunks(spark, path, content, **options):
    path.write_bytes(content)
    return read_chunks(create_df(spark, "file string", [(path.as_uri(),)]), **options)


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, many_tasks, min_revisit_bytes):
    rows = [
        *(
            (page_id, f"https://example.org/{page_id}", text)
            for page_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *((page_id, None, "a page that many share") for page_id in range(300, 100, -1)),
        *[
            (20, "", generate_prose(1, 300_000)),
            (21, "a b\r\nContent-Length: 0\r\n\r\né", THIRD_PARTY_RECORD.decode()),
        ],
        *[
            (22, "same", "repeated row"),
            (22, "same", "repeated row"),
            (22, "other", "same id"),
        ],
        *[
            (None, "unnamed", "repeated row"),
            (None, "unnamed", "its own"),
            (23, "short", "word"),
        ],
    ]
    pages_df = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows))
    chunks_df = read_chunks(
        archive_pages(
            pages_df, tmp_path / "a crawl", min_revisit_bytes=min_revisit_bytes
        )
    )
    assert sort_rows(resolve_pages(chunks_df).drop("url").collect()) == sort_rows(
        expected_pages(rows, min_revisit_bytes)
    )
    assert chunks_df.select("record_id").distinct().count() == len(rows)


@pytest.mark.parametrize("min_revisit_bytes", [0, 100], ids=["revisits", "responses"])
def test_distributes_heavily_duplicated_rows_across_write_tasks(
    spark, tmp_path, many_tasks, min_revisit_bytes
):
    rows = [
        (1, "first", "repeated row"),
        (2, "second", "repeated row"),
        (2, "second", "repeated row"),
    ] * 400
    archives_df = archive_pages(
        create_df(spark, PAGES_SCHEMA, rows).repartition(8),
        tmp_path,
        min_revisit_bytes=min_revisit_bytes,
    )
    assert max(file.n_records for file in archives_df.collect()) < len(rows) / 3
    chunks_df = read_chunks(archives_df)
    assert sort_rows(resolve_pages(chunks_df).drop("url").collect()) == sort_rows(
        expected_pages(rows, min_revisit_bytes)
    )
    assert chunks_df.select("record_id").distinct().count() == len(rows)


def test_writes_standard_warc_with_one_gzip_member_per_record(spark, tmp_path):
    rows = [
        (1, "https://example.org/a", "<p>é</p>"),
        (2, "https://example.org/b", "<p>é</p>"),
    ]
    archive_pages(create_df(spark, PAGES_SCHEMA, rows), tmp_path, chunk_bytes=4)
    records = {}
    for member in (
        member
        for file in tmp_path.glob("*.warc.gz")
        for member in iter_gzip_members(file.read_bytes())
    ):
        header, block = member.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert re.fullmatch(
            r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>",
            fields["WARC-Record-ID"],
        )
        assert fields["WARC-Payload-Digest"] == "sha1:" + digest("<p>é</p>".encode())
        records[fields["WARC-Type"]] = fields | {
            "payload": block[:-4].split(b"\r\n\r\n", 1)[1].decode()
        }
    response = records["response"]
    revisit = records["revisit"]
    assert (response["payload"], revisit["payload"]) == ("<p>é</p>", "")
    assert revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
    assert revisit["WARC-Refers-To-Target-URI"] == "https://example.org/a"


def test_chunks_have_cumulative_digests_and_can_be_rewritten(
    spark, tmp_path, many_tasks
):
    rows = [
        (size, "https://example.org/", generate_prose(size, 2_000)[:size])
        for size in (0, 1, 99, 100, 101, 9_000)
    ]
    chunks_df = read_chunks(
        archive_pages(
            create_df(spark, PAGES_SCHEMA, rows), tmp_path / "first", chunk_bytes=7
        ),
        chunk_bytes=100,
    )
    payloads = {str(page_id): html.encode() for page_id, _, html in rows}
    for chunk in chunks_df.collect():
        prefix = payloads[chunk.page_id][: 100 * (chunk.chunk_no + 1)]
        assert (chunk.data, chunk.digest_so_far) == (
            prefix[100 * chunk.chunk_no :],
            digest(prefix),
        )
        assert (chunk.bytes_so_far, chunk.is_last) == (
            len(prefix),
            prefix == payloads[chunk.page_id],
        )

    rewritten_archives_df = write_chunks(chunks_df, tmp_path / "second", file_bytes=1)
    assert [file.n_records for file in rewritten_archives_df.collect()] == [1] * len(
        rows
    )
    assert sort_rows(
        resolve_pages(read_chunks(rewritten_archives_df)).drop("url").collect()
    ) == sort_rows(expected_pages(rows))
    with pytest.raises(Exception, match="where chunk 5 was due"):
        write_chunks(chunks_df.filter("chunk_no <> 5"), tmp_path / "third")


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "one member"])
def test_reads_third_party_archives(spark, tmp_path, pack):
    chunks_df = write_and_read_chunks(
        spark, tmp_path / "other.warc", pack(THIRD_PARTY_RECORD * 2)
    )
    assert (
        sort_rows(chunks_df.select("record_type", "data", "error").collect())
        == [("resource", b"hello", None)] * 2
    )


def test_skips_blank_lines_between_records(spark, tmp_path):
    chunks_df = write_and_read_chunks(
        spark,
        tmp_path / "padded.warc",
        THIRD_PARTY_RECORD + b"\r\n" + THIRD_PARTY_RECORD + b"\n\n",
    )
    assert (
        sort_rows(chunks_df.select("data", "error").collect()) == [(b"hello", None)] * 2
    )


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORD + THIRD_PARTY_RECORD[:-6],
        THIRD_PARTY_RECORD + b"<html>",
        THIRD_PARTY_RECORD + THIRD_PARTY_RECORD.replace(b": 5", b": five"),
        gzip.compress(THIRD_PARTY_RECORD) + gzip.compress(THIRD_PARTY_RECORD)[:30],
    ],
    ids=["cut", "junk", "no length", "cut gzip"],
)
def test_corrupt_archive_returns_valid_records_and_error_row(spark, tmp_path, content):
    chunks_df = write_and_read_chunks(spark, tmp_path / "broken.warc", content)
    assert [(row.data, row.error is None) for row in chunks_df.collect()] == [
        (b"hello", True),
        (None, False),
    ]
    with pytest.raises(Exception, match="broken.warc"):
        resolve_pages(chunks_df)


def test_detects_tampered_payload_and_ignores_orphan_files(spark, tmp_path):
    archive_pages(
        create_df(spark, PAGES_SCHEMA, [(1, "https://example.org/", "original")]),
        tmp_path,
    )
    (file,) = tmp_path.glob("*.warc.gz")
    file.with_name("000000-lost.warc.gz").write_bytes(file.read_bytes())
    assert resolve_pages(read_chunks(list_archives(spark, tmp_path))).count() == 1
    file.write_bytes(
        gzip.decompress(file.read_bytes()).replace(b"original", b"tampered")
    )
    with pytest.raises(Exception, match="wrong digest"):
        resolve_pages(read_chunks(list_archives(spark, tmp_path)))


def test_empty_input_returns_no_pages(spark, tmp_path):
    assert (
        resolve_pages(
            read_chunks(archive_pages(create_df(spark, PAGES_SCHEMA, []), tmp_path))
        ).collect()
        == []
    )
