import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from wakeline.llm import queries
from wakeline.llm.token_store import read_token_store, write_token_store

SHORT_TEXTS = [generate_prose(seed, 40) for seed in range(600)]


def expected_rows(rows, encode):
    encoded = [
        (doc_id, np.array([*encode(text), 2], "<u4")) for doc_id, text, *_ in rows
    ]
    encoded.sort(key=lambda row: (row[0] is not None, row[0], len(row[1])))
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, ids), start in zip(encoded, starts, strict=False)
    ]


@pytest.fixture
def store(spark, tokenizer, tmp_path):
    write_token_store(
        documents(spark, SHORT_TEXTS), tmp_path / "a store", tokenizer, n_shards=3
    )
    return tmp_path / "a store"


def test_stores_sample_in_doc_id_order(
    spark, sample_dir, sample_documents, encode, many_tasks
):
    expected = expected_rows(
        [(row["doc_id"], row["text"]) for row in sample_documents], encode
    )
    actual = queries.stored_token_ids(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (*row[:3], zlib.crc32(row[3])) for row in expected
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(None, None)]], ids=["odd", "none", "null"]
)
def test_round_trip(spark, tokenizer, encode, tmp_path, rows):
    write_token_store(
        with_conflicting_columns(documents(spark, rows)), tmp_path, tokenizer
    )
    assert sort_rows(read_token_store(spark, tmp_path).collect()) == sort_rows(
        expected_rows(rows, encode)
    )


def test_preserves_token_ids_wider_than_16_bits(spark, tokenizer, tmp_path):
    write_token_store(
        documents(spark, [""]), tmp_path, tokenizer, end_id=70_000, n_shards=1
    )
    assert read_token_store(spark, tmp_path).first().ids == (70_000).to_bytes(
        4, "little"
    )


def test_reads_single_document_with_or_without_spark(spark, store, encode):
    (row,) = read_token_store(spark, store, where=col("doc_id") == 444).collect()
    assert np.frombuffer(row.ids, "<u4").tolist() == [*encode(SHORT_TEXTS[444]), 2]

    manifest = json.loads((store / "manifest.json").read_text())
    (entry,) = pq.read_table(
        store / manifest["index"], filters=[("doc_id", "=", 444)]
    ).to_pylist()
    compressed = (store / "shards" / entry["file"]).read_bytes()[entry["offset"] :][
        : entry["n_bytes"]
    ]
    dictionary = zstandard.ZstdCompressionDict(
        (store / "dictionary.zdict").read_bytes()
    )
    ids = np.frombuffer(
        zstandard.ZstdDecompressor(dictionary).decompress(compressed),
        manifest["id_type"],
    )
    assert ids.astype("<u4").tobytes() == row.ids


def test_dictionary_improves_compression_of_short_documents(store, encode):
    size_without_dictionary = sum(
        len(zstandard.compress(np.array([*encode(text), 2], "<u2").tobytes()))
        for text in SHORT_TEXTS
    )
    assert (
        sum(shard.stat().st_size for shard in (store / "shards").iterdir())
        < 0.8 * size_without_dictionary
    )


def test_ignores_orphan_shards_from_failed_tasks(spark, store):
    shard = next((store / "shards").iterdir())
    shard.with_name("000000-lost.ids").write_bytes(shard.read_bytes())
    assert read_token_store(spark, store).count() == len(SHORT_TEXTS)


def test_overwrites_store_only_if_incomplete(spark, tokenizer, store):
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ["new"]), store, tokenizer)
    (store / "manifest.json").unlink()
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, store)
    write_token_store(documents(spark, ["new"]), store, tokenizer)
    assert read_token_store(spark, store).count() == 1


def test_detects_corrupt_shard_and_dictionary(spark, store):
    # Both files are corrupted on purpose.
    shard = next((store / "shards").iterdir())
    shard.write_bytes(shard.read_bytes()[:-4] + b"oops")
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, store).collect()
    (store / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, store)


def test_shard_count_scales_with_document_count(spark, tmp_path, tokenizer, encode):
    rows = [(doc_id, "The same few words.") for doc_id in range(200)]
    write_token_store(
        documents(spark, rows), tmp_path, tokenizer, documents_per_shard=10
    )
    assert len(list(tmp_path.glob("shards/*.ids"))) == 20
    n_tokens = len(encode(rows[0][1])) + 1
    starts = read_token_store(spark, tmp_path).select("doc_id", "start").collect()
    assert dict(starts) == {doc_id: doc_id * n_tokens for doc_id, _ in rows}
