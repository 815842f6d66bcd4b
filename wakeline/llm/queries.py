"""Queries that run each operator over a full table. Each takes `(spark, data_dir)` and returns a compact, verifiable result.

`data_dir` contains `documents`, `benchmark`, `labels`, `pages` and `conversations` as `<table>.parquet`. Queries that
write files use the cluster's shared scratch directory. To keep the files, call the operator with a persistent path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from wakeline.llm import warc
from wakeline.llm.chat import format_conversations
from wakeline.llm.decontamination import find_contamination
from wakeline.llm.frames import read_table, read_texts
from wakeline.llm.licenses import scan_licenses
from wakeline.llm.packing import split_into_pieces, pack_pieces
from wakeline.llm.quality_classifier import (
    classify_quality,
    is_held_out,
    train_quality_model,
)
from wakeline.llm.quality_rules import apply_quality_rules
from wakeline.llm.simhash import near_duplicate_groups
from wakeline.llm.token_counts import TokenTotals, count_tokens
from wakeline.llm.token_store import read_token_store, write_token_store
from wakeline.llm.tokens import Tokenizer
from wakeline.scratch import scratch_path
from wakeline.sources.lake import Lake

# DuckDB SQL equivalent of `benchmark_contamination`.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM words WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS spelling
    FROM words JOIN sizes ON item_id IS NULL OR size = least(len(words), 10)
), found AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.start, d.start + d.size)) AS word
    FROM windows d JOIN windows b USING (spelling) WHERE d.doc_id IS NOT NULL AND b.item_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM found GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""

# DuckDB SQL equivalent of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INTEGER + 1] FOR i IN range(1, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM hashed
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    contamination = find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant's messages."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    return pack_pieces(
        _replace_ids_with_checksum(
            split_into_pieces(read_texts(spark, data_dir), Tokenizer(spark))
        )
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document, token and byte counts per source and language."""
    totals = TokenTotals(Lake.scratch(spark))
    totals.commit(
        "all documents",
        inserted=count_tokens(read_texts(spark, data_dir), Tokenizer(spark)),
    )
    return totals.read()


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back."""
    archives = warc.archive_pages(
        read_table(spark, data_dir, "pages"), scratch_path(spark, "warc")
    )
    return warc.resolve_pages(warc.read_chunks(archives, with_data=False)).drop("url")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the positions of the matches."""
    return scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id", "licenses", "matches"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules for its language and source."""
    return apply_quality_rules(read_texts(spark, data_dir), columns=["doc_id"]).drop(
        "n_lines"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through a token store and return each one's position, length and token id checksum."""
    path = scratch_path(spark, "token-store")
    write_token_store(read_texts(spark, data_dir), path, Tokenizer(spark))
    return _replace_ids_with_checksum(read_token_store(spark, path))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 20% holdout."""
    documents = read_texts(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classify_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _replace_ids_with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
