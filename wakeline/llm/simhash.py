"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

For any two fingerprints within the Hamming radius, a covering family of bit masks has a mask that clears all
their differing bits. Every such pair therefore shares a bucket in some table, so there are no false negatives.

Fingerprints are deduplicated before the search. To bound bucket size, an oversized bucket is split by a new
covering family over the bits its mask clears. Each bucket emits a spanning forest instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    xxhash64,
)

from wakeline.llm.columnar import lengths_to_offsets, map_text_batches, rebatch_by_group
from wakeline.operators.components import connected_components, label_components
from wakeline.operators.frames import union_batches
from wakeline.operators.lookup import Lookup
from wakeline.operators.ordering import first_n_per_group
from wakeline.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 2_048

# A bucket whose mask clears at most this many bits holds at most 65,536 fingerprints and is never split.
_FEW_BITS = 16

_EDGES_PER_TASK = 100_000


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a bigint: the bits set in the XXH64 (seed 42) of over half its shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` consecutive words
    joined by spaces, and every occurrence counts. A shorter text is a single shingle. A null text or one
    without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_text_batches(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint", text
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, the `fingerprint` of its `text`, and its `component_id`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest
    `doc_id` in the connected component. Texts without words are duplicates of each other. Every row is returned,
    including duplicates, and a shared id does not connect rows. Rows with a null id are matched like any other;
    a component with only null ids has a null `component_id`. Other columns are ignored.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    representatives = _find_group_representatives(
        fingerprints, col("doc_id"), max_distance
    )
    joined = representatives.attach_to(fingerprints, "left", row_id="doc_id")
    return joined.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group found by `near_duplicate_groups`, with its columns unchanged.

    The row with the smallest `doc_id` (nulls last) is kept, and ties are broken by a hash of the row.
    Selection runs on a narrow projection, so the texts pass through a single anti join. Full rows are
    compared only when a retained row shares both id and text with another.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    row_key = row_key.alias("identity")
    fingerprints = documents.select(
        row_key, fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    joined = _find_group_representatives(
        fingerprints, col("identity"), max_distance
    ).attach_to(fingerprints, row_id="identity")
    key_counts = joined.groupBy(
        "identity", (col("identity") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT leads OR count > 1"), "contested"
    )
    keyed = documents.select(row_key, struct("*").alias("document"))
    retained = keyed.join(duplicate_keys, "identity", "left_anti").select("document.*")
    tied_keys = duplicate_keys.filter("leads")
    if tied_keys.isEmpty():
        return retained
    tied_rows = keyed.join(tied_keys, "identity", "left_semi")
    tied_rows = tied_rows.withColumn(
        "tie_breaker", xxhash64(col("document").cast("string"))
    )
    return retained.union(
        first_n_per_group(tied_rows, ["identity"], ["tie_breaker"], 1, "copy").select(
            "document.*"
        )
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) over distinct `fingerprint` values with the same connectivity as all close pairs.

    Buckets with more than `max_bucket_size` fingerprints are split further, which affects only performance.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "The distance must be from 0 to 6 bits, as each further bit doubles the number of tables."
        )
    pending_entries, pending_masks = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("mask")
    ), [0]
    final_entries = []
    while pending_masks:
        child_masks = {
            mask: covering_masks(max_distance, mask) for mask in pending_masks
        }
        map_args = ", ".join(
            f"{mask}L, array({', '.join(f'{child}L' for child in masks)})"
            for mask, masks in child_masks.items()
        )
        entries = pending_entries.selectExpr(
            f"explode(map({map_args})[mask]) AS mask", "fingerprint"
        )
        entries = entries.withColumn(
            "bucket", col("fingerprint").bitwiseAND(col("mask"))
        )
        if all(
            len(_unmasked_bits(mask)) <= _FEW_BITS
            for mask in chain(*child_masks.values())
        ):
            final_entries.append(entries)
            break
        bucket_sizes = (
            entries.filter(bit_count(bitwise_not("mask")) > _FEW_BITS)
            .groupBy("mask", "bucket")
            .count()
        )
        oversized_buckets = Lookup(
            bucket_sizes.filter(col("count") > max_bucket_size), ["mask", "bucket"]
        )
        pending_masks = [
            row.mask
            for row in oversized_buckets.table.select("mask").distinct().collect()
        ]
        final_entries.append(
            oversized_buckets.attach_to(entries, "left_anti", row_id="fingerprint")
        )
        pending_entries = oversized_buckets.attach_to(
            entries, "left_semi", row_id="fingerprint"
        )
    return (
        union_batches(*final_entries)
        .repartition("mask", "bucket")
        .sortWithinPartitions("bucket", "mask")
        .mapInArrow(
            lambda batches: _build_spanning_forests(batches, max_distance),
            "a bigint, b bigint",
        )
        .distinct()
    )


def covering_masks(max_distance: int, parent_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks extending `parent_mask`, such that any `max_distance` other bits are unset in one.

    Each remaining bit gets a non-zero label of `max_distance` + 1 binary digits, and each mask sets the bits whose
    label ANDed with the mask's id has odd parity. Any `max_distance` labels are orthogonal to some id over GF(2).
    """
    n_masks = 2 ** (max_distance + 1) - 1
    labels = {
        bit: index % n_masks + 1
        for index, bit in enumerate(_unmasked_bits(parent_mask))
    }
    masks = [
        parent_mask % 2**64
        + sum(
            2**bit for bit, label in labels.items() if (label & mask_id).bit_count() % 2
        )
        for mask_id in range(1, n_masks + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _unmasked_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _find_group_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> Lookup:
    """Map each duplicate or near-duplicate fingerprint to the minimum `sort_key` in its group, as `leader`."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    edges = materialize(build_fingerprint_edges(distinct, max_distance), "links")
    components = connected_components(edges, min_edges_per_task=_EDGES_PER_TASK).toDF(
        "fingerprint", "component"
    )
    grouped = distinct.join(components, "fingerprint", "left").filter(
        "n_rows > 1 OR component IS NOT NULL"
    )
    grouped = materialize(
        grouped.withColumn("component", coalesce("component", "fingerprint")), "groups"
    )
    representatives = Lookup(
        grouped.groupBy("component").agg(F.min("first").alias("leader")), ["component"]
    )
    return Lookup(
        representatives.attach_to(grouped, row_id="fingerprint").select(
            "fingerprint", "leader"
        ),
        ["fingerprint"],
    )


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for entries, offsets in rebatch_by_group(batches, ["bucket", "mask"]):
        values = entries["fingerprint"].to_numpy()
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        left = indices = roots = np.arange(len(values))
        for step in count(1):
            left = left[left + step < bucket_ends[left]]
            if not len(left):
                break
            matches = left[
                np.bitwise_count((values[left] ^ values[left + step]).view(np.uint64))
                <= max_distance
            ]
            if np.any(roots[matches] != roots[matches + step]):
                roots = label_components(
                    roots[matches], roots[matches + step], len(values)
                )[roots]
        is_non_root = roots != indices
        endpoints = values[is_non_root], values[roots[is_non_root]]
        yield pa.record_batch(
            {"a": np.minimum(*endpoints), "b": np.maximum(*endpoints)}
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    documents = [
        (text or b"").lower().split()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    n_shingles = np.array(
        [max(len(words) - shingle_words + 1, bool(words)) for words in documents],
        np.int64,
    )
    shingles = chain.from_iterable(
        _shingles(words, shingle_words) for words in documents
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", n_shingles.sum()
    )
    is_set = (
        2 * _count_set_bits(hashes, lengths_to_offsets(n_shingles))
        > n_shingles[:, None]
    )
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())


def _shingles(words: list[bytes], length: int) -> Iterable[bytes]:
    return map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(length, len(words)))), strict=False
        ),
    )


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in each segment of `hashes` delimited by `offsets`.

    Each addition updates eight one-byte counters, so chunks are limited to 255 hashes to avoid overflow.
    """
    boundaries = np.union1d(offsets, np.arange(0, len(hashes), 255))
    counts = np.zeros((len(boundaries), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(
            (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), boundaries[:-1]
        )
        counts[1:, :, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.diff(
        counts.reshape(-1, 64).cumsum(axis=0)[boundaries.searchsorted(offsets)], axis=0
    )
