import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df
from wakeline.llm import queries
from wakeline.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, distance=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def brute_force_near_duplicates(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_hamming_distance(distance):
    masks = covering_masks(distance)
    for bits in combinations(range(64), distance):
        difference = sum(2**bit for bit in bits)
        assert any(not mask & difference for mask in masks)
    for parent_mask in masks:
        refined_masks = covering_masks(distance, parent_mask)
        for bits in combinations(
            [bit for bit in range(64) if not parent_mask >> bit & 1], distance
        ):
            assert any(not mask & sum(2**bit for bit in bits) for mask in refined_masks)
        assert all(
            mask & parent_mask == parent_mask and (mask % 2**64).bit_count() >= 48
            for mask in refined_masks
        )


@pytest.mark.parametrize(
    ("distance", "crowded_bucket"), [(3, 2_048), (3, 5), (1, 5), (4, 100)]
)
def test_edges_produce_same_components_as_brute_force(
    spark, many_tasks, distance, crowded_bucket
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(4)]
    unsigned_fingerprints = {
        centre ^ sum(2**bit for bit in rng.sample(range(0, 64, 3), rng.randint(2, 8)))
        for centre in centres
        for _ in range(200)
    }
    fingerprints = [fingerprint - 2**63 for fingerprint in unsigned_fingerprints]
    edges = build_fingerprint_edges(
        create_df(spark, "fingerprint bigint", zip(fingerprints)),
        distance,
        crowded_bucket,
    ).collect()
    expected = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert len(set(expected.values())) < len(fingerprints)
    assert find_connected_components(fingerprints, edges) == expected


def test_sample_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_near_duplicates(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    actual = queries.near_duplicates(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    )


def test_groups_edge_case_rows_near_duplicate_chains_and_many_exact_duplicates(
    spark, many_tasks
):
    words = generate_prose("drift", 1_300).split()
    sliding_window_rows = [
        (500 - offset, " ".join(words[offset : offset + 1_000]))
        for offset in range(150)
    ]
    rows = [
        *make_edge_case_rows(),
        *sliding_window_rows,
        *((doc_id, "A copy") for doc_id in range(1_000, 1_200)),
        (None, "a COPY"),
    ]
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in actual
    ]
    assert sort_rows(actual_unsigned) == sort_rows(brute_force_near_duplicates(rows))


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text_a, text_b, text_c, text_d = (generate_prose(seed, 2_000) for seed in range(4))
    expected = [
        (3, text_a + " more"),
        (4, text_b),
        (4, text_c),
        (None, text_d),
        (6, ""),
    ]
    duplicates = [(5, text_a), (None, text_a), (4, text_b), (None, text_d), (7, None)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicates + expected))
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        with_conflicting_columns(documents(spark, expected)).collect()
    )


def test_deduplicates_repeated_rows_without_broadcast(spark, many_tasks):
    text_a = generate_prose(0, 200)
    text_b = generate_prose(1, 200)
    rows = [*[(1, text_a)] * 300, *[(2, text_a)] * 300, (3, text_b)]
    deduplicated_df = drop_near_duplicates(documents(spark, rows).repartition(5))
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, text_a),
        (3, text_b),
    ]


def test_avoids_shuffling_text_when_duplicates_are_few(
    spark, sample_dir, sample_documents, capsys
):
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    deduplicated_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    groups = brute_force_near_duplicates(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {component for *_, component in groups}
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
