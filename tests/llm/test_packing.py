import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from wakeline.llm import queries
from wakeline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_packing,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def pack_sequentially(lengths, capacity):
    """Pack pieces one at a time as a reference implementation and return the sorted sequence fill levels."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fill_levels = []
    while large_lengths:
        fill_levels.append(large_lengths.pop())
        if candidate_lengths := [
            length for length in large_lengths if fill_levels[-1] + length <= capacity
        ]:
            fill_levels[-1] += candidate_lengths[-1]
            large_lengths.remove(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_levels := [
            level for level in fill_levels if level + length <= capacity
        ]:
            fill_levels[fill_levels.index(max(candidate_levels))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def check_fill_levels(placements):
    """Assert that (sequence, offset, length) placements have no gaps or overlaps and return the sorted fill levels."""
    fill_levels = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fill_levels[sequence]
        fill_levels[sequence] += length
    assert list(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


def expected_pieces(rows, encode, capacity):
    for doc_id, text, *_ in rows:
        ids = [*encode(text), 2]
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, end in enumerate(ends):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


@pytest.mark.parametrize("seed", range(200))
def test_histogram_plan_matches_sequential_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 3, 10, 12, 31, 100])
    max_length = rng.randint(1, capacity)
    lengths = [rng.randint(1, max_length) for _ in range(rng.randrange(150))]
    plan = plan_packing(Counter(lengths), capacity)
    pieces = [(run, index) for run in plan for index in range(run.n_pieces)]
    placements = [
        (
            run.first_sequence + sequence,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run, index in pieces
        for sequence, slot in [divmod(index, run.per_sequence)]
    ]
    assert check_fill_levels(placements) == pack_sequentially(lengths, capacity)
    ranks = sorted((run.length, run.first_rank + index) for run, index in pieces)
    assert ranks == sorted(
        (length, rank) for length, n in Counter(lengths).items() for rank in range(n)
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packing({length: 10**12 // length for length in range(1, 1025)}, 1024))
        < 10_000
    )


def test_packs_sample_losslessly_with_high_utilization(
    spark, sample_dir, sample_documents, encode, many_tasks
):
    packed = queries.packed_pieces(spark, sample_dir).collect()
    pieces = list(
        expected_pieces(
            [(row["doc_id"], row["text"]) for row in sample_documents], encode, 1024
        )
    )
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in packed
    ) == sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    fill_levels = check_fill_levels(
        (row.sequence_id, row.offset, row.length) for row in packed
    )
    assert fill_levels == pack_sequentially([piece[3] for piece in pieces], 1024)
    assert sum(fill_levels) > 0.99 * 1024 * len(fill_levels)


def test_splits_packs_and_assembles_edge_case_rows(spark, tokenizer, encode):
    rows = [*make_edge_case_rows(), (7, " a" * 63), (8, " a" * 64), (9, " a" * 127)]
    packed_df = pack_pieces(
        split_into_pieces(
            with_conflicting_columns(documents(spark, rows)), tokenizer, 64
        ),
        64,
    )
    actual = packed_df.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        expected_pieces(rows, encode, 64)
    )
    assert (
        max(
            check_fill_levels(
                (row.sequence_id, row.offset, row.length) for row in actual
            )
        )
        == 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in actual)


def test_packing_ignores_partitioning_and_existing_placements(spark):
    pieces_df = create_df(
        spark, PIECES_SCHEMA, [(doc_id, 0, doc_id % 7 + 1) for doc_id in range(300)]
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert sort_rows(packed_df.collect()) == sort_rows(
        pack_pieces(packed_df.repartition(5), 10).collect()
    )


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), tokenizer)).collect() == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(create_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)
