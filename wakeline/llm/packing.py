"""Bin-pack tokenized documents into as few fixed-length sequences as possible, without splitting short ones.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose size
depends only on the capacity. Each piece is then assigned a position by its rank among pieces of the same
length. The result matches a single pass over all pieces, regardless of how the data is partitioned.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wakeline.llm.columnar import (
    Texts,
    lengths_to_offsets,
    map_arrow_batches,
    concat_ranges,
    text_slices,
)
from wakeline.llm.frames import other_columns
from wakeline.llm.tokens import (
    ENCODING_BATCH_BYTES,
    END_OF_DOCUMENT,
    TokenIds,
    Tokenizer,
)
from wakeline.operators.frames import create_local_df
from wakeline.scratch import materialize

SEQUENCE_LENGTH = 1024

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """An assignment of consecutive same-length pieces to consecutive sequences, `per_sequence` adjacent in each."""

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def split_into_pieces(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of `capacity` tokens. Only the first may be shorter.

    The output has `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only `end_id`.
    Rows with a null or duplicate `doc_id` are split like any other. Other columns are dropped.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token.")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], ENCODING_BATCH_BYTES):
                encoded = tokenizer.encode(batch["text"][row_slice]).each_followed_by(
                    end_id
                )
                yield _build_piece_batch(batch["doc_id"][row_slice], encoded, capacity)

    return map_arrow_batches(
        documents.select(col("doc_id").cast("bigint"), col("text").cast("string")),
        tokenize_and_split,
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset`, both contiguous from 0.

    See `plan_packing` for the algorithm. Pieces of equal length are placed in a deterministic order based on
    `doc_id` and `piece`, and duplicate rows are placed separately. Other columns are preserved, unless the two
    new ones replace them. Raises `ValueError` if a length is null or not between 1 and `capacity`.
    """
    passthrough = struct(*other_columns(pieces, ["sequence_id", "offset"])).alias("row")
    staged = materialize(
        pieces.select(passthrough, "doc_id", "piece", col("length").cast("bigint")),
        "pieces",
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_df(
        pieces.sparkSession, plan_packing(histogram, capacity), schema
    )
    return (
        _rank_within_length(staged, histogram)
        .join(broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ordered `ids`, `n_tokens`, and the `pieces` marking document boundaries."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            "n_tokens",
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for `histogram[length]` pieces of each length.

    A sequence fits at most two large pieces (over a third of the capacity). These are paired greedily: the
    longest remaining piece opens a sequence and is paired with the longest one that still fits. Small pieces
    are then packed best-fit decreasing: longest first, into the smallest gap that fits or a new sequence.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(length for length in histogram if 3 * length > capacity)
    while large_lengths := [length for length in large_lengths if plan.left[length]]:
        longest = large_lengths[-1]
        fitting_lengths = large_lengths[
            : bisect_left(large_lengths, capacity - longest + 1)
        ]
        pair_candidates = [
            length
            for length in fitting_lengths[-2:]
            if plan.left[length] > (length == longest)
        ]
        plan.open_with([longest, *pair_candidates[-1:]])
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        while plan.left[length]:
            plan.fit_best(length)
    return plan.placements


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first_sequence: int
    n_sequences: int


class _PackingPlan:
    """Mutable packing state that tracks identically filled sequences as a single range."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = dict(histogram)
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._n_sequences = 0
        self._gaps: list[_SequenceRange] = []

    def open_with(self, lengths: list[int]) -> None:
        """Open as many sequences as the remaining pieces allow, each with one piece per entry in `lengths`."""
        seq_range = self._open(
            min(self.left[length] // lengths.count(length) for length in lengths)
        )
        for length in lengths:
            seq_range = self._fill(seq_range, length, 1)
        insort(self._gaps, seq_range)

    def fit_best(self, length: int) -> None:
        """Fill the smallest gaps that fit `length`. A gap stays the best fit as it shrinks, so fill it in one step."""
        best_index = bisect_left(self._gaps, (length,))
        if best_index < len(self._gaps):
            seq_range = self._gaps.pop(best_index)
        else:
            seq_range = self._open(
                max(1, self.left[length] // (self._capacity // length))
            )
        per_sequence = min(seq_range.room // length, self.left[length])
        n_filled = min(seq_range.n_sequences, self.left[length] // per_sequence)
        insort(
            self._gaps,
            self._fill(seq_range._replace(n_sequences=n_filled), length, per_sequence),
        )
        if n_filled < seq_range.n_sequences:
            insort(
                self._gaps,
                _SequenceRange(
                    seq_range.room,
                    seq_range.first_sequence + n_filled,
                    seq_range.n_sequences - n_filled,
                ),
            )

    def _open(self, n_sequences: int) -> _SequenceRange:
        self._n_sequences += n_sequences
        return _SequenceRange(
            self._capacity, self._n_sequences - n_sequences, n_sequences
        )

    def _fill(
        self, seq_range: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        n_placed = self._histogram[length] - self.left[length]
        n_pieces = seq_range.n_sequences * per_sequence
        offset = self._capacity - seq_range.room
        self.placements.append(
            Placement(
                length,
                n_placed,
                n_pieces,
                per_sequence,
                seq_range.first_sequence,
                offset,
            )
        )
        self.left[length] -= n_pieces
        return seq_range._replace(room=seq_range.room - per_sequence * length)


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign each piece a zero-based `rank` among pieces of the same length.

    Lengths can be heavily skewed, so the n pieces of each length are salted into sqrt(n) buckets (`lane`) that
    are ranked separately. This limits both windows to about sqrt(n) rows per partition key.
    """
    counts = create_local_df(
        pieces.sparkSession, histogram.items(), "length bigint, n_equals bigint"
    )
    salt = pmod(xxhash64("doc_id", "piece"), ceil(sqrt("n_equals")))
    salted = (
        pieces.join(broadcast(counts), "length")
        .withColumn("lane", salt)
        .drop("n_equals")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
        )
        - 1
    )
    return salted.join(offsets, ["length", "lane"]).select(
        "row", "length", (col("before") + local_rank).alias("rank")
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: TokenIds, capacity: int
) -> pa.RecordBatch:
    n_full, remainders = np.divmod(np.diff(encoded.offsets) - 1, capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_full + 1)
    piece_indices = concat_ranges(0, n_full + 1)
    lengths = np.where(piece_indices == 0, remainders[doc_indices] + 1, capacity)
    offsets = lengths_to_offsets(lengths)
    ids = Texts(
        encoded.ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
    ).to_arrow()
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": offsets[:-1] - encoded.offsets[doc_indices],
            "length": lengths,
            "ids": ids.cast(pa.binary()),
        }
    )
