"""NumPy utilities for processing Arrow column buffers in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Target chunk size. Batches are split because index arrays are many times larger than the text they index.
PIECE_BYTES = 2**20

# Per-row overhead added to the text size, which caps a default-sized chunk at 65,536 rows.
_BYTES_PER_ROW = 32

# Keep batches small, since several copies of each are held off-heap and in Python. Spark's default is 64 MB.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


class Texts(NamedTuple):
    """A text column stored as a contiguous UTF-8 buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of a string or binary column, treating nulls as empty strings."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def is_among(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that are in `byte_values`."""
        return np.frombuffer(
            self.data.tobytes().translate(
                bytes(code in byte_values for code in range(256))
            ),
            bool,
        )

    def code_points_before(self, positions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte `positions` in `data` to character offsets within their respective `rows`."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        starts = self.offsets[rows]
        return (
            positions
            - starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(starts)
            )
        )


class Words(NamedTuple):
    """Tokenized texts, with A-Z lowercased. Text `i` spans word indices `offsets[i]:offsets[i + 1]`."""

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes) -> Words:
        in_word = ~texts.is_among(separators)
        mid_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=mid_word[1:-1])
        mid_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        token_bytes = np.frombuffer(
            texts.data.tobytes().translate(_LOWER_CASE, separators), np.uint8
        )
        tokens = Texts(token_bytes, lengths_to_offsets(ends - starts)).to_arrow()
        return cls(tokens, starts, ends, starts.searchsorted(texts.offsets))

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in `vocabulary`. Out-of-vocabulary words map to `len(vocabulary)`."""
        return (
            pc.index_in(self.spellings, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return offsets.searchsorted(positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists_by_row(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.ListArray:
    """Group `values` into one list per row. Values must be sorted by their row index in `rows`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=n_rows)).astype(np.int32), values
    )


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def slices_by_size(sizes: np.ndarray, limit: int = PIECE_BYTES) -> list[slice]:
    """Split rows into balanced slices of size about `limit`. Excluding its last row, each is at most `1.5 * limit`."""
    offsets = lengths_to_offsets(sizes)
    chunk_size = offsets[-1] // max(1, round(offsets[-1] / limit)) + 1
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // chunk_size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]


def text_slices(texts: pa.Array, limit: int = PIECE_BYTES) -> list[slice]:
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, limit
    )


def map_text_batches(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: Column,
    *other_cols: Column,
    limit: int = PIECE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to `text_col` and `other_cols`, in chunks of about `limit` bytes."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = text_slices(columns[0], limit)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    _set_default_batch_bytes(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(text_col.cast("string"), *other_cols)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a default batch size suited to rows containing full texts."""
    _set_default_batch_bytes(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by `keys` so that no group spans two batches. Yield each batch with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        key_changed = np.logical_or.reduce(
            [_differs_from_previous(rows[key]) for key in keys]
        )
        offsets = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _set_default_batch_bytes(spark: SparkSession) -> None:
    """Set the Arrow batch size limit unless the user already has. Spark only exposes it as a session config."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def _differs_from_previous(column: pa.Array) -> np.ndarray:
    previous, current = column[:-1], column[1:]
    differs = pc.coalesce(
        pc.not_equal(previous, current), pc.xor(previous.is_null(), current.is_null())
    )
    return differs.to_numpy(zero_copy_only=False)
