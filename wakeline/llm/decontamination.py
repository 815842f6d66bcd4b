"""Benchmark contamination detection using Wu-Manber multi-pattern search (Wu and Manber, 1994).

The alphabet is the benchmark's vocabulary, and the patterns are its sliding word windows (n-grams). The
search runs map-side, so it needs no shuffle and a frequent passage cannot become a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    isnotnull,
    sha2,
    struct,
)
from pyspark.sql.types import StructType

from wakeline.llm.columnar import (
    ASCII_NON_ALPHANUMERIC,
    Texts,
    Words,
    lists_by_row,
    lengths_to_offsets,
    map_text_batches,
    find_segment_indices,
    concat_ranges,
    mix64,
    make_struct_array,
)
from wakeline.llm.frames import other_columns, with_struct_fields
from wakeline.operators.frames import union_batches
from wakeline.operators.lookup import Lookup
from wakeline.scratch import materialize

WINDOW_WORDS = 10

# The search index uses about 15 times as much memory as the benchmark text it is built from.
BENCHMARK_BYTES_PER_PASS = 8 * 2**20

_SPANS_TYPE = "array<struct<start_word: bigint, end_word: bigint, start_char: bigint, end_char: bigint>>"
_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, contaminated boolean, spans {_SPANS_TYPE}, item_ids array<string>"

# Each segment of this many words has its own cursor, and all cursors advance in one vectorized step.
_WORDS_PER_CURSOR = 64


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Find where each document (`doc_id`, `text`) matches `window_words` consecutive words of a benchmark item.

    Words are sequences of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased.
    An item (`item_id`, `text`) shorter than the window must match in full. Adds these columns:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `contaminated`: whether the document has any match;
    - `spans`: contiguous matched ranges, as zero-based, end-exclusive word and character offsets;
    - `item_ids`: the IDs of the matched items, as distinct sorted strings.

    A benchmark larger than `bytes_per_pass` is processed in multiple passes, with the same result.
    Each pass scans the documents. Earlier passes materialize only their hits, which the final pass merges.

    Null texts and texts without words never match. An item with a null ID still matches but is omitted from
    `item_ids`, and items that share an ID are listed once. Duplicate documents are preserved, an empty benchmark
    flags nothing, and existing columns with the same name as an output column are replaced.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    indexes = (
        _BenchmarkIndex(items, window_words)
        for items in _iter_benchmark_batches(benchmark, bytes_per_pass)
    )
    index, prior_hit_dfs = next(indexes), []
    for next_index in indexes:
        prior_hit_dfs.append(
            materialize(_find_hits_by_text(documents, index), "benchmark-hits")
        )
        index = next_index

    output_cols = StructType.fromDDL(_CONTAMINATION_SCHEMA).names
    df = documents.select(
        struct(*other_columns(documents, output_cols)).alias("document")
    )
    prior_cols = _empty_match_columns()
    if prior_hit_dfs:
        agg_exprs = [flatten(collect_list(name)).alias(name) for name in prior_cols]
        hits_lookup = Lookup(
            union_batches(*prior_hit_dfs).groupBy("text_key").agg(*agg_exprs),
            ["text_key"],
        )
        keyed_df = df.select("document", "document.doc_id", _text_key("document.text"))
        df = hits_lookup.attach_to(keyed_df, "left", row_id="doc_id")
        prior_cols = {
            name: coalesce(name, default) for name, default in prior_cols.items()
        }
    findings = map_text_batches(
        index.findings,
        _CONTAMINATION_SCHEMA,
        col("document.text"),
        *prior_cols.values(),
    )
    return with_struct_fields(df, findings).select("document.*", *output_cols)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving the input columns."""
    nested_df = documents.select(struct("*").alias("document"), "doc_id", "text")
    return (
        find_contamination(nested_df, benchmark, window_words)
        .filter("NOT contaminated")
        .select("document.*")
    )


class WuManber:
    """A matcher for distinct, equal-length patterns, given as the rows of a symbol matrix."""

    def __init__(self, patterns: np.ndarray):
        self._patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._n_slots = np.uint64(max(2**12, 16 * len(patterns)))
        symbols = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.length

        max_shift = min(self.length - self._block + 1, 255)
        self._shifts = np.full(self._n_slots, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, ends - shift)] = shift

        keys = self._bucket_keys(symbols, ends)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match."""
        ends = self._possible_ends(symbols)
        keys = self._bucket_keys(symbols, ends)
        left = self._keys.searchsorted(keys)
        n_candidates = self._keys.searchsorted(keys, "right") - left
        starts = np.repeat(ends - self.length, n_candidates)
        pattern_ids = self._by_key[concat_ranges(left, n_candidates)]
        for offset in range(self.length):
            is_match = symbols[starts + offset] == self._patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Return the candidate end positions (exclusive) that the shift table cannot rule out."""
        cursors = np.arange(self.length, len(symbols) + 1, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(symbols) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _slots(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_preceding_symbols(symbols, ends, self._block) % self._n_slots

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys that sort by suffix bucket, then prefix hash, so large buckets can be binary searched."""
        prefix_hashes = _hash_preceding_symbols(
            symbols, ends - self._block, self.length - self._block
        )
        return (self._slots(symbols, ends) << np.uint64(32)) | (
            prefix_hashes >> np.uint64(32)
        )


class _WindowIndex:
    """An inverted index from benchmark windows of one length to the items containing them."""

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        item_indices: np.ndarray,
        length: int,
    ):
        windows = np.lib.stride_tricks.sliding_window_view(symbols, length)[starts]
        patterns, window_pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        self.matcher = WuManber(patterns)
        pattern_ids, self._items = _distinct_pairs(
            window_pattern_ids.ravel(), item_indices
        )
        self._offsets = lengths_to_offsets(np.bincount(pattern_ids))

    def items_of(
        self, rows: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (row, pattern) matches to distinct (row, item) pairs."""
        rows, pattern_ids = _distinct_pairs(rows, pattern_ids)
        starts = self._offsets[pattern_ids]
        n_items = self._offsets[pattern_ids + 1] - self._offsets[pattern_ids]
        return _distinct_pairs(
            np.repeat(rows, n_items), self._items[concat_ranges(starts, n_items)]
        )


class _BenchmarkIndex:
    """An index of benchmark items, with one matcher per window length so short items don't reduce shift distances."""

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self._item_ids = [item_id for item_id, _ in items]
        words = Words.of(
            Texts.of(pa.array([text for _, text in items], pa.large_binary())),
            ASCII_NON_ALPHANUMERIC,
        )
        self._vocabulary = words.spellings.unique()
        symbols = words.ids_in(self._vocabulary)
        n_words = np.diff(words.offsets)
        lengths = np.minimum(n_words, window_words)
        self._windows = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            n_windows = n_words[item_indices] - length + 1
            starts = concat_ranges(words.offsets[item_indices], n_windows)
            self._windows.append(
                _WindowIndex(
                    symbols, starts, np.repeat(item_indices, n_windows), length
                )
            )

    def findings(
        self, column: pa.Array, prior_spans: pa.ListArray, prior_item_ids: pa.ListArray
    ) -> pa.StructArray:
        texts = Texts.of(column)
        words = Words.of(texts, ASCII_NON_ALPHANUMERIC)
        symbols = words.ids_in(self._vocabulary)
        base_offsets = np.repeat(
            words.offsets[:-1], prior_spans.value_lengths().to_numpy()
        )
        starts = [base_offsets + prior_spans.flatten().field("start_word").to_numpy()]
        ends = [base_offsets + prior_spans.flatten().field("end_word").to_numpy()]
        item_ids = [set(ids) for ids in prior_item_ids.to_pylist()]

        for index in self._windows:
            match_starts, pattern_ids = index.matcher.search(symbols)
            rows = find_segment_indices(match_starts, words.offsets)
            within_row = match_starts + index.matcher.length <= words.offsets[rows + 1]
            starts.append(match_starts[within_row])
            ends.append(match_starts[within_row] + index.matcher.length)
            for row, item_idx in zip(
                *index.items_of(rows[within_row], pattern_ids[within_row]), strict=True
            ):
                item_ids[row].add(self._item_ids[item_idx])

        rows, starts, ends = _merge_intervals(
            np.concatenate(starts), np.concatenate(ends), words.offsets
        )
        spans = make_struct_array(
            start_word=starts - words.offsets[rows],
            end_word=ends - words.offsets[rows],
            start_char=texts.code_points_before(words.starts[starts], rows),
            end_char=texts.code_points_before(words.ends[ends - 1], rows),
        )
        n_hit = np.bincount(rows, ends - starts, len(column)).astype(np.int64)
        return make_struct_array(
            n_words=np.diff(words.offsets),
            n_hit=n_hit,
            contaminated=n_hit > 0,
            spans=lists_by_row(spans, rows, len(column)),
            item_ids=pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        )


def _empty_match_columns() -> dict[str, Column]:
    return {
        "spans": array().cast(_SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }


def _text_key(col_name: str) -> Column:
    return sha2(col(col_name).cast("string"), 256).alias("text_key")


def _find_hits_by_text(documents: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Run one search pass and return one row of hits per distinct contaminated text."""
    findings = map_text_batches(
        index.findings,
        _CONTAMINATION_SCHEMA,
        col("text"),
        *_empty_match_columns().values(),
    )
    contaminated_df = with_struct_fields(documents.select("text"), findings).filter(
        "contaminated"
    )
    return contaminated_df.select(_text_key("text"), *_empty_match_columns()).distinct()


def _iter_benchmark_batches(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield the items in at least one (possibly empty) batch. No batch exceeds `max_bytes` unless one item does."""
    items_df = benchmark.filter(isnotnull("text")).select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    batch, batch_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        if batch and batch_bytes + len(text) > max_bytes:
            yield batch
            batch, batch_bytes = [], 0
        batch.append((item_id, text))
        batch_bytes += len(text) + 1
    yield batch


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals within each row, and return their rows, starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    rows = find_segment_indices(starts, offsets)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return (
        rows[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )


def _hash_preceding_symbols(
    symbols: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    hashes = np.zeros(len(ends), np.uint64)
    for offset in range(length, 0, -1):
        hashes = mix64(hashes + symbols[ends - offset].astype(np.uint64))
    return hashes


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first.astype(np.int64) * 2**32 + second), 2**32)
