"""Detection of license statements anywhere in a text, including reflowed or slightly reworded ones.

Each text is split into sliding windows with 50% overlap, sized to the templates. MinHash LSH retrieves
candidate templates for each window, which are verified by exact shingle containment. The containment threshold
implies a minimum Jaccard similarity, and the number of bands is chosen to bound the miss rate at that similarity.

The index is serialized with the tasks, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array, struct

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
from wakeline.llm.frames import with_struct_fields
from wakeline.llm.license_templates import Template, standard_templates

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MAX_MISS_RATE = 1e-6

# Maximum length of a match relative to its template, allowing for inserted names and list markers.
MATCH_SPAN_RATIO = 1.25

# Limits the index size per task, and keeps the vocabulary small enough for collision-free shingle IDs.
MAX_TEMPLATE_WORDS = 1_000_000

_ROWS_PER_BAND = 2
_HASH_BATCH_SIZE = 2**18

_MATCH_TYPE = "struct<license: string, template: bigint, containment: double, start_char: bigint, end_char: bigint>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_containment: float = MIN_CONTAINMENT,
    max_miss_rate: float = MAX_MISS_RATE,
) -> DataFrame:
    """Add or replace the columns `licenses` (distinct sorted licenses detected in `text`) and `matches`.

    A template matches a span at most 25% longer than itself that contains at least `min_containment` of its distinct
    three-word shingles. ASCII case, punctuation and whitespace are ignored. The false negative probability is
    below `max_miss_rate`, and only qualifying spans are reported. Each match includes the `license`, the
    `template` index, the `containment`, and zero-based `start_char` and `end_char` (exclusive) offsets.

    Each template is reported at most once, at its best match, with ties going to the earliest. That match is dropped
    if it overlaps one with a higher score (matched minus missing shingles); equal scores are all kept. Null or empty
    texts have no matches. Rows are scanned independently, so IDs and duplicates have no effect. `templates` defaults
    to `standard_templates()`; a template with fewer than three words raises `ValueError`.
    """
    index = LicenseIndex(
        standard_templates() if templates is None else templates,
        min_containment,
        max_miss_rate,
    )
    matches = map_text_batches(index.scan, f"array<{_MATCH_TYPE}>", col("text"))
    scanned_df = with_struct_fields(
        documents.drop("licenses"), struct(matches.alias("matches"))
    )
    return scanned_df.withColumn(
        "licenses", sort_array(array_distinct("matches.license"))
    )


def compute_num_bands(similarity: float, max_miss_rate: float) -> int:
    """Return the number of LSH bands needed to stay within `max_miss_rate` at the given Jaccard similarity."""
    return math.ceil(
        math.log(max_miss_rate) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


class _Pattern(NamedTuple):
    """A template's distinct shingles, the number required for a match, and the maximum span in shingle positions."""

    shingles: frozenset[int]
    n_needed: int
    reach: int


class _Match(NamedTuple):
    row: int
    start_word: int
    end_word: int
    template: int
    n_found: int


class LicenseIndex:
    def __init__(
        self,
        templates: Sequence[Template],
        min_containment: float,
        max_miss_rate: float,
    ):
        if not (0 < min_containment <= 1 and 0 < max_miss_rate < 1):
            raise ValueError(
                "The containment and the miss rate must lie between 0 and 1."
            )
        texts = Texts.of(
            pa.array([template.text for template in templates], pa.large_string())
        )
        words = Words.of(texts, ASCII_NON_ALPHANUMERIC)
        lengths = np.diff(words.offsets) - SHINGLE_WORDS + 1
        if np.any(lengths < 1) or words.offsets[-1] > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates need {SHINGLE_WORDS} words each, and at most {MAX_TEMPLATE_WORDS} in all."
            )
        self._licenses = pa.array(
            [template.license for template in templates], pa.string()
        )
        self._vocabulary = words.spellings.unique()
        self._patterns: list[_Pattern] = []

        patterns_by_stride = defaultdict(dict)
        _, shingles = self._shingles(words)
        for template_id, (start, length) in enumerate(
            zip(lengths_to_offsets(lengths), lengths.tolist(), strict=False)
        ):
            shingle_set = frozenset(shingles[start : start + length].tolist())
            n_needed = math.ceil(round(min_containment * len(shingle_set), 9))
            self._patterns.append(
                pattern := _Pattern(
                    shingle_set, n_needed, math.ceil(MATCH_SPAN_RATIO * length)
                )
            )
            patterns_by_stride[2 ** math.ceil(math.log2(pattern.reach))][
                template_id
            ] = pattern
        self._tables = [
            _BandTable(patterns, stride, max_miss_rate)
            for stride, patterns in patterns_by_stride.items()
        ]

    def scan(self, column: pa.Array) -> pa.ListArray:
        texts = Texts.of(column)
        words = Words.of(texts, ASCII_NON_ALPHANUMERIC)
        positions, shingles = self._shingles(words)
        matches_by_row = defaultdict(list)
        for table in self._tables:
            for row, template_id, window in table.candidates(
                positions, shingles, words.offsets
            ):
                if match := self._verify(row, template_id, window):
                    matches_by_row[row].append(match)

        matches = sorted(
            match
            for row_matches in matches_by_row.values()
            for match in self._unbeaten(row_matches)
        )
        rows, starts, ends, template_ids, n_found = (
            np.array(matches, np.int64).reshape(-1, len(_Match._fields)).T.copy()
        )
        match_structs = make_struct_array(
            license=self._licenses.take(template_ids),
            template=template_ids,
            containment=n_found
            / np.array([len(self._patterns[i].shingles) for i in template_ids]),
            start_char=texts.code_points_before(words.starts[starts], rows),
            end_char=texts.code_points_before(words.ends[ends - 1], rows),
        )
        return lists_by_row(match_structs, rows, len(column))

    def _shingles(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and collision-free ID of each shingle whose words are all in the template vocabulary."""
        ids = words.ids_in(self._vocabulary).astype(np.int64)
        base = len(self._vocabulary)
        positions = np.flatnonzero(ids < base)
        positions = positions[
            positions + SHINGLE_WORDS
            <= words.offsets[find_segment_indices(positions, words.offsets) + 1]
        ]
        for offset in range(1, SHINGLE_WORDS):
            positions = positions[ids[positions + offset] < base]
        return positions, sum(
            ids[positions + offset] * base**offset for offset in range(SHINGLE_WORDS)
        )

    def _verify(
        self, row: int, template_id: int, window: list[tuple[int, int]]
    ) -> _Match | None:
        """Return the span in `window` with the most distinct template shingles, or None if below the threshold."""
        pattern = self._patterns[template_id]
        hits = [
            (position, shingle)
            for position, shingle in window
            if shingle in pattern.shingles
        ]
        if len(hits) < pattern.n_needed:
            return None
        shingle_counts, right, n_found, best_span = Counter(), 0, 0, slice(0)
        for left, (start, left_shingle) in enumerate(hits):
            while right < len(hits) and hits[right][0] < start + pattern.reach:
                shingle_counts[hits[right][1]] += 1
                right += 1
            if len(shingle_counts) > n_found:
                n_found, best_span = len(shingle_counts), slice(left, right)
            shingle_counts[left_shingle] -= 1
            if not shingle_counts[left_shingle]:
                del shingle_counts[left_shingle]
        if n_found < pattern.n_needed:
            return None
        first_positions = {
            shingle: position for position, shingle in reversed(hits[best_span])
        }.values()
        return _Match(
            row,
            min(first_positions),
            max(first_positions) + SHINGLE_WORDS,
            template_id,
            n_found,
        )

    def _unbeaten(self, matches: list[_Match]) -> list[_Match]:
        """Keep each template's best match, unless it overlaps a higher-scoring one.

        Related licenses share most of their wording, so one statement can match several templates.
        """

        def score(match: _Match) -> int:
            return 2 * match.n_found - len(self._patterns[match.template].shingles)

        def suppresses(other: _Match, match: _Match) -> bool:
            overlaps = (
                other.start_word < match.end_word and match.start_word < other.end_word
            )
            return overlaps and score(other) > score(match)

        sorted_matches = sorted(
            matches, key=lambda match: (match.n_found, -match.start_word)
        )
        best_matches = {match.template: match for match in sorted_matches}.values()
        return [
            match
            for match in best_matches
            if not any(suppresses(other, match) for other in best_matches)
        ]


class _BandTable:
    """A MinHash LSH table for templates whose matches span at most `stride` positions.

    Windows are two strides wide and advance by one stride, so every match is fully contained in a window.
    """

    def __init__(
        self, patterns: dict[int, _Pattern], stride: int, max_miss_rate: float
    ):
        self._stride = stride
        self._n_needed = min(pattern.n_needed for pattern in patterns.values())
        min_similarity = min(
            pattern.n_needed / (2 * stride + len(pattern.shingles) - pattern.n_needed)
            for pattern in patterns.values()
        )
        n_bands = compute_num_bands(min_similarity, max_miss_rate)
        self._seeds = mix64(np.arange(n_bands * _ROWS_PER_BAND)).reshape(
            n_bands, _ROWS_PER_BAND, 1
        )

        shingles = np.array(
            [shingle for pattern in patterns.values() for shingle in pattern.shingles]
        )
        offsets = lengths_to_offsets(
            [len(pattern.shingles) for pattern in patterns.values()]
        )
        keys = np.concatenate(list(self._band_keys(shingles, offsets))).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._templates = np.tile(list(patterns), n_bands)[order]
        self._known = np.unique(shingles)

    def candidates(
        self, positions: np.ndarray, shingles: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """Yield (row, template index, window shingles) for each window and template that share a band key."""
        # Shingles absent from all templates do not affect containment, and dropping them only raises the similarity.
        is_known = np.isin(shingles, self._known)
        positions = positions[is_known]
        shingles = shingles[is_known]
        shingle_indices, offsets = self._windows(positions, text_offsets)
        if not len(shingle_indices):
            return
        collisions = set()
        for keys in self._band_keys(shingles[shingle_indices], offsets):
            left = self._keys.searchsorted(keys.ravel())
            n_templates = self._keys.searchsorted(keys.ravel(), "right") - left
            window_ids = np.repeat(np.arange(keys.size) % keys.shape[1], n_templates)
            collisions.update(
                np.unique(
                    window_ids * 2**32
                    + self._templates[concat_ranges(left, n_templates)]
                ).tolist()
            )

        entries = list(
            zip(
                positions[shingle_indices].tolist(),
                shingles[shingle_indices].tolist(),
                strict=True,
            )
        )
        rows = find_segment_indices(
            positions[shingle_indices[offsets[:-1]]], text_offsets
        ).tolist()
        for window_id, template_id in (divmod(pair, 2**32) for pair in collisions):
            yield rows[window_id], template_id, entries[
                offsets[window_id] : offsets[window_id + 1]
            ]

    def _windows(
        self, positions: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into `positions`, and window offsets, for the windows with enough shingles to match."""
        rows = find_segment_indices(positions, text_offsets)
        starts = np.unique(positions - (positions - text_offsets[rows]) % self._stride)
        ends = np.minimum(
            starts + 2 * self._stride,
            text_offsets[find_segment_indices(starts, text_offsets) + 1],
        )
        left = positions.searchsorted(starts)
        sizes = positions.searchsorted(ends) - left
        meets_minimum = sizes >= self._n_needed
        return concat_ranges(
            left[meets_minimum], sizes[meets_minimum]
        ), lengths_to_offsets(sizes[meets_minimum])

    def _band_keys(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield LSH keys in batches of bands, as arrays of shape (bands, shingle sets)."""
        hashes = mix64(shingles)
        batch_size = max(1, _HASH_BATCH_SIZE // (_ROWS_PER_BAND * len(shingles)))
        for band in range(0, len(self._seeds), batch_size):
            minhashes = np.minimum.reduceat(
                mix64(hashes ^ self._seeds[band : band + batch_size]),
                offsets[:-1],
                axis=2,
            )
            yield mix64(minhashes).sum(axis=1)
