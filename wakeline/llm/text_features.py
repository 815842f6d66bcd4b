"""Structural text features that are independent of language and topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from wakeline.llm.columnar import WHITE_SPACE, Texts, Words, mix64

# Ids use the low bits, with the text's row index in the high bits, so sorting keeps each text's words contiguous.
_ID_BITS = np.uint64(48)

_SENTENCE_ENDS = b".!?"

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops_and_commas": b".,",
    "exclamations_and_questions": b"!?",
    "symbols": b"#*$%&@^~=+_",
    "markup": b"|<>{}[]\\/",
}

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "words_ending_in_a_mark",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    "log_line_length",
    "repeated_lines",
    "lines_ending_a_sentence",
)


def text_features(column: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text (at most 65,536) and one column per entry in `FEATURES`.

    Except for the log features, values are fractions of the text's bytes, words or lines. Null or empty texts
    produce all zeros.
    """
    texts = Texts.of(column)
    words = Words.of(texts, WHITE_SPACE)
    lines = Words.of(texts, b"\r\n")
    word_lengths = words.ends - words.starts
    word_ids = _ids_within_text(words)
    features = {
        **{
            name: _fraction_per_text(texts.is_among(byte_set), texts.offsets)
            for name, byte_set in _BYTE_CLASSES.items()
        },
        "log_words": np.log1p(np.diff(words.offsets)),
        "log_word_length": np.log1p(_mean_per_text(word_lengths, words.offsets)),
        "short_words": _fraction_per_text(word_lengths <= 3, words.offsets),
        "long_words": _fraction_per_text(word_lengths >= 15, words.offsets),
        "words_ending_in_a_mark": _fraction_per_text(
            _ends_with_any(words, texts, string.punctuation.encode()), words.offsets
        ),
        "repeated_words": _fraction_per_text(
            _equals_previous(np.sort(word_ids)), words.offsets
        ),
        "doubled_words": _fraction_per_text(_equals_previous(word_ids), words.offsets),
        "repeated_triples": _fraction_per_text(
            _equals_previous(np.sort(_trigram_ids(word_ids))), words.offsets
        ),
        "log_line_length": np.log1p(
            _mean_per_text(lines.ends - lines.starts, lines.offsets)
        ),
        "repeated_lines": _fraction_per_text(
            _equals_previous(np.sort(_ids_within_text(lines))), lines.offsets
        ),
        "lines_ending_a_sentence": _fraction_per_text(
            _ends_with_any(lines, texts, _SENTENCE_ENDS), lines.offsets
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _ids_within_text(words: Words) -> np.ndarray:
    row_indices = np.repeat(
        np.arange(len(words.offsets) - 1, dtype=np.uint64), np.diff(words.offsets)
    )
    return (
        row_indices << _ID_BITS
    ) | words.spellings.dictionary_encode().indices.to_numpy().astype(np.uint64)


def _trigram_ids(word_ids: np.ndarray) -> np.ndarray:
    hashes = mix64(mix64(mix64(word_ids[:-2]) + word_ids[1:-1]) + word_ids[2:])
    return (word_ids[:-2] >> _ID_BITS << _ID_BITS) | (
        hashes >> (np.uint64(64) - _ID_BITS)
    )


def _equals_previous(ids: np.ndarray) -> np.ndarray:
    return np.concatenate([[False], ids[1:] == ids[:-1]])


def _ends_with_any(words: Words, texts: Texts, byte_set: bytes) -> np.ndarray:
    return Texts(texts.data[words.ends - 1], words.offsets).is_among(byte_set)


def _fraction_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(mask).searchsorted(offsets)) / np.maximum(
        np.diff(offsets), 1
    )


def _mean_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], values.cumsum()])[offsets]) / np.maximum(
        np.diff(offsets), 1
    )
