"""Cached tokenization that matches the `tokenizers` library exactly but runs several times faster.

A byte-level BPE tokenizer pre-tokenizes text into words before merging bytes, and most words repeat. Texts are
therefore split at guaranteed pre-tokenizer boundaries, and only uncached fragments are passed to the library.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
from array import array
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from wakeline.llm.columnar import WHITE_SPACE, Texts, lengths_to_offsets, text_slices

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# Every call scans the whole fragment cache, so batches should be about this size to amortize the cost.
ENCODING_BATCH_BYTES = 2 * 2**20

_MAX_CACHE_BYTES = 24 * 2**20
_FRAGMENTS_PER_RUN = 64
_BYTES_PER_CALL = 2**12

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = string.punctuation.encode()
# Control characters, space, and the UTF-8 lead bytes of all non-ASCII whitespace.
_MAYBE_WHITE_SPACE = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


class TokenIds(NamedTuple):
    """Token ids for a batch of texts. The ids of text `i` are `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray

    def each_followed_by(self, end_id: int) -> TokenIds:
        return TokenIds(
            np.insert(self.ids, self.offsets[1:], end_id),
            self.offsets + np.arange(len(self.offsets)),
        )


class Tokenizer:
    """A tokenizer that is loaded once and broadcast, so executors do not need a local copy of the file.

    `path` defaults to `DEFAULT_TOKENIZER_FILE` under `$TOKENIZER_DIR`. `version` combines the file stem with a
    prefix of the file's SHA-256, so it changes whenever the token ids could change.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_bytes()
        self.version = f"{file.stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        self.n_ids = (
            max(tokenizers.Tokenizer.from_buffer(definition).get_vocab().values()) + 1
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each text without adding special tokens. Nulls are treated as empty strings."""
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)


class Encoder:
    """A per-process text encoder that caches up to `max_bytes` of fragments and their token ids."""

    def __init__(self, definition: bytes, max_bytes: int = _MAX_CACHE_BYTES):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(definition)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(definition)
        vocabulary = self._library.get_vocab()
        self._may_cut = _is_plain_byte_level(config, vocabulary)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, column: pa.Array) -> TokenIds:
        texts = Texts.of(column)
        if not self._may_cut:
            return self._ask_library(texts)
        is_boundary = self._safe_cuts(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        ids = self._ids_of(fragments.dictionary).take(fragments.indices)
        offsets = ids.offsets.to_numpy()[boundaries.searchsorted(texts.offsets)]
        pa.default_memory_pool().release_unused()
        return TokenIds(ids.values.to_numpy(), offsets.astype(np.int64))

    def _safe_cuts(self, texts: Texts) -> np.ndarray:
        """Return a mask of the byte offsets where the pre-tokenizer always splits, regardless of context."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        # Split off the last whitespace byte before a word. A space prefixes the word; other whitespace is its own fragment.
        is_last_whitespace = (
            texts.is_among(WHITE_SPACE)[:-1] & ~texts.is_among(_MAYBE_WHITE_SPACE)[1:]
        )
        is_boundary[:-2] = is_last_whitespace
        is_boundary[1:-1] |= is_last_whitespace & (texts.data[:-1] != ord(" "))
        is_boundary[1:-1] |= (
            texts.is_among(_ALPHANUMERIC)[:-1]
            & texts.is_among(_PUNCTUATION + WHITE_SPACE)[1:]
        )
        for token in self._added_tokens:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts.to_arrow(), rf"\Q{token}\E")
            ).to_pylist():
                is_boundary[texts.offsets[row] : texts.offsets[row + 1]] = False
        # The lookahead from a text's last byte reads into the next text, so it cannot establish a boundary.
        is_boundary[texts.offsets[texts.offsets > 0] - 1] = False
        return is_boundary

    def _ids_of(self, unique_fragments: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._known, unique_fragments)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._known) + np.arange(is_cache_miss.sum())
        uncached_fragments = unique_fragments.filter(is_cache_miss)
        self._known = pa.concat_arrays([self._known, uncached_fragments])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_fragments(Texts.of(uncached_fragments))]
        )
        ids = self._known_ids.take(cache_indices)
        while (
            len(self._known)
            and self._known.nbytes + self._known_ids.nbytes > self._max_bytes
        ):
            # Frequent fragments tend to be cached early, so evict the newest entries first.
            n_retained = len(self._known) * 3 // 4
            self._known, self._known_ids = (
                self._known[:n_retained],
                self._known_ids[:n_retained],
            )
        return ids

    def _encode_fragments(self, fragments: Texts) -> pa.ListArray:
        """Encode space-prefixed words in concatenated runs, which is twice as fast as encoding them individually.
        Their encoding is independent of the preceding text, and token byte lengths recover the fragment boundaries.
        """
        starts = fragments.offsets[:-1]
        is_word = np.append(~fragments.is_among(_MAYBE_WHITE_SPACE), False)[starts + 1]
        continues_run = (
            (fragments.data[starts] == ord(" "))
            & is_word
            & (np.diff(fragments.offsets) > 1)
        )
        continues_run[::_FRAGMENTS_PER_RUN] = False
        ids, _ = self._ask_library(
            fragments._replace(
                offsets=fragments.offsets[np.append(~continues_run, True)]
            )
        )
        token_starts = lengths_to_offsets(self._token_bytes[ids])
        offsets = token_starts.searchsorted(fragments.offsets)
        if token_starts[-1] != len(fragments.data):
            # Replacement characters for invalid UTF-8 shifted the offsets, so encode each fragment separately.
            ids, offsets = self._ask_library(fragments)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _ask_library(self, texts: Texts) -> TokenIds:
        column = texts.to_arrow()
        ids = array("I")
        lengths = []
        for row_slice in text_slices(column, _BYTES_PER_CALL):
            decoded = [
                data.decode(errors="replace") for data in column[row_slice].to_pylist()
            ]
            for encoding in self._library.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                lengths.append(len(encoding))
        return TokenIds(np.frombuffer(ids, np.uint32), lengths_to_offsets(lengths))


def _is_plain_byte_level(config: dict, vocabulary: dict[str, int]) -> bool:
    """Return whether the tokenizer uses the standard byte-level pre-tokenizer and preserves every input byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            config["model"].get(affix)
            for affix in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and vocabulary.keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and all(re.fullmatch("[!-~]+", token["content"]) for token in added_tokens)
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )
