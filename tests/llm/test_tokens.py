import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from wakeline.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder

FRAGMENTS = [
    *"aZ9 \n\t\r\v.,'!-_é漢\u00a0\u2003\u0085\u3000\x1c\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "“",
]


def read_tokenizer_definition(filename=DEFAULT_TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_bytes()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_definition())


@settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        max_size=4,
    )
)
def test_splitting_into_fragments_preserves_token_ids(encoder, encode, texts):
    assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_sample_token_ids_match_reference_tokenizer(encoder, encode, sample_documents):
    texts = EDGE_CASE_TEXTS + [row["text"] for row in sample_documents]
    assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_encodes_invalid_utf8_as_replacement_characters(encode):
    # The text is corrupted on purpose.
    ids, _ = Encoder(read_tokenizer_definition()).encode(
        pa.array([b"one tw\xff three \xc3 four"])
    )
    assert ids.tolist() == encode("one tw\ufffd three \ufffd four")


def test_fragment_cache_eviction_preserves_token_ids(encode):
    small_cache_encoder = Encoder(read_tokenizer_definition(), max_bytes=500)
    for seed in range(5):
        assert encode_texts(small_cache_encoder, [generate_prose(seed, 300)]) == [
            encode(generate_prose(seed, 300))
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100)]
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_texts(Encoder(definition), texts) == expected
