import os
from pathlib import Path

import pytest
import tokenizers

from tests.support import read_table_rows
from wakeline.llm.tokens import DEFAULT_TOKENIZER_FILE, Tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a function that encodes a text to token ids using the `tokenizers` library directly."""
    hf_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return read_table_rows(sample_dir, "documents")
