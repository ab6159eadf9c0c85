from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from leadloom.llm import plans


@pytest.fixture(scope="session")
def tokenizer_path():
    return plans.resolve_tokenizer_path(plans.BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a function that encodes text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
