"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from learngain.llm.queries import TOKEN_RANKS, TOKENIZER
from learngain.llm.vocabulary import Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def ranks():
    return Vocabulary.load(resolve_tokenizer_path(TOKEN_RANKS))


@pytest.fixture(scope="session")
def library_encoding():
    """Return a reference encoder that tokenizes a full text with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)
