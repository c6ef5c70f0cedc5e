"""Tokenizer file fixtures for the corpus tests, with paths resolved from TOKENIZER_DIR."""

import pytest

from vaultwright.llm import queries


@pytest.fixture(scope="session")
def counting_model():
    return queries.resolve_tokenizer_path(queries.TOKEN_COUNT_MODEL_FILE)


@pytest.fixture(scope="session")
def byte_vocabulary():
    return queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def word_vocabulary():
    return queries.resolve_tokenizer_path(queries.WORD_BPE_FILE)
