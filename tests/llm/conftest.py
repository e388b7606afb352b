import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from keelwatch.llm.byte_bpe import DEFAULT_TOKENIZER, TOKENIZER_DIR_ENV_VAR, ByteBpe
from tests.llm.corpus import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def tokenizer():
    return ByteBpe.load()


@pytest.fixture(scope="session")
def library(tokenizer):
    """The same tokenizer loaded with the ``tokenizers`` library, as a reference implementation."""
    return Tokenizer.from_file(
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER))
    )


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))
