import os

import pytest

from tests.llm.corpora import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce the block size so that a few kilobytes of text span multiple blocks."""
    monkeypatch.setattr("lastro.llm.corpus.BLOCK_BYTES", 2000)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
