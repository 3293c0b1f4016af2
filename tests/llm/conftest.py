"""Fixture for locating the public tokenizer files used in the tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json and word_bpe_49k.json",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
