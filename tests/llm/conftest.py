"""Fixtures for the corpus tests."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cloudspend.llm.tokenizing import DEFAULT_TOKENIZER
from tests.explaining import written_plans


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    loaded_tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    loaded_tokenizer.encode_special_tokens = True
    return loaded_tokenizer


@pytest.fixture
def without_python() -> Iterator[None]:
    """Assert that the test writes DataFrames and that none of them runs Python on executors."""
    with written_plans() as plans:
        yield
    assert plans and not [
        plan for plan in plans if re.search("Python|Pandas|Arrow|RDD", plan)
    ]
