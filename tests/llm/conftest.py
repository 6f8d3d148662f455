import os
from pathlib import Path

import pytest
import tokenizers

from songwire.llm.bpe import Tokenizer
from songwire.llm.queries import standard_tokenizer


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds word_bpe_49k.json")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return standard_tokenizer(str(tokenizer_dir))


@pytest.fixture(scope="session")
def library(tokenizer_dir) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
