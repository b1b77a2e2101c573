import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
