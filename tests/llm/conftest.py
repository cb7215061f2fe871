import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]
