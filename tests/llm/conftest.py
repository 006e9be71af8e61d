import os

import pytest
import tokenizers

from gleanery.llm.bpe import BpeTokenizer


@pytest.fixture(scope="session")
def load_tokenizer():
    """Return a function that loads a ``BpeTokenizer`` and the reference ``tokenizers.Tokenizer`` by filename."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    return lambda name: (
        BpeTokenizer.from_file(name),
        tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{name}"),
    )
