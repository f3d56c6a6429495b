import os

import pytest
from tokenizers import Tokenizer

from reelmart.llm.tokenizing import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with the tokenizer files.", pytrace=False
        )
    return Vocabulary.load()


@pytest.fixture(scope="session")
def token_ids(vocabulary):
    """Return a function that computes reference token ids by passing a whole text directly to the tokenizer."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def small_batches(configure, many_partitions):
    """Make small test data span multiple Arrow batches and partitions."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
