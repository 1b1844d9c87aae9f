import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: (doc_id, text, score); ``score`` clashes with a name that operators use."""

    def make(rows):
        return spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int")

    return make
