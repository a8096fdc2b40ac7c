import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("TOKENIZER_DIR must name the folder that holds the tokenizer files")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from texts; ids count from 0. Two further columns clash with names that operators use."""

    def build(texts, start=0):
        rows = [(start + i, t, None if i % 3 else "en", f"src{i % 4}", None if t is None else len(t), i, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words int, key string")

    return build
