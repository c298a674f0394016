import os

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents from (doc_id, text, lang, source) rows; all values are made up."""

    def make(rows, extra=""):
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string" + extra)

    return make


@pytest.fixture(scope="session")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
