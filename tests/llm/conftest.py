import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table of (doc_id, text) rows."""
    def make(rows):
        return spark.createDataFrame([(*r, "en", "web", 0) for r in rows],
                                     "doc_id long, text string, lang string, source string, "
                                     "n_chars long").repartition(3)
    return make
