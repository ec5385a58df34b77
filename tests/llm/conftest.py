import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with columns whose names results also use."""
    def make(rows):
        full = [(i, t, "en", None, None, "mine", -1, True, "x") for i, t in rows]
        return spark.createDataFrame(full, SCHEMA + ", row string, size int, kept boolean, digest string")
    return make


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def odd_rows():
    """Null, empty and blank texts, repeated rows, a null id, and one very long text; made up for the tests."""
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (4, "one two"), (None, "one two"),
            (5, "very long " * 30_000), (6, "!?&<>"), (7, "Ünïcödé 漢字 \x1c end")]
