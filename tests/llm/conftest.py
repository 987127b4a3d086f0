"""Small tables that the tests of the text operators share; all texts are made up."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " \n\t ", "word", "a " * 30000, "É ñ ́x <|endoftext|> Ǎ"]


@pytest.fixture(scope="session")
def write_text():
    """Makes reproducible sentences out of invented words."""
    def write(seed: int, words: int, vocabulary: int = 5000) -> str:
        chance = random.Random(seed)
        return " ".join(f"w{chance.randrange(vocabulary)}" for _ in range(words))
    return write


@pytest.fixture()
def odd_documents(spark):
    """Null, empty, blank, very long and repeated rows, with columns whose names operators use as well."""
    rows = [(k, text, "x", 1) for k, text in enumerate(ODD_TEXTS)] + [(None, "word", None, None), (3, "word", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int")
