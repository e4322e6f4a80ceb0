"""Small document tables that the tests build, with odd rows among them."""

from __future__ import annotations

import os

import pytest

# Made-up texts: prose, a repeated text, NULL, empty, blanks only, one word and a very long one.
TEXTS = [
    "The press runs warm today.\nIt ran cold before, and nobody knew why it did so.",
    "The press runs warm today.\nIt ran cold before, and nobody knew why it did so.",
    None,
    "",
    " \t\n ",
    "Überdruck",
    "one two three four five six " * 3000,
    "Released under the MIT License.\nThe rest of this text is about something else entirely.",
    "a b c d e f g a b c d e x y z a b c d e",
    "Line one has words.\nLine one has words.\n\nÄpfel & Birnen | 100% #1",
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with extra columns; the last one has no id."""
    rows = [(10 * k, text, *["extra"] * 3) for k, text in enumerate(TEXTS)] + [(None, "no id at all here", *[None] * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, bits string, label string, chosen string").repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.where("false")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")
