"""Odd rows that every operator must take. All texts here are made up for the tests."""

import pytest

ODD_TEXTS = [None, "", " \n\t ", "One.", "same words again here now " * 40, "same words again here now " * 40, "\n\n\n", "12 34 !!", "é ü 😀 \u2028 x" * 20,
             "long " * 60_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, tiny, repeated and very long texts; null fields; columns called like an operator's own."""
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 7) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id", "en", "s1", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
