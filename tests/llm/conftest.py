"""Invented rows that every corpus operator must take."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, size string, target int, word string, row long"


def as_docs(spark, texts, source="a", start=0):
    """Documents with the given texts and columns whose names operators also use inside."""
    rows = [(start + i, t, "en", source, "big", 3, "w", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture
def odd_docs(spark):
    """Null and empty texts, a very long one, equal texts, a repeated row, null sources and languages."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    long = " ".join(words[(i * i + i // 7) % 12] + str(i % 97) for i in range(30_000))
    rows = [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (4, long, "en", "b"), (5, "x", "en", None),
        (6, "same words here for both of them", "en", "b"), (7, "same words here for both of them", "en", "c"),
        (8, "ünï — 日本語 <|endoftext|> 'll   don't\n\n12345", None, "c"), (8, "ünï — 日本語 <|endoftext|> 'll   don't\n\n12345", None, "c"),
        (-9, "one\x00two\x1fthree\x85four five　six", "de", "a"),
    ]
    return spark.createDataFrame([(*r, "big", 3, "w", 5) for r in rows], COLUMNS)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
