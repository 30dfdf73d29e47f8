"""Small documents made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, seed string, size string"


def words(rng: random.Random, n: int) -> str:
    """Invented words."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """NULLs in every column, empty, blank and very long texts, copies and a repeated row.

    The columns ``seed`` and ``size`` clash with names the operators use inside.
    """
    rng = random.Random(5)
    shared = words(rng, 70)
    texts = [None, "", "  \n ", "1234 !!", "word", shared, shared, words(rng, 30) + " " + shared,
             words(rng, 60_000), words(rng, 200), words(rng, 200)]
    rows = [(i, t, "en" if i % 2 else None, None if i % 4 == 0 else f"s{i % 3}", None, "x", None)
            for i, t in enumerate(texts)]
    return [*rows, rows[-1]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
