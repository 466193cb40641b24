"""Small invented documents that all corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, n_words int, score double"


def prose(seed: int, n: int, syllables: str = "an be co du el fi go hu") -> str:
    """Made-up words for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(syllables.split()) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty and long texts, ties, a repeated row, and columns whose names operators add themselves."""
    long = prose(1, 4000)
    texts = [prose(2, 80), prose(2, 80), prose(2, 80) + " more", None, "", " \t\n", "one", long, long[:-40], "été \U0001f600 99", "a " * 300]
    rows = [(i, t, "xx", 1, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
