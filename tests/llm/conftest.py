"""Odd documents that every operator has to take. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, component string, digest_a int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in any column, empty and long texts, copies, and columns with clashing names."""
    base = prose(1, 120)
    near = " ".join([*base.split()[:-2], "other", "end"])
    texts = [
        base, near, base, prose(2, 60), "", None, "!!! ...", "one", "one", prose(3, 20_000), "x" * 50_000,
        prose(4, 40) + " " + " ".join(base.split()[:60]), "Ünï ΣΑΣ çé", "a\tb\nc",
    ]
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 7 == 6 else f"s{i % 3}", "c", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
