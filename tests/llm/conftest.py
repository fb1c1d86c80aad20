"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, score string, kept int"
WORDS = "ash birch cedar dune elm fern grove heath iris juniper kelp larch moss nettle oak pine".split()


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts; repeated and null ids; extra columns."""
    texts = [(1, prose(1)), (2, prose(1).upper()), (3, None), (4, ""), (5, " \t\n"), (6, "x" * 200_000),
             (7, prose(7, 30_000)), (8, prose(8)), (8, prose(8)), (None, prose(9)), (None, prose(9)),
             (10, "é😀 中文\x00"), (11, prose(8) + " end"), (12, "one\ntwo\none\n\none")]
    rows = [(i, t, "en" if t else None, None if i == 4 else "s1", "x", 0) for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
