import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

# Extra columns whose names the operators use themselves.
COLUMNS = ("doc_id long, text string, row string, doc int, spans string, key int, print long, hash string, word string, "
           "n_chars long")


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: plain prose and odd ones."""
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "tu", "Sa") for b in ("n", "rre", "st", "li", "mo")]
    prose = [" ".join(pick.choice(words) for _ in range(pick.randint(60, 90))) + "." for _ in range(8)]
    return [*prose, prose[0], prose[0] + " End", None, "", " \n\t ", "one", "two words", "x" * 60_000, "a b " * 20_000,
            "İK Straße 漢字 😀 ▁ tail", "same line.\nsame line.\n\nsame line."]


@pytest.fixture
def docs(spark):
    """A table of texts, with ids unless given, and with columns of clashing names."""
    def build(texts, ids=None):
        rows = [(i, t, "r", 1, "s", 2, 3, "h", "w", len(t or "")) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, COLUMNS)
    return build
