"""Small documents made up for the tests: odd, long, repeated and empty ones."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and in River stone licence mit license Apache word été naïve 漢字 x1 a b c d e".split()


def invented(n: int, seed: int = 1) -> list[tuple[int | None, str | None]]:
    """Made-up documents with repeats, copies, odd white space, nulls and one long text."""
    rng = random.Random(seed)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(n):
        text = "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "\t ", ", "]) for _ in range(rng.choice([3, 30, 60, 200])))
        if i % 5 == 4:
            text = rows[rng.randrange(i)][1] or ""
        if i % 7 == 6:
            text = (rows[rng.randrange(i)][1] or "") + " " + text
        rows.append((i, text))
    rows += [(n, None), (n + 1, ""), (n + 2, " \n\t "), (n + 3, "one"), (n + 4, "long " * 30_000), (n + 5, "x" * 50_000), (None, "no id here at all")]
    return rows


@pytest.fixture(scope="session")
def rows():
    return invented(60)


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents, with extra columns named like results."""
    made = [(i, text, "src", -1.0, "x") for i, text in rows]
    return spark.createDataFrame(made, "doc_id long, text string, source string, score double, n_words string").repartition(3).cache()
