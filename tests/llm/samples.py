"""Small tables made up for the tests of the corpus operations."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, code string, _doc string, taken string"


def prose(seed: int, n: int) -> list[str]:
    """``n`` made-up words; another seed gives other text."""
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def documents(spark, texts, sources=None):
    """Documents with ids in order, and extra columns named like those that operations make."""
    rows = [
        (i, t, "en", sources[i] if sources else "a", len(t) if t is not None else None, "x", "y", "z", "w")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, other white space, repeats, ties and one very long text."""
    long = " ".join(prose(1, 30_000))
    return [None, "", " \n\t ", "one", "one", "Straße und mehr ÄÖ", "a b c", "A B C", "w " * 500, long, long, None]
