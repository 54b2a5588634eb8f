"""Spelling groups against a comparison of every pair of words."""

from __future__ import annotations

import random
from collections import Counter

from civicflow.llm.spelling import group_spellings, near_words, word_counts
from tests.llm.samples import documents, odd_texts


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts: dict[str, int], factor: int = 10) -> set[tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= factor * counts[word]:
            form[word] = best
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return rows


def made_up_words(seed: int, n: int) -> dict[str, int]:
    """Made-up words of few letters, many of them one edit apart, with ties and chains of counts."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(7, 9))) for _ in range(n)}
    return {word: rng.choice([2, 2, 3, 20, 30, 300, 4000]) for word in sorted(words)}


def table(spark, counts):
    return spark.createDataFrame(list(counts.items()), "word string, n long")


def test_groups_equal_a_comparison_of_all_pairs(spark):
    counts = made_up_words(1, 700) | {"z" * 40: 5, "z" * 41: 50, "z" * 42: 500}
    got = group_spellings(table(spark, counts)).collect()
    assert {tuple(row) for row in got} == plain_groups(counts)
    assert len(got) == len(counts)


def test_blocks_do_not_change_links(spark):
    counts = made_up_words(2, 500)
    words = table(spark, counts)
    assert {tuple(row) for row in near_words(words, block=16).collect()} == {tuple(row) for row in near_words(words).collect()}


def test_words_are_counted_over_all_texts(spark):
    texts = [*odd_texts(), "Häuserzeile HÄUSERZEILE häuserzeile, SEVENTH-seventh", "seventh once_only"]
    got = {row.word: row.n for row in word_counts(documents(spark, texts)).collect() if row.n < 500}
    # Only A-Z turn into small letters, so the word with a capital umlaut stands alone.
    assert (got["häuserzeile"], got["seventh"]) == (2, 3)
    assert "hÄuserzeile" not in got and "HÄUSERZEILE" not in got


def test_empty_table(spark):
    assert group_spellings(table(spark, {})).count() == 0


def test_counts_equal_plain_counting(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["abcdefgh", "Abcdefgh", "short", "éclairage", "x" * 300]) for _ in range(50)) for _ in range(20)]
    plain = Counter(word.lower() for text in texts for word in text.split() if len(word) >= 7)
    assert {row.word: row.n for row in word_counts(documents(spark, texts)).collect()} == dict(plain)
