"""Grouping words that differ in one letter, with rare spellings led to common ones.

Words are compared in dense tiles: two matrices of padded code points give, for
every pair at once, how long the common beginning and the common ending are.
Together they reach the longer word's length minus one exactly if one inserted,
deleted or replaced letter separates the words.

One edit leaves at least one half of a word intact, so only words that share
their first or last half meet in a tile, and large groups are cut into blocks
that meet in pairs of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.staging import stage

# Runs of Latin letters, accented ones included.
LETTERS = "[A-Za-zÀ-ÿ]+"
# Words of one block; a tile compares two blocks.
BLOCK = 1024
# Cells that a tile compares at once.
CELLS = 1 << 24
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def word_counts(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` of each run of letters in ``text``, with A-Z in lower case.

    Keeps words of at least ``least_length`` letters that occur ``least_count``
    times or more in all texts together.  Null and empty texts have no words.
    """
    letters = re.compile(LETTERS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"]:
                if text:
                    found.update(letters.findall(text))
            long = [(word.translate(_LOWER), n) for word, n in found.items() if len(word) >= least_length]
            yield pd.DataFrame(long, columns=["word", "n"])

    counts = docs.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _padded(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, zero behind its end."""
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)


def single_edits(left: list[str], right: list[str], width: int) -> np.ndarray:
    """Which pairs differ by one letter, for words of ``width`` letters or one less.

    Pairs of two shorter words are left out, as ``width`` is the longer word's length.
    """
    ahead = _padded(left, width), _padded(right, width)
    behind = _padded([w[::-1] for w in left], width), _padded([w[::-1] for w in right], width)
    full = np.array([len(w) == width for w in left])[:, None] | np.array([len(w) == width for w in right])
    near = np.zeros((len(left), len(right)), bool)
    step = max(1, CELLS // (len(right) * width))
    for at in range(0, len(left), step):
        rows = slice(at, at + step)
        # The first difference is where the common part ends; equal words have none and give 0.
        common = sum((a[rows, None] == b).argmin(axis=2) for a, b in (ahead, behind))
        near[rows] = common >= width - 1
    return near & full


def _tile(words: list[str], counts: list[int], blocks: list[int], width: int, ending: bool) -> Iterator[tuple[str, int, int, str]]:
    """``word, near words, n of the best, best`` for the words of one tile that have near ones."""
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    low, high = min(blocks), max(blocks)
    left, right = [i for i in order if blocks[i] == low], [i for i in order if blocks[i] == high]
    names = [words[i] for i in left], [words[i] for i in right]
    near = single_edits(*names, width)
    # Words that share both halves meet twice; only the tile of their first half counts them.
    halves = [np.array([word[: width // 2] for word in side]) for side in names]
    near &= (halves[0][:, None] == halves[1]) != ending
    for mine, others, table in ((left, right, near), (right, left, near.T))[: 1 + (low != high)]:
        for i in np.flatnonzero(table.any(axis=1)):
            best = others[int(table[i].argmax())]
            yield words[mine[i]], int(table[i].sum()), counts[best], words[best]


def near_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word, n_near, best`` for each of ``words`` (word, n, all different) that has near words.

    ``n_near`` counts the words one letter away; ``best`` holds the most frequent
    of them as ``rank`` (its ``n``, negative) and ``word``, the smallest among equals.
    """

    def half(width: Column, ending: bool) -> Column:
        size = F.floor(width / 2).cast("int")
        part = F.right("word", size) if ending else F.left("word", size)
        return F.struct(width.alias("width"), F.lit(ending).alias("ending"), F.xxhash64(part).alias("half"))

    length = F.length("word")
    halves = F.array(*[half(width, ending) for width in (length, length + 1) for ending in (False, True)])
    keyed = words.select("word", "n", F.explode(halves).alias("key"))
    crowds = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    crowds = crowds.select("key", F.ceil(F.col("members") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    tiles = (
        keyed.join(crowds, "key")
        .select("key", "word", "n", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"), F.collect_list("own").alias("blocks"))
        .where((F.size("words") > 1) & ((F.col("low") == F.col("high")) | (F.array_min("blocks") < F.array_max("blocks"))))
        .select("words", "counts", "blocks", "key.width", "key.ending")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [row for tile in batch.itertuples(index=False) for row in _tile(*map(list, tile[:3]), *tile[3:])]
            yield pd.DataFrame(found, columns=["word", "n_near", "best_n", "best"])

    partial = tiles.mapInPandas(compare, "word string, n_near long, best_n long, best string")
    best = F.struct((-F.col("best_n")).alias("rank"), F.col("best").alias("word"))
    return partial.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (word, form): where following forms ends.

    Every round doubles the steps taken, so chains of any length need few rounds.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not roots.join(further, "root", "left_semi").take(1):
            return roots
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_spellings(words: DataFrame, factor: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for ``words`` (word, n).

    A word's ``form`` is its most frequent near word, the smallest by code point
    among equals, if that is at least ``factor`` times as frequent, else null.
    ``root`` is where following forms ends: the word itself if it has none.
    ``n_near`` counts the words one letter away.  Each word must occur once with a
    positive ``n``; an empty table gives no rows.
    """
    words = stage(words.select("word", "n"), "spelling-words")
    common = -F.col("best.rank") >= factor * F.col("n")
    formed = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.word")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n"),
    )
    formed = stage(formed, "spelling-forms")
    roots = _roots(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
