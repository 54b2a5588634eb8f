"""Quality rules: counts per document and a decision list learned from labels.

The list is an ordered set of readable threshold conjunctions such as
``symbols_per_word > 0.8 AND mean_word_chars > 6``.  Sequential covering grows
one conjunction at a time on two thirds of the labelled rows, prunes it on the
rest, keeps it only if it is precise there, and goes on with the rows it does
not cover.  The result is one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.staging import bounded_sample, stage, words

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long, n_distinct_words long"

# What the learned conditions may test, from the counts above.
FEATURES = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "capitals_share": "n_capitals / word_chars",
    "distinct_share": "n_distinct_words / n_words",
}


def repeated_words(ids: np.ndarray, distinct: int) -> int:
    """Words inside any run of three words that occurs at least twice."""
    if len(ids) < 4:
        return 0
    pairs = ids[:-1] * distinct + ids[1:]
    if distinct >= 2_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[:-1] * distinct + ids[2:]
    order = np.argsort(triples, kind="stable")
    same = triples[order[1:]] == triples[order[:-1]]
    again = np.zeros(len(triples), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(ids), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of ``STATS`` for one whole text; null counts as empty."""
    text = text or ""
    found = words(text)
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in found), np.int64, len(found))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return (
        len(found),
        len(text) - sum(text.count(c) for c in BLANKS),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(ids, max(len(index), 1)),
        int(((raw >= 65) & (raw <= 90)).sum()),
        len(index),
    )


def text_stats(text: Column) -> Column:
    """Struct of ``STATS``.  Declared non-deterministic so that Spark computes it once per row."""

    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(t) for t in texts], columns=[c.split()[0] for c in STATS.split(", ")])

    return stats.asNondeterministic()(text)


def base_failed() -> Column:
    """Fixed checks: under 50 words, or over half the words in repeated runs of three."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.threshold if self.above else x[self.feature] <= self.threshold

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


def _covered(rule: list[Condition], x: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    for condition in rule:
        rows = rows & condition.holds(x)
    return rows


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, most_conditions: int) -> list[Condition]:
    """Add the condition of highest information gain until only bad rows are left or none helps."""
    rule: list[Condition] = []
    while len(rule) < most_conditions:
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        if not p or not n:
            break
        best, gain = None, 1e-9
        for feature, values in x.items():
            for threshold in np.unique(np.quantile(values[rows], np.linspace(0.01, 0.99, 99))):
                for above in (True, False):
                    inside = rows & (values > threshold if above else values <= threshold)
                    p1, n1 = (inside & bad).sum(), (inside & ~bad).sum()
                    if p1 and (g := p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n)))) > gain:
                        best, gain = Condition(feature, above, float(threshold)), g
        if best is None:
            break
        rule.append(best)
        rows = rows & best.holds(x)
    return rule


def learn_rules(
    sample: pd.DataFrame, min_precision: float = 0.9, min_rows: int = 5, most_conditions: int = 3, most_rules: int = 12
) -> list[list[Condition]]:
    """Ordered conjunctions that pick bad rows; ``sample`` has the features and a boolean ``bad``."""
    x = {f: sample[f].to_numpy(float) for f in FEATURES}
    bad = sample["bad"].to_numpy(bool)
    growing = np.random.default_rng(7).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most_rules and (left & growing & bad).sum() >= min_rows:
        rule = _grow(x, bad, left & growing, most_conditions)
        worth = []
        for size in range(1, len(rule) + 1):
            held = _covered(rule[:size], x, left & ~growing)
            p, n = (held & bad).sum(), (held & ~bad).sum()
            worth.append(((p + 1) / (p + n + 2), size, p / max(p + n, 1)))
        if not worth:
            break
        _, size, precision = max(worth, key=lambda w: (w[0], -w[1]))
        inside = _covered(rule[:size], x, left)
        if precision < min_precision or (inside & bad).sum() < min_rows:
            break
        rules.append(rule[:size])
        left &= ~inside
    return rules


def rejects(rules: list[list[Condition]]) -> Column:
    """The decision list as one ordered conditional: true where a rule rejects the row."""
    verdict = F
    for rule in rules:
        condition = rule[0].column()
        for other in rule[1:]:
            condition = condition & other.column()
        verdict = verdict.when(condition, F.lit(True))
    return verdict.otherwise(F.lit(False)) if rules else F.lit(False)


def fit_rules(stats: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> list[list[Condition]]:
    """Learn the list from labelled rows that pass the fixed checks, a sample of about ``most_rows`` if there are more.

    ``labels`` has ``doc_id, quality`` (1 good, 0 bad).  The sample is chosen by
    hash and ordered, so the same input gives the same rules.  Without bad rows
    the list is empty and rejects nothing.
    """
    marked = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("bad"))
    labelled = stage(stats.where(~base_failed()).join(marked, "doc_id"), "labelled-stats")
    sample = bounded_sample(labelled, "doc_id", most_rows, seed=7).orderBy("doc_id", "n_words", "word_chars", "bad")
    sample = sample.select("bad", *[F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()])
    return learn_rules(sample.toPandas())


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``."""
    stats = stage(docs.select("doc_id", text_stats(F.col("text")).alias("s")).select("doc_id", "s.*"), "text-stats")
    rules = fit_rules(stats, labels)
    return stats.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(rejects(rules), F.lit(False))
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the fixed checks and the learned list, with their columns."""
    stats = stage(docs.select("doc_id", text_stats(F.col("text")).alias("s")).select("doc_id", "s.*"), "text-stats")
    rules = fit_rules(stats, labels)
    judged = docs.select(F.struct(*docs.columns).alias("doc"), text_stats(F.col("text")).alias("s")).select("doc", "s.*")
    return judged.where(~base_failed() & ~F.coalesce(rejects(rules), F.lit(False))).select("doc.*")
