"""Toxicity scores from the highest-scoring passages of a text.

Words get the log-odds of standing in toxic against clean labelled texts, with
an informative Dirichlet prior that holds rare words back.  Word beginnings are
counted too, so inflected forms of a known word count.  A linear scan finds every
maximal-scoring passage of a text: toxic words add their log-odds, other words
cost a little.  Long clean texts reach some score by chance; the distribution of
such extreme values, fitted to clean texts, turns the best passage's score and
the text's length into a surprise, and a logistic curve turns that into a chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.staging import bounded_sample, seeded_hash, stage

LETTERS = re.compile(r"[^\W\d_]+")
# Cost of a word that is not toxic; passages bridge gaps worth less than their words.
GAP = 0.2
# Weight of the Dirichlet prior, in words.
PRIOR = 100.0
# How much evidence a word needs to count as toxic, in standard deviations; one of these is chosen.
STRICTNESS = (3.0, 4.0, 5.0, 6.0, 8.0)


def units(word: str) -> Iterator[str]:
    """The word and its beginnings of 8 down to 4 letters, which end in ``*``."""
    yield word
    for size in range(min(8, len(word) - 1), 3, -1):
        yield word[:size] + "*"


class _Weights(dict):
    """Log-odds by word, worked out at first sight; emptied when it holds a million words."""

    def __init__(self, known: dict[str, float]):
        self.known = known

    def __missing__(self, word: str) -> float:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = max(self.known.get(unit, 0.0) for unit in units(word))
        return value


def passages(found: list[str], weights: dict[str, float], gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages ``(first word, end, score)``, in text order.

    Each is the best choice of its surroundings: extending or cutting it lowers
    its score.  Only toxic words need work; words between them are one gap.  Time
    grows with the number of words: a search for a passage that starts from a lower
    total jumps over those already passed by.
    """
    # Of each candidate: first word, end, the total score before and after it, and
    # where the nearest earlier candidate that starts from a lower total stands.
    open_: list[tuple[int, int, float, float, int]] = []
    final: list[tuple[int, int, float]] = []
    total, last = 0.0, 0
    for at, word in enumerate(found):
        if not (weight := weights[word]):
            continue
        before = total - gap * (at - last)
        total, last = before + weight, at + 1
        first, left, place = at, before, len(open_) - 1
        while True:
            while place >= 0 and open_[place][2] >= left:
                place = open_[place][4]
            if place < 0 or open_[place][3] >= total:
                break
            first, _, left, _, lower = open_[place]
            del open_[place:]
            place = lower
        if place < 0:
            # Nothing later can reach back over this start.
            final += [(begin, end, right - start) for begin, end, start, right, _ in open_]
            open_.clear()
        open_.append((first, last, left, total, place))
    return final + [(begin, end, right - start) for begin, end, start, right, _ in open_]


@dataclass
class Model:
    """What scoring a text needs; small, as only words of the labelled sample are in it."""

    weights: dict[str, float] = field(default_factory=dict)
    scale: float = 1e-3
    intercept: float = -20.0
    slope: float = 0.0

    def surprise(self, score: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Minus the log of the chance that a clean text of this length scores so high; zero without a passage."""
        expected = self.scale * np.maximum(n_words, 1) * np.exp(-score)
        return np.where(score > 0, np.minimum(-np.log(np.maximum(-np.expm1(-expected), 1e-300)), 60.0), 0.0)

    def chance(self, score: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * self.surprise(score, n_words), -50, 50)))


def count_units(sample: DataFrame) -> DataFrame:
    """Texts per unit: ``unit, fit_1, fit_0, all_1, all_0``; ``sample`` has ``text, toxic, fits``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {(toxic, fits): Counter() for toxic in (0, 1) for fits in (False, True)}
            for text, toxic, fits in batch[["text", "toxic", "fits"]].itertuples(index=False):
                counts[toxic, fits].update({u for word in set(LETTERS.findall((text or "").lower())) for u in units(word)})
            for (toxic, fits), units_ in counts.items():
                yield pd.DataFrame({"unit": list(units_), "toxic": toxic, "fits": fits, "n": list(units_.values())})

    rows = sample.mapInPandas(count, "unit string, toxic int, fits boolean, n long")
    of = lambda toxic, condition: F.sum(F.when((F.col("toxic") == toxic) & condition, F.col("n")).otherwise(0))
    everything = F.lit(True)
    return rows.groupBy("unit").agg(
        of(1, F.col("fits")).alias("fit_1"), of(0, F.col("fits")).alias("fit_0"), of(1, everything).alias("all_1"), of(0, everything).alias("all_0")
    )


def log_odds(toxic: pd.Series, clean: pd.Series, toxic_texts: int, clean_texts: int) -> tuple[pd.Series, pd.Series]:
    """Log-odds ratio of each unit under the prior, and the evidence that it is not chance.

    The evidence is the root of the log-likelihood ratio against equal rates, which
    holds for units that no clean text has, where a standard error does not.
    """
    both, texts = toxic + clean, toxic_texts + clean_texts
    prior = PRIOR * both / texts
    odds = lambda n, of: np.log(np.maximum(n + prior, 1e-9) / np.maximum(of + PRIOR - n - prior, 0.5))
    gain = lambda n, of: n * np.log(np.maximum(n, 1e-9) * texts / np.maximum(both * of, 1))
    evidence = np.sqrt(np.maximum(2 * (gain(toxic, toxic_texts) + gain(clean, clean_texts)), 0))
    return odds(toxic, toxic_texts) - odds(clean, clean_texts), evidence


def _auc(score: np.ndarray, toxic: np.ndarray) -> float:
    ranks, positives = pd.Series(score).rank().to_numpy(), toxic.sum()
    return (ranks[toxic].sum() - positives * (positives + 1) / 2) / max(positives * (~toxic).sum(), 1)


def _calibrated(weights: dict[str, float], score: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> Model:
    """Fit the extreme-value tail to clean texts, then the logistic curve to all."""
    # Scores are log-likelihood ratios, for which the tail falls by e with each unit;
    # its height is the maximum-likelihood fit to the clean texts.
    clean, lengths = score[~toxic], np.maximum(n_words[~toxic], 1)
    model = Model(weights, len(clean) / float((lengths * np.exp(-clean)).sum()))
    x = np.column_stack((np.ones(len(score)), model.surprise(score, n_words)))
    beta = np.array([math.log((toxic.sum() + 1) / ((~toxic).sum() + 1)), 0.0])
    for _ in range(30):  # Newton steps with a slight pull to zero
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - chance) - 0.01 * beta
        beta = beta + np.linalg.solve((x.T * (chance * (1 - chance) + 1e-6)) @ x + 0.01 * np.eye(2), slope)
    model.intercept, model.slope = float(beta[0]), max(float(beta[1]), 0.0)
    return model


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Model:
    """Learn from labelled texts, a sample of about ``most_rows`` if there are more.

    ``labels`` has ``doc_id, toxic`` (1, 0 or null).  Equal texts count once.  Two
    thirds weigh the words; the rest chooses how strict to be and calibrates.
    Without toxic or clean labels every score is near zero.
    """
    usable = stage(labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct(), "toxic-labels")
    chosen = bounded_sample(usable, "doc_id", most_rows, seed=9)
    # The sample is bounded, so it can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    distinct = texts.groupBy(F.xxhash64("text").alias("same")).agg(F.min_by(F.struct("text", "toxic"), "doc_id").alias("r"))
    sample = stage(distinct.select("r.text", F.col("r.toxic").cast("int").alias("toxic"), (F.pmod(seeded_hash(3, "same"), F.lit(3)) > 0).alias("fits")), "toxic-sample")
    sizes = {(r["toxic"], r["fits"]): r["count"] for r in sample.groupBy("toxic", "fits").count().collect()}
    in_fit, in_all = [[sum(n for (t, f), n in sizes.items() if t == toxic and (f or not only)) for toxic in (1, 0)] for only in (True, False)]
    if not min(in_fit) or not min(in_all):
        return Model()

    # A unit seen in fewer toxic texts cannot pass the least strict test.
    counts = count_units(sample).where("all_1 >= 3 and all_1 * {1} > all_0 * {0}".format(*in_all)).toPandas()
    known = {}
    for part, totals in (("fit", in_fit), ("all", in_all)):
        odds, evidence = log_odds(counts[f"{part}_1"], counts[f"{part}_0"], *totals)
        known[part] = [dict(zip(counts["unit"][keep := (odds > 0) & (evidence > k)], odds[keep], strict=True)) for k in STRICTNESS]

    def try_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tried = [_Weights(weights) for weights in known["fit"]]
        for batch in batches:
            rows = []
            for text, toxic in batch[["text", "toxic"]].itertuples(index=False):
                found = LETTERS.findall((text or "").lower())
                rows.append((toxic, len(found), [max((s for _, _, s in passages(found, w)), default=0.0) for w in tried]))
            yield pd.DataFrame(rows, columns=["toxic", "n_words", "scores"])

    held_out = sample.where("not fits").mapInPandas(try_out, "toxic int, n_words long, scores array<double>").toPandas()
    toxic, scores = held_out["toxic"].to_numpy() == 1, np.array(held_out["scores"].tolist()).reshape(-1, len(STRICTNESS))
    best = max(range(len(STRICTNESS)), key=lambda i: (round(_auc(scores[:, i], toxic), 4), i))
    return _calibrated(known["all"][best], scores[:, best], held_out["n_words"].to_numpy(), toxic)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, passages`` per row of ``docs``.

    ``score`` is the chance from 0 to 1 that the whole text is toxic; ``passages``
    lists the significant ones as ``first`` word, ``end`` and ``score``, where words
    are runs of letters.  Null and empty texts have no passages and a low score.
    """
    model = fit(docs, labels)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = _Weights(model.weights)
        for batch in batches:
            sizes, tops, kept = [], [], []
            for text in batch["text"]:
                found = LETTERS.findall((text or "").lower())
                spans = passages(found, weights)
                significant = model.surprise(np.array([s for _, _, s in spans]), np.array(len(found))) > 3.0
                kept.append([{"first": a, "end": b, "score": s} for (a, b, s), yes in zip(spans, significant, strict=True) if yes])
                sizes.append(len(found))
                tops.append(max((s for _, _, s in spans), default=0.0))
            chance = model.chance(np.array(tops, float), np.array(sizes, float))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": chance, "passages": kept})

    return docs.select("doc_id", "text").mapInPandas(judge, "doc_id long, score double, passages array<struct<first:int,end:int,score:double>>")
