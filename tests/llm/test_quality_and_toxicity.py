"""Learned filters: exact counts, and accuracy on rows that were not learned from."""

from __future__ import annotations

import itertools
import random
import re
import time

import pytest

from civicflow.llm import quality_rules, toxicity
from tests.llm.samples import DOCUMENTS, documents, odd_texts, prose


def plain_counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = list(zip(found, found[1:], found[2:]))
    repeated = {at + i for at, t in enumerate(triples) if triples.count(t) > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_counting():
    rng = random.Random(3)
    texts = [t for t in odd_texts() if len(t or "") < 5000]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "#$ ", "é\t", " "]) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    for text in texts:
        assert quality_rules.count_text(text)[:5] == plain_counts(text)


def labelled(spark, texts, column, bad):
    rows = [(i, int((i in bad) == (column == "toxic"))) for i in range(len(texts))] + [(10_000, 1), (None, 0), (3, None)]
    return spark.createDataFrame(rows, f"doc_id long, {column} int")


def test_learned_rules_reject_unseen_junk(spark):
    texts = odd_texts() + [" ".join(prose(s, 80)) for s in range(600)]
    bad = set(range(20, len(texts), 5))
    for i in bad:
        texts[i] = texts[i].replace(" ", " | ") if i % 2 else texts[i].replace(" ", "%% ")
    docs = documents(spark, texts)
    labels = labelled(spark, texts, "quality", bad).where("doc_id % 3 > 0 or doc_id is null")
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs, labels).collect()}
    ordinary = range(12, len(texts))
    assert {i for i in ordinary if not got[i].kept} == bad
    assert all(got[i].base_failed == (got[i].n_words < 50 or 2 * got[i].n_repeat_words > got[i].n_words) for i in got)
    kept = quality_rules.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in got if got[i].kept}


def test_no_labels_reject_nothing(spark):
    docs = documents(spark, [" ".join(prose(1, 60)), "short"])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.kept for r in quality_rules.judge_documents(docs, none).orderBy("doc_id").collect()] == [True, False]
    assert all(r.score < 0.01 for r in toxicity.score_documents(docs, none).collect())
    empty = spark.createDataFrame([], DOCUMENTS)
    assert quality_rules.judge_documents(empty, none).count() == toxicity.score_documents(empty, none).count() == 0


def test_unseen_toxic_texts_score_high(spark):
    # The insults are made up for the test.
    insults = ["blorgface", "snarkwit", "grubling", "mudhead"]
    texts = odd_texts() + [" ".join(prose(s, 60 + s % 200)) for s in range(900)]
    bad = set(range(14, len(texts), 6))
    for i in bad:
        words = texts[i].split()
        for at in (5, 9, 12):
            words[at] = random.Random(i + at).choice(insults) + random.Random(i * at).choice(["", "s", "ish"])
        texts[i] = " ".join(words)
    labels = labelled(spark, texts, "toxic", bad).where("doc_id % 4 <> 2 or doc_id is null")
    got = {r.doc_id: r for r in toxicity.score_documents(documents(spark, texts), labels).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got.values())
    unseen = [i for i in got if i % 4 == 2]
    assert {i for i in unseen if got[i].score >= 0.3} == {i for i in unseen if i in bad}
    first = got[14].passages[0]
    assert (first["first"], first["end"]) == (5, 13)


@pytest.mark.parametrize("seed", range(20))
def test_passages_are_the_maximal_ones(seed):
    """Against the definition: split at the best segment, again and again."""
    rng = random.Random(seed)
    weights = {"a": 1.0, "b": 0.35, "c": 0.0}
    found = rng.choices("abc", [1, 1, 12], k=60)
    values = [weights[w] or -toxicity.GAP for w in found]

    def best(lo, hi):
        choices = ((round(sum(values[i:j]), 9), i - j, i, j) for i, j in itertools.combinations(range(lo, hi + 1), 2))
        top, _, i, j = max(choices, default=(0, 0, 0, 0), key=lambda c: (c[0], c[1], -c[2]))
        return best(lo, i) + [(i, j, top)] + best(j, hi) if top > 0 else []

    got = [(a, b, round(s, 6)) for a, b, s in toxicity.passages(found, weights)]
    assert got == [(i, j, round(s, 6)) for i, j, s in best(0, len(found))]


def test_passage_search_takes_linear_time():
    """Ten times the words take about ten times as long, for texts that rise, fall and hover."""

    def seconds(words: int, toxic: float) -> float:
        found = random.Random(words).choices("ac", [toxic, 1 - toxic], k=words)
        start = time.process_time()
        toxicity.passages(found, {"a": 1.0, "c": 0.0})
        return time.process_time() - start

    for toxic in (0.1, 1 / 6, 0.3):
        assert seconds(1_000_000, toxic) < 40 * max(seconds(100_000, toxic), 0.01)
