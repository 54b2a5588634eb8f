"""Removal of repeated passages against looking up every window."""

from __future__ import annotations

import hashlib
import random
import re

from civicflow.llm import passage_dedup
from tests.llm.samples import DOCUMENTS, documents, odd_texts, prose


def plain_removal(texts, window):
    found = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) for t in texts]
    first = {}
    for i, words in enumerate(found):
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at : at + window]), i)
    out = []
    for i, words in enumerate(found):
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        left = b" ".join(w for at, w in enumerate(words) if at not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(left).hexdigest()))
    return out


def mosaic(seed: int) -> list[str]:
    """Texts cut together from shared passages of all lengths, some overlapping, and own words."""
    rng, pool = random.Random(seed), [prose(s, 120) for s in range(6)]
    texts = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage, start = rng.choice(pool), rng.randint(0, 80)
            parts += passage[start : start + rng.randint(5, 100)]
            parts += prose(1000 * seed + 10 * i + len(parts), rng.randint(0, 20))
        texts.append(" ".join(parts))
    return texts


def test_matches_every_window(spark):
    texts = odd_texts() + mosaic(1) + ["la " * 130, "la " * 140 + "end", " ".join(prose(3, 49)), " ".join(prose(3, 49))]
    got = passage_dedup.remove_repeated_passages(documents(spark, texts), with_text=False)
    assert sorted(tuple(r) for r in got.collect()) == plain_removal(texts, 50)


def test_other_window_lengths(spark):
    texts = mosaic(2)
    got = passage_dedup.remove_repeated_passages(documents(spark, texts), window=12, anchor=4, with_text=False)
    assert sorted(tuple(r) for r in got.collect()) == plain_removal(texts, 12)


def test_documents_keep_their_columns(spark):
    shared = " ".join(prose(4, 60))
    docs = documents(spark, [shared, f"new\n{shared} end", shared, None, "a  b\nc"])
    rows = {r.doc_id: r for r in passage_dedup.without_repeated_passages(docs).collect()}
    assert passage_dedup.without_repeated_passages(docs).columns == docs.columns
    assert {i: r.text for i, r in rows.items()} == {0: shared, 1: "new end", 3: None, 4: "a  b\nc"}
    assert rows[1].n_chars == 7 and rows[1].taken == "w"


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(prose(5, 70))
    rows = spark.createDataFrame([(None, text), (3, text), (3, text), (8, text)], "doc_id long, text string")
    got = passage_dedup.remove_repeated_passages(rows).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (3, 0), (3, 0), (8, 70)]


def test_texts_that_share_an_id_are_cut_on_their_own(spark):
    shared, own = " ".join(prose(6, 60)), " ".join(prose(7, 90))
    rows = spark.createDataFrame([(1, shared), (4, f"{shared} end"), (4, own)], "doc_id long, text string")
    left = passage_dedup.without_repeated_passages(rows).collect()
    assert sorted((r.doc_id, r.text) for r in left) == sorted([(1, shared), (4, "end"), (4, own)])


def test_empty_table(spark):
    assert passage_dedup.remove_repeated_passages(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_factors_name_their_source(spark):
    a, b, own = (prose(seed, 400) for seed in (1, 2, 3))
    texts = [a, b, own[:100] + a[50:350] + own[100:200] + b[:300], a[200:] + own[200:]]
    found, _ = passage_dedup.parse_documents(documents(spark, [" ".join(t) for t in texts]))
    covered = {}
    for f in found.collect():
        text, source, words_ = texts[f.doc_id], texts[f.source_id], f.windows + passage_dedup.WINDOW - 1
        assert f.source_id < f.doc_id
        assert text[f.start : f.start + words_] == source[f.source_start : f.source_start + words_]
        covered.setdefault((f.doc_id, f.source_id), []).append(words_)
    # One factor for each passage, but for the parts of blocks at its ends.
    assert set(covered) == {(2, 0), (2, 1), (3, 0)}
    assert all(len(sizes) == 1 for sizes in covered.values())
    assert covered[2, 0][0] > 200 and covered[2, 1][0] > 200 and covered[3, 0][0] > 100
