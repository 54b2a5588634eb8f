"""Source targets and Sainte-Laguë quotas against their textbook procedures."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civicflow.llm import mixing
from tests.llm.samples import DOCUMENTS, documents, odd_texts, prose


def plain_quotas(votes, seats):
    won = [0] * len(votes)
    for _ in range(seats):
        won[max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
    return won


def plain_targets(sizes, most=3):
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = {}
    while True:
        rest, open_ = sum(sizes.values()) - sum(full.values()), [s for s in sizes if s not in full]
        shares = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = [s for s in open_ if shares[s] > most * sizes[s]]
        if not over:
            return {**full, **shares}
        full |= {s: float(most * sizes[s]) for s in over}


@pytest.mark.parametrize("seed", range(4))
def test_quotas_match_seat_by_seat_award(spark, seed):
    rng = random.Random(seed)
    groups = {g: ([rng.choice([0, 1, rng.randint(1, 50), rng.randint(1, 5000)]) + 0.25 * (seed % 2) for _ in range(rng.randint(1, 25))], rng.randint(0, 300)) for g in range(6)}
    rows = [(g, i, float(v), s) for g, (votes, s) in groups.items() for i, v in enumerate(votes)]
    frame = spark.createDataFrame(rows, "g int, party int, votes double, seats long")
    got = {(r.g, r.party): r.quota for r in mixing.apportion(frame, ["g"], ["party"], "votes", "seats").collect()}
    for g, (votes, seats) in groups.items():
        expected = plain_quotas(votes, seats) if sum(votes) else [0] * len(votes)
        assert [got[g, i] for i in range(len(votes))] == expected


def test_targets_and_taken_words(spark):
    sizes = {"b": 4000, "a": 30, "Z": 9000, None: 700, "é": 2500, "empty": 0, "c": 11}
    rows, doc_id = [], 0
    for source, total in sizes.items():
        while total > 0 or source == "empty" and total == 0:
            part = min(total, random.Random(doc_id).randint(1, 300))
            rows.append((doc_id, source, part, doc_id % 3))
            doc_id, total = doc_id + 1, total - part if total else -1
    frame = spark.createDataFrame(rows, "doc_id long, source string, size long, text_hash long")
    mixed = mixing.mix(frame, mixing.source_targets(frame), shard_words=500)
    got = mixed.collect()
    expected = plain_targets(sizes)
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    for source, target in expected.items():
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(target) and own[0].source_size == sizes[source]
        assert abs(sum(r.taken for r in own) - target) <= 2 * mixing.BLOCK_WORDS
    again = mixing.mix(frame.repartition(7), mixing.source_targets(frame), shard_words=500).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mixed_documents_hold_the_taken_words(spark):
    texts = odd_texts() + [" ".join(prose(s, 90)) for s in range(30)]
    docs = documents(spark, texts, [["a", "b", None, "c"][i % 4] for i in range(len(texts))])
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    total = sum(len((t or "").encode().split()) for t in texts)
    assert abs(sum(len(r.text.encode().split()) for r in rows) - total) <= 100
    assert all(r.n_chars == len(r.text) and r.code == "y" for r in rows)
    for row in rows:
        whole, part = texts[row.doc_id].encode().split(), row.text.encode().split()
        assert part and part == whole[: len(part)]


def test_documents_without_ids_are_drawn_alike(spark):
    texts = [" ".join(prose(seed, 5 + seed % 400)) for seed in range(400)]
    # The second source is large, so that the first is taken at a fraction of its size.
    docs = documents(spark, texts, ["a" if i % 4 == 0 else "b" for i in range(400)]).withColumn("doc_id", F.lit(None).cast("long"))
    sizes = mixing.document_sizes(docs).cache()
    targets = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("target", F.col("source_size") / 2)
    taken = [r for r in mixing.mix(sizes, targets).collect() if r.taken]
    own = [r["size"] for r in sizes.collect()]
    assert abs(sum(r["size"] for r in taken) / len(taken) - sum(own) / len(own)) < 40
    assert max(r["size"] for r in taken) > 380


def test_empty_table(spark):
    assert mixing.mix_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0
