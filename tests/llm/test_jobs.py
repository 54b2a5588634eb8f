"""What the jobs add to their operations: which rows they ask for, and how they present results."""

from __future__ import annotations

import zlib

from civicflow.llm import jobs, simhash


def test_toxicity_holds_out_a_fixed_quarter(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = jobs.toxicity_scores(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in rows)


def test_every_fiftieth_vector_is_searched(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if r.embedding}
    whole = {i: [int(256 * x // 1) for x in v] for i, v in vectors.items() if all(x is not None and abs(x) < float("inf") for x in v)}
    got = {}
    for r in jobs.nearest_vectors(spark, root).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == {i for i in whole if i % 50 == 0}
    for query, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert [found[rank] for rank in range(1, 6)] == [(i, -s) for s, i in scores[:5]]


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = jobs.near_duplicate_groups(spark, root).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{simhash.fingerprint(t) % 2**64:016x}" for i, t in texts.items()}
    assert all(r.component_id <= r.doc_id for r in rows)
