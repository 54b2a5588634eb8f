"""The whole pipeline on a made-up table with nulls, repeats, ties and a very long text."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
import numpy as np
from civicflow.llm import packing
from civicflow.session import new_workspace
from tests.llm.samples import DOCUMENTS, documents, odd_texts, prose


def tables(spark, texts, sources=None, ids=None):
    """A folder with ``documents`` and ``labels`` of the given texts."""
    root = new_workspace(spark, "pipeline-tables")
    docs = documents(spark, texts, sources)
    if ids:
        docs = spark.createDataFrame([(ids[r.doc_id], *r[1:]) for r in docs.collect()], DOCUMENTS)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i % 9 > 0), 0) for i in range(0, len(texts), 3)] + [(None, 1, None), (5, None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_all_stages_on_odd_rows(spark):
    shared = " ".join(prose(77, 70))
    clean = [" ".join(prose(seed, 60 + seed % 90)) for seed in range(100, 220)]
    long = " ".join(prose(5, 60_000))
    texts = [*odd_texts(), *clean, clean[0], clean[1] + " more", f"{clean[2]} {shared}", f"{clean[3]} {shared}", long, long, None]
    ids = [None if i % 11 == 0 else i for i in range(len(texts))]
    ids[-1] = ids[-2] = 40
    root = tables(spark, texts, [["a", "b", None][i % 3] for i in range(len(texts))], ids)
    pieces = corpus_pipeline.run(spark, root).collect()

    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        assert len(piece.ids) == 4 * piece.length
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    # The third source has the highest weight, so the mix takes all of its clean documents, whole or in part.
    ids_of = defaultdict(list)
    for piece in pieces:
        ids_of[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, "<u4")))
    first_clean = len(odd_texts())
    wanted = [ids[i] for i in range(first_clean, first_clean + len(clean)) if i % 3 == 2 and ids[i] not in (None, 40)]
    assert wanted and set(wanted) <= set(ids_of)
    assert sum(len(part) for parts in ids_of.values() for _, part in parts) > 60_000


def test_filters_keep_clean_documents_and_columns(spark):
    texts = [" ".join(prose(seed, 80)) for seed in range(300, 360)]
    texts += [texts[0], texts[1], "too short", None]
    root = tables(spark, texts)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage_ in corpus_pipeline.STAGES[:3]:
        kept = stage_(spark, docs, root)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert {r.doc_id for r in docs.collect()} == set(range(60))


def test_empty_table(spark):
    assert corpus_pipeline.run(spark, tables(spark, [])).count() == 0
