"""Packed sequences: every token once, no overlaps, little padding."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from civicflow.llm import packing
from tests.llm.samples import DOCUMENTS, documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_pieces_hold_every_token_once(spark, tokenizer):
    texts = odd_texts() + ["<|endoftext|> it's <|endoftext|><|endoftext|>x <|end  12\r\n 3 ¿?", "あ\U0001f600 x"] + [" ".join(prose(s, 300)) for s in range(20)]
    docs = documents(spark, texts)
    rows = packing.pack_documents(docs, with_ids=True).collect()
    sequences = {}
    for row in rows:
        assert zlib.crc32(row.ids) == row.ids_crc32 and len(row.ids) == 4 * row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048
    for doc_id, text in enumerate(texts):
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_best_filling_is_the_best_subset():
    rng = random.Random(1)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(0, 9))]
        left = {n: lengths.count(n) for n in sorted(set(lengths), reverse=True)}
        gap = rng.randint(0, 60)
        filling = packing.best_filling(left, gap)
        best = max(sum(c) for k in range(len(lengths) + 1) for c in itertools.combinations(lengths, k) if sum(c) <= gap)
        assert sum(n * c for n, c in filling.items()) == best
        assert all(c <= left[n] for n, c in filling.items())


def test_little_padding():
    lengths = np.random.default_rng(3).integers(1, 2049, 5000)
    window, offset = packing.fill_windows(lengths, 2048)
    filled = np.bincount(window, lengths)
    assert filled.max() <= 2048 and filled.sum() == lengths.sum()
    assert len(filled) * 2048 < 1.005 * lengths.sum()
    for number in range(0, len(filled), 97):
        own = np.flatnonzero(window == number)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]]


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0
