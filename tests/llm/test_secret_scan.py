"""Secrets: positions against Python's regular expressions, and verdicts by ownership."""

from __future__ import annotations

import random
import re

from civicflow.llm import jobs
from civicflow.llm.secret_scan import KINDS, OPAQUE, find_secrets, list_spans
from tests.llm.samples import documents, odd_texts

# All credentials in this file are made up for the tests.
OWN = "k3" * 18
COPIED = "x9" * 18


def plain_spans(text: str | None) -> str:
    """Spans of the fixed kinds, found one by one."""
    found = []
    for number, kind in enumerate(KINDS):
        for match in re.finditer(kind.pattern, text or "", re.ASCII):
            if len(match[kind.group]) >= kind.least:
                found.append((match.start(), number, match.end()))
    return ",".join(f"{KINDS[number].name}:{start}:{end}" for start, number, end in sorted(found))


def scrambled(seed: int, n: int) -> str:
    """Made-up text of pieces that nearly or fully form credentials."""
    rng = random.Random(seed)
    parts = ["token", "Secret", "api_key", "APIKEY", "password", "=", ":", " ", "  ", '"', "'", "abc", "0f" * 12, "0f" * 30, "AKIA", "AKIA" + "Q7" * 8,
             "ß", "𝄞", "\n", "\t", "passwd", "x" * 6, "ſ", "K", "-_./+", "é"]
    return "".join(rng.choice(parts) for _ in range(n))


def test_spans_equal_those_found_one_by_one(spark):
    texts = [*odd_texts(), *[scrambled(seed, 60) for seed in range(150)], scrambled(1, 30_000), "token=ab", "secret:token:abcdef", "TOKEN = 'abcdef'"]
    found = list_spans(*find_secrets(documents(spark, texts)))
    got = {row.doc_id: row for row in found.collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        spans = plain_spans(text)
        assert got[doc_id].base_spans == spans
        assert (got[doc_id].n_assign, got[doc_id].n_access, got[doc_id].n_hex) == tuple(spans.count(f"{kind.name}:") for kind in KINDS)


def test_copied_values_are_examples_and_owned_ones_live(spark):
    texts = [f"see {COPIED} here", f"see {COPIED} there", f"mine {OWN}", f"mine too {OWN}", f"token={COPIED}"]
    rows, secrets = find_secrets(documents(spark, texts, sources=["a", "b", "c", "c", None]))
    got = {(row.row, row.kind, row.repositories, row.owners, row.live) for row in secrets.collect()}
    number = {row.doc_id: row.row for row in rows.collect()}
    assert got == {
        (number[2], len(KINDS), 2, 1, True),
        (number[3], len(KINDS), 2, 1, True),
        (number[4], 0, 3, 3, False),
    }
    spans = {row.doc_id: row.spans for row in list_spans(rows, secrets).collect()}
    assert spans == {0: "", 1: "", 2: f"{OPAQUE.name}:5:41", 3: f"{OPAQUE.name}:9:45", 4: "assign:0:42"}


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [f"mine {OWN}", None])
    rows, secrets = find_secrets(docs.union(docs))
    assert rows.count() == 4
    assert [(row.owners, row.repositories) for row in secrets.collect()] == [(1, 1), (1, 1)]
    assert list_spans(*find_secrets(docs.limit(0))).count() == 0


def test_job_covers_every_document(spark, data_dir):
    root = f"{data_dir}/odd"
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = jobs.secret_spans(spark, root).collect()
    assert {row.doc_id for row in got} == set(texts)
    assert all((row.n_assign + row.n_access + row.n_hex > 0) == bool(plain_spans(texts[row.doc_id])) for row in got)
