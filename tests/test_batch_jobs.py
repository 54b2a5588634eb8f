"""Batch jobs over the extracts agree with plain-Python versions on the odd tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from civicflow import jobs
from civicflow.plans import suite
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS
from civicflow.session import new_workspace
from civicflow.sources import tables
from civicflow.sources.snapshots import SnapshotTable
from tests import bruteforce as bf
from tests.oracle import _norm

FOLDER = "odd"


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _stored(root, spec):
    return [tuple(r[c] for c in spec.names)
            for r in pq.read_table(f"{root}/{spec.name}.parquet").to_pylist()]


def _parsed(root, spec):
    t = pq.read_table(f"{root}/{spec.extract_table}.parquet").to_pylist()
    return bf.parse_extract(
        [(r["file_name"], r["delivered_at"], r["record_no"], r["record"]) for r in t], spec)


def _batch(root, spec):
    parsed = _parsed(root, spec)
    ok = bf.accepted_files(parsed)
    return [tuple(p["values"]) for p in parsed if p["file_name"] in ok]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/{FOLDER}"


def _key(spec, row):
    return tuple(row[spec.names.index(k)] for k in spec.key)


def test_batch_merges(spark, root):
    spec = SERVICE_REQUESTS
    stored, batch = _stored(root, spec), _batch(root, spec)
    src = spec.names.index("case_source")
    winners = {}
    for r in batch:
        k = _key(spec, r)
        if all(v is not None for v in k):
            winners.setdefault(k, []).append(r)
    best = {k: bf.max_row([tuple(v for i, v in enumerate(r) if i != src) for r in rs])
            for k, rs in winners.items()}
    matched = False
    updated = []
    for r in stored:
        k = _key(spec, r)
        if all(v is not None for v in k) and k in best:
            matched = True
            w = iter(best[k])
            r = tuple(v if i == src else next(w) for i, v in enumerate(r))
        updated.append(r)
    appended = [tuple(None if i == src else v for i, v in enumerate(r)) for r in batch]
    assert _bag(jobs.update_matched(spark, root).collect()) == _bag(updated)
    assert _bag(jobs.insert_if_no_match(spark, root).collect()) == _bag(
        stored + ([] if matched else appended))
    assert _bag(jobs.upsert_gated(spark, root).collect()) == _bag(
        updated + ([] if matched else appended))
    keys = {_key(spec, r) for r in batch}
    assert _bag(jobs.upsert_merge(spark, root).collect()) == _bag(
        [r for r in stored if _key(spec, r) not in keys] + batch)


def test_change_summary(spark, root):
    expected = set()
    for spec in (SERVICE_REQUESTS, TRAFFIC_ACCIDENTS):
        parsed = _parsed(root, spec)
        files = bf.accepted_files(parsed)
        table = _stored(root, spec)
        for f in sorted(files, key=lambda f: (files[f], f)):
            rows = [tuple(p["values"]) for p in parsed if p["file_name"] == f]
            keys = {_key(spec, r) for r in rows}
            present = Counter(_key(spec, r) for r in table)
            new = sum(1 for k in keys if present[k] == 0)
            removed = sum(present[k] for k in keys)
            expected.add((spec.name, f, new, len(keys) - new, removed, len(rows)))
            table = [r for r in table if _key(spec, r) not in keys] + rows
    got = {tuple(r) for r in jobs.extract_change_summary(spark, root).collect()}
    assert got == expected


def test_late_records_and_composite_keys(spark, root):
    expected = set()
    for spec, event in ((SERVICE_REQUESTS, "case_created_dttm"), (TRAFFIC_ACCIDENTS, "reported_date")):
        parsed = _parsed(root, spec)
        ok = bf.accepted_files(parsed)
        i = spec.names.index(event)
        for f, delivered in ok.items():
            recs = [p["values"][i] for p in parsed if p["file_name"] == f]
            late = [(delivered - t).total_seconds() / 86400 for t in recs if t is not None]
            expected.add((spec.name, f, len(recs), sum(1 for x in late if x > 7),
                          _norm(max(late)) if late else None))
    got = {tuple(_norm(v) for v in r) for r in jobs.late_arriving_records(spark, root).collect()}
    assert got == expected

    spec = TRAFFIC_ACCIDENTS
    stored = Counter(_key(spec, r) for r in _stored(root, spec) if None not in _key(spec, r))
    batch = Counter(_key(spec, r) for r in _batch(root, spec) if None not in _key(spec, r))
    want = {(*k, stored[k], batch[k]) for k in stored if k in batch}
    got = {tuple(r) for r in jobs.join_composite_key(spark, root).collect()}
    assert got == want


def test_report_suite_keeps_bad_records_of_rejected_files(spark, data_dir):
    root = f"{data_dir}/odd"
    ws = new_workspace(spark, "suite-test")
    stores = [SnapshotTable(spark, f"{ws}/{name}") for name in ("requests", "accidents", "quarantine")]
    extracts_ = tables.request_extract(spark, root), tables.accident_extract(spark, root)
    counts = suite.run_report_suite(*stores[:2], *extracts_, f"{ws}/reports", quarantine=stores[2])
    assert counts.count() == 10
    kept = stores[2].read(1).unionByName(stores[2].read(2))
    want = jobs.quarantine_bad_records(spark, root)
    names = ["source", "file_name", "record_no", "column_name", "reason"]
    assert kept.count() == want.count() > 0
    assert kept.select(names).exceptAll(want.select(names)).count() == 0
