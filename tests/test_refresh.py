"""Refreshes and keyed merges agree with applying files one at a time."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from civicflow import jobs
from civicflow.operators import merge
from civicflow.plans import refresh
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS
from civicflow.sources import extracts
from civicflow.sources.snapshots import SnapshotTable
from civicflow.session import new_workspace
from tests import bruteforce as bf
from tests.oracle import _norm


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _stored(root, spec):
    t = pq.read_table(f"{root}/{spec.name}.parquet").to_pylist()
    return [tuple(r[c] for c in spec.names) for r in t]


def _parsed(root, spec):
    t = pq.read_table(f"{root}/{spec.extract_table}.parquet").to_pylist()
    return bf.parse_extract(
        [(r["file_name"], r["delivered_at"], r["record_no"], r["record"]) for r in t], spec)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mode", ["merge", "gated"])
@pytest.mark.parametrize("spec", [SERVICE_REQUESTS, TRAFFIC_ACCIDENTS], ids=lambda s: s.name)
def test_refresh_matches_file_by_file(spark, data_dir, folder, mode, spec):
    root = f"{data_dir}/{folder}"
    expected = _bag(bf.apply_files(_stored(root, spec), _parsed(root, spec), spec, mode))
    name = f"refresh_{spec.name}" + ("_gated" if mode == "gated" else "")
    df = getattr(jobs, name)(spark, root)
    assert df.columns == spec.names
    assert _bag(df.collect()) == expected


def test_refresh_restart_applies_no_file_twice(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    spec = SERVICE_REQUESTS
    stored = spark.read.parquet(f"{root}/{spec.name}.parquet")
    extract = spark.read.parquet(f"{root}/{spec.extract_table}.parquet")
    store = SnapshotTable(spark, new_workspace(spark, "restart"))
    first = refresh.run_refresh(store, extract, spec, mode="gated", initial=stored)
    rows_after_first = _bag(first.table.collect())
    second = refresh.run_refresh(store, extract, spec, mode="gated", initial=stored)
    assert first.applied_files.count() > 0 and second.applied_files.count() == 0
    assert second.version == first.version + 1
    assert _bag(second.table.collect()) == rows_after_first
    # An unfinished later snapshot is invisible to readers.
    spark.createDataFrame([], spec.nullable_schema).write.parquet(
        f"{store.location}/snapshot-{second.version + 1:08d}/_temporary")
    assert store.latest_version() == second.version


# Upsert cases on a two-column table: (key, value).
CASES = [
    ("first load", [], [(1, "a"), (2, "b")], [(1, "a"), (2, "b")], [(1, "a"), (2, "b")]),
    ("only new keys", [(1, "a")], [(3, "c")], [(1, "a"), (3, "c")], [(1, "a"), (3, "c")]),
    ("old and new keys", [(1, "a"), (2, "b")], [(2, "x"), (3, "c")], [(1, "a"), (2, "x")],
     [(1, "a"), (2, "x"), (3, "c")]),
    ("update to null", [(1, "a")], [(1, None)], [(1, None)], [(1, None)]),
    ("null key", [(None, "a")], [(None, "a")], [(None, "a"), (None, "a")], [(None, "a")]),
    ("duplicates first load", [], [(1, "a"), (1, "b")], [(1, "a"), (1, "b")], [(1, "a"), (1, "b")]),
    ("duplicates rerun", [(1, "a"), (1, "b")], [(1, "a"), (1, "b")], [(1, "b"), (1, "b")],
     [(1, "a"), (1, "b")]),
    ("duplicate targets", [(1, "a"), (1, "b")], [(1, "c")], [(1, "c"), (1, "c")], [(1, "c")]),
    ("empty batch", [(1, "a")], [], [(1, "a")], [(1, "a")]),
]


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_upsert_cases(spark, case):
    _, target, batch, gated, merged = case
    schema = "k int, v string"
    t = spark.createDataFrame(target, schema)
    b = spark.createDataFrame(batch, schema)
    assert Counter(map(tuple, merge.upsert_gated(t, b, ["k"]).collect())) == Counter(gated)
    assert Counter(map(tuple, merge.upsert_merge(t, b, ["k"]).collect())) == Counter(merged)
    assert merge.update_matched(t, b, ["k"]).count() == len(target)


def test_merge_is_idempotent(spark, data_dir):
    root = f"{data_dir}/odd"
    stored = spark.read.parquet(f"{root}/service_requests.parquet")
    batch = extracts.load_extract(
        spark.read.parquet(f"{root}/request_extract.parquet"), SERVICE_REQUESTS
    ).select(*SERVICE_REQUESTS.names)
    once = merge.upsert_merge(stored, batch, list(SERVICE_REQUESTS.key))
    twice = merge.upsert_merge(once, batch, list(SERVICE_REQUESTS.key))
    assert _bag(once.collect()) == _bag(twice.collect())
