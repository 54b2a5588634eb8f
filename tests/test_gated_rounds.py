"""Gated refresh over many files sharing keys equals applying the files one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from civicflow.plans import refresh
from civicflow.schemas import TableSpec
from tests import bruteforce as bf

TOY = TableSpec(
    name="toy",
    columns=(("k", T.StringType()), ("v", T.StringType())),
    max_length={"k": 8, "v": 8},
    force_null=frozenset(),
    required=frozenset(),
    key=("k",),
    extract_table="toy_extract",
)

keys = st.sampled_from(["a", "b", "c", "d", "e", "f", None])
files = st.lists(st.lists(st.tuples(keys, st.sampled_from(["x", "y", "z"])), min_size=1, max_size=3),
                 min_size=1, max_size=7)
stored_rows = st.lists(st.tuples(keys, st.sampled_from(["s", "t"])), max_size=3)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored_rows, files)
def test_gated_rounds_match_sequential(spark, stored, delivered):
    base = dt.datetime(2018, 1, 1)
    parsed, rows = [], []
    for i, recs in enumerate(delivered):
        name = f"f{i:02d}.csv"
        at = base + dt.timedelta(days=i // 2)
        for j, (k, v) in enumerate(recs):
            parsed.append(dict(file_name=name, delivered_at=at, record_no=j + 1, record="",
                               values=[k, v], failures=[]))
            rows.append((name, at, j + 1, k, v))
    df = spark.createDataFrame(rows, "file_name string, delivered_at timestamp_ntz, record_no long, "
                                     "k string, v string")
    target = spark.createDataFrame(stored, TOY.nullable_schema)
    for mode in ("gated", "merge"):
        apply = refresh.gated_files if mode == "gated" else refresh.merge_files
        got = apply(target, refresh.with_position(df), TOY)
        want = bf.apply_files(stored, parsed, TOY, mode)
        assert Counter(map(tuple, got.collect())) == Counter(want), mode
