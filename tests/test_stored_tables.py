"""Creating, copying, storing and checking tables, and the report suite."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.plans import quality, reports
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS
from civicflow.session import new_workspace
from civicflow.sources.snapshots import SnapshotTable


def _bag(df):
    return Counter(map(tuple, df.collect()))


def _types(df):
    return [(f.name, f.dataType) for f in df.schema]


def test_ensure_table_creates_only_what_is_absent(spark, data_dir):
    root = new_workspace(spark, "ensure")
    for _ in range(2):
        created = jobs.ensure_table(spark, root)
        assert created.count() == 0
        assert _types(created) == [(f.name, f.dataType) for f in SERVICE_REQUESTS.schema]
    root = f"{data_dir}/odd"
    stored = spark.read.parquet(f"{root}/service_requests.parquet")
    assert _bag(jobs.ensure_table(spark, root)) == _bag(stored)


def test_empty_like_keeps_columns_only(spark, data_dir):
    root = f"{data_dir}/odd"
    empty = jobs.empty_like(spark, root)
    assert empty.count() == 0
    assert _types(empty) == _types(spark.read.parquet(f"{root}/traffic_accidents.parquet"))


def test_snapshots_are_whole_or_unseen(spark, data_dir):
    root = f"{data_dir}/odd"
    accidents = spark.read.parquet(f"{root}/traffic_accidents.parquet")
    stored = jobs.table_sink(spark, root)
    assert _types(stored) == _types(accidents) and _bag(stored) == _bag(accidents)

    store = SnapshotTable(spark, new_workspace(spark, "snapshots"))
    store.write(spark.range(5))
    with pytest.raises(Exception, match="broken on purpose"):
        store.write(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("broken on purpose"))).otherwise(F.col("id")).alias("id")))
    assert store.read().count() == 5
    store.write(spark.range(2))
    assert store.read().count() == 2


def test_broken_rules_are_counted_and_fail_the_job(spark):
    # Made-up rows: a status one character over its limit, one at the limit in two-byte letters.
    requests = spark.createDataFrame([("s" * 65,), ("é" * 64,), (None,)], "case_status string")
    requests = requests.select(*[
        F.col(f.name) if f.name == "case_status" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in SERVICE_REQUESTS.nullable_schema])
    accidents = spark.range(2).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TRAFFIC_ACCIDENTS.nullable_schema])
    tables = [(requests, SERVICE_REQUESTS), (accidents, TRAFFIC_ACCIDENTS)]
    counts = quality.validate_tables(tables, strict=False).collect()
    assert len(counts) == 23
    assert {(r["column_name"], r["violations"]) for r in counts if r["violations"]} == {("case_status", 1), ("incident_id", 2)}
    with pytest.raises(quality.RuleViolation, match="case_status max_length=1; .*incident_id not_null=2"):
        quality.validate_tables(tables)


def test_report_suite_counts_reports_of_refreshed_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    refreshed = jobs.refresh_service_requests(spark, root), jobs.refresh_traffic_accidents(spark, root)
    want = {name: df.count() for name, df in reports.standard_reports(*refreshed).items()}
    assert len(want) == 10
    assert {r["report"]: r["rows"] for r in jobs.report_suite(spark, root).collect()} == want
