"""Extract parsing and validation agree with a character-by-character parser."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from civicflow import jobs
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS
from civicflow.sources import extracts
from tests import bruteforce as bf
from tests.oracle import _norm

SPECS = [SERVICE_REQUESTS, TRAFFIC_ACCIDENTS]


def _extract_rows(root, spec):
    t = pq.read_table(f"{root}/{spec.extract_table}.parquet").to_pylist()
    return [(r["file_name"], r["delivered_at"], r["record_no"], r["record"]) for r in t]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("spec", SPECS, ids=lambda s: s.name)
def test_parse_records_matches_bruteforce(spark, data_dir, folder, spec):
    root = f"{data_dir}/{folder}"
    expected = {
        (p["file_name"], p["record_no"]): (tuple(_norm(v) for v in p["values"]), tuple(p["failures"]))
        for p in bf.parse_extract(_extract_rows(root, spec), spec)
    }
    parsed = extracts.parse_records(spark.read.parquet(f"{root}/{spec.extract_table}.parquet"), spec)
    got = {}
    for r in parsed.collect():
        values = tuple(_norm(r[c]) for c in spec.names)
        failures = tuple((f["column_name"], f["reason"]) for f in r["failures"])
        got[(r["file_name"], r["record_no"])] = (values, failures)
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_status_and_quarantine(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    status = {(r["source"], r["file_name"]): r for r in jobs.extract_file_status(spark, root).collect()}
    bad_rows = Counter()
    for spec in SPECS:
        parsed = bf.parse_extract(_extract_rows(root, spec), spec)
        files = {p["file_name"] for p in parsed}
        for f in files:
            recs = [p for p in parsed if p["file_name"] == f]
            n_bad = sum(1 for p in recs if p["failures"])
            s = status[(spec.name, f)]
            assert (s["records"], s["bad_records"], s["accepted"]) == (len(recs), n_bad, n_bad == 0)
            for p in recs:
                for col, reason in p["failures"]:
                    bad_rows[(spec.name, f, p["record_no"], col, reason)] += 1
    quarantined = Counter(
        (r["source"], r["file_name"], r["record_no"], r["column_name"], r["reason"])
        for r in jobs.quarantine_bad_records(spark, root).collect()
    )
    assert quarantined == bad_rows


def test_csv_load_keeps_only_accepted_files(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for spec, job in [(SERVICE_REQUESTS, jobs.csv_service_requests),
                      (TRAFFIC_ACCIDENTS, jobs.csv_traffic_accidents)]:
        parsed = bf.parse_extract(_extract_rows(root, spec), spec)
        ok = bf.accepted_files(parsed)
        expected = Counter(
            (p["file_name"], p["record_no"], *(_norm(v) for v in p["values"]))
            for p in parsed if p["file_name"] in ok
        )
        df = job(spark, root)
        assert df.columns == ["file_name", "record_no", *spec.names]
        got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
        assert got == expected


def test_force_null_and_coerce_types_columns(spark, data_dir):
    root = f"{data_dir}/odd"
    fn = jobs.force_null(spark, root)
    assert fn.columns == ["file_name", "record_no", *SERVICE_REQUESTS.names]
    assert all(t == "string" for _, t in fn.dtypes[2:])
    expected = {}
    for f, _, no, rec in _extract_rows(root, SERVICE_REQUESTS):
        fields = bf.tokenize(rec)
        if no > 0 and fields is not None and len(fields) == 24:
            expected[(f, no)] = tuple(
                bf.text_value(x, n in SERVICE_REQUESTS.force_null)
                for x, n in zip(fields, SERVICE_REQUESTS.names)
            )
    got = {(r[0], r[1]): tuple(r[2:]) for r in fn.collect()}
    assert got == expected

    ct = jobs.coerce_types(spark, root)
    assert ct.columns[-1] == "failed_columns"
    expected = {}
    for f, _, no, rec in _extract_rows(root, TRAFFIC_ACCIDENTS):
        if no > 0:
            values, failures = bf.parse_record(rec, TRAFFIC_ACCIDENTS, check_limits=False)
            if failures != [(None, "field_count")]:
                expected[(f, no)] = (*values, [c for c, _ in failures])
    assert {(r[0], r[1]): tuple(r[2:]) for r in ct.collect()} == expected


def test_csv_field_rules(spark):
    """Quoting, force-null and timestamp rules on hand-made records (made up for the test)."""
    from pyspark.sql import functions as F
    from civicflow.functions import csv_fields as cf

    rows = [
        ('a,"b ""q"", c",,""', ["a", 'b "q", c', None, ""]),
        ('"line\nbreak",x,"",', ["line\nbreak", "x", "", None]),
        (',,,', [None, None, None, None]),
    ]
    records = [r for r, _ in rows] + ['a,"b"c,d,e', "a,b,c"]
    df = spark.createDataFrame([(r,) for r in records], "r string")
    fields = cf.parse_record("r", 4)
    out = df.select(cf.has_width("r", fields, 4).alias("ok"),
                    *[cf.decode_field(cf.raw_field(fields, i), False).alias(f"c{i}") for i in range(4)])
    got = out.collect()
    assert [list(r)[1:] for r in got[:3]] == [e for _, e in rows]
    # A stray quote and a missing field both make a record malformed.
    assert [r["ok"] for r in got] == [True, True, True, False, False]

    stamps = ["1/2/2016", "2016-01-02", "1/2/2016 3:04:05 PM", "01/02/2016 15:04:05",
              "12/31/2016 12:00:00 AM", "2/30/2016", "2016", "junk", "13/1/2016", "1/2/2016 13:04:05 PM"]
    ts = spark.createDataFrame([(s,) for s in stamps], "s string").select(
        cf.parse_timestamp(F.col("s")).alias("t")).collect()
    assert [r["t"] for r in ts] == [
        dt.datetime(2016, 1, 2), dt.datetime(2016, 1, 2), dt.datetime(2016, 1, 2, 15, 4, 5),
        dt.datetime(2016, 1, 2, 15, 4, 5), dt.datetime(2016, 12, 31), None, None, None, None, None,
    ]
    nums = spark.createDataFrame([("12",), ("12.0",), ("-3",), ("1d",), ("",)], "s string")
    got = nums.select(cf.parse_int(F.col("s")).alias("i"), cf.parse_double(F.col("s")).alias("d")).collect()
    assert [(r["i"], r["d"]) for r in got] == [(12, 12.0), (None, 12.0), (-3, -3.0), (None, None),
                                              (None, None)]


def test_twelve_hour_clock_runs_from_one_to_twelve(spark):
    from pyspark.sql import functions as F
    from civicflow.functions import csv_fields as cf

    stamps = ["1/2/2016 12:05:00 PM", "1/2/2016 12:05:00 AM", "1/2/2016 11:59:59 PM", "1/2/2016 1:00:00 AM",
              "1/2/2016 0:05:00 AM", "1/2/2016 1:60:00 AM", "01/02/2016 24:00:00"]
    got = spark.createDataFrame([(s,) for s in stamps], "s string").select(cf.parse_timestamp(F.col("s")).alias("t")).collect()
    assert [r["t"] for r in got] == [dt.datetime(2016, 1, 2, 12, 5), dt.datetime(2016, 1, 2, 0, 5),
                                     dt.datetime(2016, 1, 2, 23, 59, 59), dt.datetime(2016, 1, 2, 1), None, None, None]


def test_records_are_dealt_to_a_few_tasks_per_core(spark):
    """Each task writes a file when parsed records are staged, so a high default adds only small files."""
    from civicflow.sources import extracts

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        records = spark.createDataFrame([("a.csv", 1)], "file_name string, record_no long")
        assert extracts.spread(records).rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
