"""Request versions and column profiles against plain Python, and routing accuracy."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from civicflow import jobs
from civicflow.plans import histories, profile
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS
from civicflow.sources import extracts, tables

NAMES = SERVICE_REQUESTS.names
KEY = SERVICE_REQUESTS.key


def plain_versions(records) -> set[tuple]:
    """Versions of typed records, by walking through each key's files in order."""
    states = defaultdict(dict)
    for r in records:
        states[tuple(r[k] for k in KEY)].setdefault((r.delivered_at, r.file_name), []).append(r)
    versions = set()
    for files in states.values():
        history = []
        for (delivered, name), rows in sorted(files.items()):
            state = tuple(max(rows, key=lambda r: r.record_no)[c] for c in NAMES)
            if not history or history[-1][0] != state:
                history.append((state, name, delivered))
        ends = [delivered for _, _, delivered in history[1:]] + [None]
        versions |= {(*state, i, name, since, until) for i, ((state, name, since), until) in enumerate(zip(history, ends, strict=True), 1)}
    return versions


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_equal_a_plain_walk(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    parsed = extracts.parse_records(tables.request_extract(spark, root), SERVICE_REQUESTS)
    records = extracts.accepted_records(parsed).collect()
    got = jobs.request_version_history(spark, root).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == plain_versions(records)


def test_a_return_to_earlier_values_is_a_version(spark):
    # Made-up deliveries of one request: open, unchanged, closed, open again; and a file with a bad record.
    schema = extracts.parsed_schema(SERVICE_REQUESTS)
    created = dt.datetime(2018, 1, 1)

    def record(day, number, status, failures=()):
        values = {"case_summary": "a", "case_created_dttm": None, "case_status": status}
        return (f"f{day}", created + dt.timedelta(days=day), number, "", *[values.get(n) for n in NAMES], list(failures))

    rows = [record(1, 1, "Closed"), record(1, 2, "Open"), record(2, 1, "Open"), record(3, 1, "Closed"), record(4, 1, "Lost", [("agency", "too_long")]), record(5, 1, "Open")]
    got = histories.request_version_history(spark.createDataFrame(rows, schema)).orderBy("version").collect()
    assert [(r.version, r.case_status, r.file_name, r.valid_to and r.valid_to.day) for r in got] == [(1, "Open", "f1", 4), (2, "Closed", "f3", 6), (3, "Open", "f5", None)]


def plain_profile(rows, name) -> tuple:
    values = [r[name] for r in rows if r[name] is not None]
    counts = Counter("nan" if isinstance(v, float) and math.isnan(v) else v for v in values)
    top = min(counts.items(), key=lambda item: (-item[1], item[0] if isinstance(item[0], str) else 0), default=(None, 0))
    text, number, time = ([v for v in values if isinstance(v, t) and v == v] for t in (str, (int, float), dt.datetime))
    ends = lambda found: (min(found, default=None), max(found, default=None))
    return (len(rows), len(rows) - len(values), len(counts), top[1], top[0] if text else None, *ends([len(t) for t in text]), *ends(number), *ends(time))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_equals_plain_counting(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in jobs.column_profile(spark, root).collect()}
    assert len(got) == 43
    for spec in (SERVICE_REQUESTS, TRAFFIC_ACCIDENTS):
        rows = tables.read_table(spark, root, spec.name).collect()
        for name in spec.names:
            assert got[spec.name, name] == plain_profile(rows, name), name


def test_profile_of_odd_numbers_and_of_nothing(spark):
    rows = [tuple(value if name == "geo_x" else None for name in TRAFFIC_ACCIDENTS.names) for value in (0.0, -0.0, math.nan, math.nan, math.nan, 2.5, None)]
    got = {r.column_name: r for r in profile.column_profile(spark.createDataFrame(rows, TRAFFIC_ACCIDENTS.nullable_schema), TRAFFIC_ACCIDENTS).collect()}
    assert (got["geo_x"].distinct_values, got["geo_x"].top_rows, got["geo_x"].min_number, got["geo_x"].max_number) == (3, 3, 0.0, 2.5)
    empty = profile.column_profile(spark.createDataFrame([], SERVICE_REQUESTS.schema), SERVICE_REQUESTS).collect()
    assert [(r.total_rows, r.distinct_values, r.top_rows, r.top_text) for r in empty] == [(0, 0, 0, None)] * 24


def test_summaries_find_their_agency(spark, data_dir):
    got = jobs.agency_routing_model(spark, f"{data_dir}/sf0.01").collect()
    known = [r for r in got if r.agency is not None]
    assert sum(r.agency == r.predicted_agency for r in known) >= 0.9 * len(known) > 500
    assert all(r.predicted_agency and r.case_created_dttm.year == 2017 for r in got)
    chosen = defaultdict(set)
    for r in got:
        chosen[r.case_summary].add(r.predicted_agency)
    assert all(len(agencies) == 1 for agencies in chosen.values())
