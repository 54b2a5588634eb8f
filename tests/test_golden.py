"""Reports on small hand-built tables with every edge case, row order included."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow.plans import reports
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


# Made-up accidents: season boundaries, a null type, a null time, 02-29.
ACCIDENTS = [
    (1, "hit-run", "2016-03-19 23:59:00", "2016-03-20 00:10:00", "old-town"),
    (2, "hit-run", "2016-03-20 00:00:00", "2017-03-20 08:00:00", "old-town"),
    (3, "hit-run", "2016-06-20 12:00:00", "2016-06-21 09:00:00", "east-park"),
    (4, "dui", "2016-06-21 00:00:00", "2016-06-21 10:00:00", "east-park"),
    (5, "dui", "2016-09-21 12:00:00", "2016-09-22 10:00:00", "old-town"),
    (6, "dui", "2016-09-22 00:00:00", None, "east-park"),
    (7, None, "2016-12-20 12:00:00", "2016-12-21 10:00:00", None),
    (8, "hit-run", "2016-12-21 00:00:00", "2016-12-21 11:00:00", "harbor"),
    (9, "dui", None, "2016-02-29 10:00:00", "old-town"),
]
# Made-up requests: two spellings of one name, a negative duration, a null date.
REQUESTS = [
    ("a", "2016-03-19 00:00:00", "2016-03-20 23:59:00", "2016-03-21 00:01:00", "Old Town"),
    ("b", "2017-03-19 00:00:00", "2017-03-19 00:01:00", "2017-03-19 23:59:00", "Old Town"),
    ("c", "2016-07-04 00:00:00", "2016-07-04 10:00:00", None, "Old Town"),
    ("d", "2016-07-04 00:00:00", "2016-07-04 10:00:00", "2016-07-02 10:00:00", "East - Park"),
    ("e", None, "2016-10-01 10:00:00", "2016-10-05 10:00:00", "East Park"),
    ("f", "2016-07-04 00:00:00", "2016-07-04 11:00:00", "2016-07-07 11:00:00", None),
    ("g", "2016-10-01 00:00:00", "2016-10-01 09:00:00", None, "Uptown"),
]


@pytest.fixture(scope="module")
def ta(spark):
    rows = []
    for i, typ, first, rep, nb in ACCIDENTS:
        r = dict.fromkeys(TRAFFIC_ACCIDENTS.names)
        r.update(incident_id=float(i), offense_type_id=typ, first_occurrence_date=T(first),
                 reported_date=T(rep), neighborhood_id=nb)
        rows.append(tuple(r[c] for c in TRAFFIC_ACCIDENTS.names))
    return spark.createDataFrame(rows, TRAFFIC_ACCIDENTS.nullable_schema)


@pytest.fixture(scope="module")
def sr(spark):
    rows = []
    for key, date, created, closed, nb in REQUESTS:
        r = dict.fromkeys(SERVICE_REQUESTS.names)
        r.update(case_summary=key, case_created_date=T(date), case_created_dttm=T(created),
                 case_closed_dttm=T(closed), neighborhood=nb)
        rows.append(tuple(r[c] for c in SERVICE_REQUESTS.names))
    return spark.createDataFrame(rows, SERVICE_REQUESTS.nullable_schema)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_seasons(ta):
    assert sorted(rows(reports.accidents_per_season(ta))) == [
        ("fall", 1), ("spring", 2), ("summer", 2), ("winter", 3)]
    assert rows(reports.accidents_per_season_type(ta)) == [
        ("fall", None, 0), ("fall", "dui", 1), ("summer", "dui", 2), ("winter", "dui", 1),
        ("spring", "hit-run", 2), ("winter", "hit-run", 2)]


def test_top_neighborhood_per_type(ta):
    assert sorted(rows(reports.top_neighborhood_per_type(ta)), key=repr) == sorted(
        [(1, None, None), (2, "east-park", "dui"), (2, "old-town", "hit-run")], key=repr)


def test_response_times(sr):
    assert rows(reports.response_time_by_neighborhood(sr)) == [
        (3.0, None), (-2.0, "East - Park"), (4.0, "East Park"), (0.5, "Old Town")]
    assert rows(reports.response_time_by_season(sr)) == [
        (4.0, "fall"), (1.0, "spring"), (0.5, "summer"), (0.0, "winter")]
    assert rows(reports.response_time_by_season_neighborhood(sr)) == [
        (3.0, "summer", None), (-2.0, "summer", "East - Park"), (4.0, "winter", "East Park"),
        (0.5, "winter", "Old Town")]


def test_volume_rank(sr, ta):
    assert rows(reports.volume_rank_by_date(sr, ta)) == [
        (1, "03-20", 2, "07-04", 3), (2, "06-21", 2, "03-19", 2), (3, "12-21", 2, "10-01", 1),
        (4, "02-29", 1, None, 0)]


def test_busiest_and_quietest(sr, ta):
    assert rows(reports.busiest_date_by_neighborhood(sr, ta)) == [
        (2, "06-21", 1, "07-04", "East - Park"), (2, "06-21", 0, None, "East Park"),
        (2, "03-20", 2, "03-19", "Old Town")]
    assert rows(reports.quietest_date_by_neighborhood(sr, ta)) == [
        (0, None, 1, "07-04", "East - Park"), (0, None, 0, None, "East Park"),
        (1, "02-29", 1, "07-04", "Old Town")]


def test_neighborhood_count(sr, spark):
    assert rows(reports.neighborhood_count(sr)) == [(5,)]
    empty = spark.createDataFrame([], SERVICE_REQUESTS.nullable_schema)
    assert rows(reports.neighborhood_count(empty)) == [(1,)]


def test_empty_inputs_give_no_rows(spark):
    e_sr = spark.createDataFrame([], SERVICE_REQUESTS.nullable_schema)
    e_ta = spark.createDataFrame([], TRAFFIC_ACCIDENTS.nullable_schema)
    for name, df in reports.standard_reports(e_sr, e_ta).items():
        if name != "neighborhood_count":
            assert df.count() == 0, name


def test_results_survive_repartitioning(sr, ta):
    a = reports.standard_reports(sr, ta)
    b = reports.standard_reports(sr.repartition(5), ta.repartition(3))
    for name in a:
        assert sorted(rows(a[name]), key=repr) == sorted(rows(b[name]), key=repr), name
