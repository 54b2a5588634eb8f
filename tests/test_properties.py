"""Laws that hold for any input, checked on generated tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from civicflow.operators import merge
from civicflow.plans import reports
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS

stamps = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2013, 1, 1),
                                           max_value=dt.datetime(2017, 12, 31)))
names = st.sampled_from([None, "old-town", "Old Town", "east park", "East-Park", "harbor"])
types = st.sampled_from([None, "dui", "hit-run"])

accident_rows = st.lists(st.tuples(types, stamps, stamps, names), min_size=0, max_size=25)
request_rows = st.lists(st.tuples(stamps, stamps, names), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _ta(spark, rows):
    out = []
    for i, (typ, first, rep, nb) in enumerate(rows):
        r = dict.fromkeys(TRAFFIC_ACCIDENTS.names)
        r.update(incident_id=float(i), offense_type_id=typ, first_occurrence_date=first,
                 reported_date=rep, neighborhood_id=nb)
        out.append(tuple(r[c] for c in TRAFFIC_ACCIDENTS.names))
    return spark.createDataFrame(out, TRAFFIC_ACCIDENTS.nullable_schema)


def _sr(spark, rows):
    out = []
    for i, (created, closed, nb) in enumerate(rows):
        r = dict.fromkeys(SERVICE_REQUESTS.names)
        r.update(case_summary=str(i % 7), case_created_date=created, case_created_dttm=created,
                 case_closed_dttm=closed, neighborhood=nb)
        out.append(tuple(r[c] for c in SERVICE_REQUESTS.names))
    return spark.createDataFrame(out, SERVICE_REQUESTS.nullable_schema)


@SETTINGS
@given(accident_rows)
def test_type_breakdown_sums_to_seasons(spark, rows):
    ta = _ta(spark, rows)
    per_type = Counter()
    for season, _, n in reports.accidents_per_season_type(ta).collect():
        per_type[season] += n
    assert {s: n for s, n in reports.accidents_per_season(ta).collect()} == dict(per_type)


@SETTINGS
@given(accident_rows, request_rows)
def test_busiest_counts_at_least_quietest(spark, acc, req):
    ta, sr = _ta(spark, acc), _sr(spark, req)
    busy = sorted(tuple(r) for r in reports.busiest_date_by_neighborhood(sr, ta).collect())
    quiet = sorted(tuple(r) for r in reports.quietest_date_by_neighborhood(sr, ta).collect())
    assert len(busy) == len(quiet)
    # Rows of one request name can pair with several accident spellings; per
    # name, the sorted counts of the busiest rows dominate those of the quietest.
    for side in (0, 2):
        per_busy, per_quiet = {}, {}
        for r in busy:
            per_busy.setdefault(r[4], []).append(r[side])
        for r in quiet:
            per_quiet.setdefault(r[4], []).append(r[side])
        assert per_busy.keys() == per_quiet.keys()
        for k in per_busy:
            assert all(b >= q for b, q in zip(sorted(per_busy[k]), sorted(per_quiet[k])))


@SETTINGS
@given(request_rows, request_rows)
def test_merge_is_idempotent_and_gated_keeps_rows(spark, stored, batch):
    t, b = _sr(spark, stored), _sr(spark, batch)
    keys = list(SERVICE_REQUESTS.key)
    once = merge.upsert_merge(t, b, keys)
    twice = merge.upsert_merge(once, b, keys)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    assert merge.upsert_gated(t, b, keys, keep=("case_source",)).count() >= len(stored)
    assert merge.update_matched(t, b, keys).count() == len(stored)
