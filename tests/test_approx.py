"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from civicflow import jobs
from tests.oracle import duck


def test_approx_distinct_within_five_percent(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        con = duck(root)
        exact = con.execute(
            "SELECT count(DISTINCT neighborhood) FROM service_requests").fetchone()[0]
        est = jobs.approx_neighborhood_count(spark, root).collect()[0][0]
        assert abs(est - exact) <= 0.05 * exact

        exact_by_key = dict(con.execute(
            "SELECT lower(replace(replace(neighborhood, ' ', ''), '-', '')), "
            "count(DISTINCT incident_address_1) FROM service_requests GROUP BY 1").fetchall())
        for r in jobs.approx_distinct_addresses_by_neighborhood(spark, root).collect():
            want = exact_by_key[r["name_key"]]
            assert abs(r["distinct_addresses_estimate"] - want) <= 0.05 * want


def test_approx_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/odd"
    con = duck(root)
    rows = con.execute(
        "SELECT agency, date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) "
        "FROM service_requests WHERE case_created_dttm IS NOT NULL AND case_closed_dttm IS NOT NULL"
    ).fetchall()
    groups: dict = {}
    for agency, d in rows:
        groups.setdefault(agency, []).append(d)
    got = jobs.approx_response_time_quantiles(spark, root).collect()
    assert {r["agency"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["agency"]])
        n = len(values)
        assert r["closed_requests"] == n
        slack = max(1, math.ceil(0.01 * n))
        for p, v in ((0.5, r["median_days"]), (0.9, r["p90_days"])):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = p * n
            assert lo - slack <= target <= hi + slack, (r["agency"], p, v)
