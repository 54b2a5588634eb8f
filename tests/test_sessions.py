"""Gap clustering agrees with a sort-and-scan over every group."""

from __future__ import annotations

import datetime as dt
import random

from civicflow.operators.sessions import cluster_starts, duplicate_request_clusters


def _brute(rows, gap):
    out = {}
    for g in {r[0] for r in rows}:
        times = sorted(r[1] for r in rows if r[0] == g)
        start, prev = None, None
        for t in times:
            if prev is None or t - prev > gap:
                start = t
            out.setdefault((g, t), set()).add(start)
            prev = t
    return out


def test_cluster_starts_match_scan(spark):
    rng = random.Random(7)
    base = dt.datetime(2016, 1, 1)
    rows = []
    # A heavy group with long chains, repeats and exact 48-hour gaps (made up for the test).
    t = base
    for _ in range(400):
        t += dt.timedelta(hours=rng.choice([1, 12, 47, 48, 49, 120]))
        rows.append(("hot", t))
        if rng.random() < 0.1:
            rows.append(("hot", t))
    for g in ("a", "b", "c"):
        for _ in range(30):
            rows.append((g, base + dt.timedelta(hours=rng.randrange(0, 24 * 60))))
    df = spark.createDataFrame(rows, "g string, t timestamp_ntz")
    got = {}
    for r in cluster_starts(df, ["g"], "t", 48.0).collect():
        got.setdefault((r["g"], r["t"]), set()).add(r["cluster_start"])
    assert got == _brute(rows, dt.timedelta(hours=48))


def test_requests_of_one_moment_are_all_counted(spark):
    # Made-up requests: a burst at one moment, one within two days of it, and one alone much later.
    t = dt.datetime(2016, 5, 1, 12)
    times = [t] * 500 + [t + dt.timedelta(hours=48), t + dt.timedelta(days=9)]
    rows = [("Noise", "1 A St", when, "Closed - Duplicate" if i % 5 == 0 else None) for i, when in enumerate(times)]
    rows += [(None, "1 A St", t, "Open"), ("Noise", None, t, "Open"), ("Noise", "1 A St", None, "Open")]
    df = spark.createDataFrame(rows, "topic string, incident_address_1 string, case_created_dttm timestamp_ntz, case_status string")
    got = [tuple(r) for r in duplicate_request_clusters(df).collect()]
    assert got == [("Noise", "1 A St", t, times[500], 501, 101)]
