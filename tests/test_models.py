"""Models meet their quality bars on held-out 2017 requests."""

from __future__ import annotations

from collections import Counter

from civicflow import jobs
from civicflow.functions.names import name_key
from tests.oracle import duck

BAR_SQL = """
WITH d AS (SELECT topic, case_created_dttm,
                  date_diff('day', CAST(case_created_dttm AS DATE), CAST(case_closed_dttm AS DATE)) AS days
           FROM service_requests
           WHERE case_created_dttm IS NOT NULL AND case_closed_dttm IS NOT NULL),
m AS (SELECT topic, median(days) AS md FROM d WHERE case_created_dttm < '2017-01-01' GROUP BY topic),
o AS (SELECT median(days) AS md FROM d WHERE case_created_dttm < '2017-01-01')
SELECT avg(abs(d.days - coalesce(m.md, o.md)))
FROM d LEFT JOIN m ON d.topic IS NOT DISTINCT FROM m.topic, o
WHERE d.case_created_dttm >= '2017-01-01' AND d.case_created_dttm < '2018-01-01'
"""


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect
    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_response_time_model_beats_topic_median(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        bar = duck(root).execute(BAR_SQL).fetchone()[0]
        rows = jobs.response_time_model(spark, root).collect()
        mae = sum(abs(r["actual_days"] - r["predicted_days"]) for r in rows) / len(rows)
        assert mae <= bar + 1e-9, (folder, mae, bar)


def test_first_call_resolution_model_auc(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = jobs.first_call_resolution_model(spark, root).collect()
    assert all(0.0 <= r["p_yes"] <= 1.0 for r in rows)
    assert _auc([(r["p_yes"], r["label"]) for r in rows]) >= 0.57


def test_location_clusters_cover_all_located_accidents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    located = duck(root).execute(
        "SELECT count(*) FROM traffic_accidents WHERE geo_lon IS NOT NULL AND geo_lat IS NOT NULL "
        "AND geo_lon <> 0 AND geo_lat <> 0").fetchone()[0]
    rows = jobs.accident_location_clusters(spark, root).collect()
    assert sum(r["accidents"] for r in rows) == located
    assert len(rows) <= 12


def test_forecast_covers_every_neighbourhood_for_four_weeks(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    keys = {r[0] for r in spark.read.parquet(f"{root}/service_requests.parquet")
            .where("case_created_dttm is not null").select(name_key("neighborhood")).distinct().collect()}
    rows = jobs.daily_request_forecast(spark, root).collect()
    assert Counter(r["name_key"] for r in rows) == dict.fromkeys(keys, 28)
    assert all(r["forecast_requests"] >= 0 for r in rows)
