"""Edge cases of loads, clusters and forecasts: line breaks, ties, missing tables, session zones."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from civicflow import jobs
from civicflow.functions import csv_fields, dates
from civicflow.functions.names import name_key
from civicflow.operators.sessions import cluster_starts
from civicflow.schemas import SERVICE_REQUESTS
from civicflow.session import new_workspace
from civicflow.sources import tables


def test_a_final_line_break_makes_a_value_bad(spark):
    texts = ["12", "12\n", "1.5\n", "2016-01-02\n", "2016-01-02", "1/2/2016\n", "01/02/2016 10:11:12\n"]
    t = F.col("t")
    rows = spark.createDataFrame([(x,) for x in texts], "t string").select(
        "t", csv_fields.parse_int(t).alias("i"), csv_fields.parse_double(t).alias("d"), csv_fields.timestamp_format(t).alias("f")
    ).collect()
    assert [(r.i, r.d, r.f) for r in rows] == [(12, 12.0, 0), (None, None, 0), (None, None, 0), (None, None, 0), (None, None, 1), (None, None, 0), (None, None, 0)]


def test_filters_on_loaded_rows_do_not_reach_the_parser(spark, data_dir):
    loaded = jobs.csv_service_requests(spark, f"{data_dir}/sf0.001").where("case_created_dttm is not null")
    assert "from_csv" not in loaded._jdf.queryExecution().optimizedPlan().toString()


def test_tied_timestamps_share_their_cluster(spark):
    rng, start = random.Random(8), dt.datetime(2016, 1, 1)
    times = sorted(start + dt.timedelta(hours=20 * rng.randint(0, 200)) for _ in range(1500))
    expected, first, last = {}, None, None
    for t in times:
        if last is None or t - last > dt.timedelta(hours=24):
            first = t
        expected[t], last = first, t
    frame = spark.createDataFrame([("g", t) for t in times], "g string, t timestamp_ntz").repartition(5)
    got = cluster_starts(frame, ["g"], "t", 24).collect()
    assert len(got) == len(times) and all(r.cluster_start == expected[r.t] for r in got)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_wall_clock_constants_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        noon = dt.datetime(2017, 1, 1, 12)
        row = spark.createDataFrame([(noon,)], "t timestamp_ntz").select(
            (dates.wall_clock(noon) == F.col("t")).alias("same"), dates.epoch_micros("t").alias("micros"),
            dates.from_epoch_micros(dates.epoch_micros("t")).alias("back"),
        ).first()
        assert row.same and row.back == noon and row.micros == (noon - dates.EPOCH) // dt.timedelta(microseconds=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_refresh_creates_an_absent_table(spark, data_dir):
    root = new_workspace(spark, "test-extract-only")
    for name in ("request_extract", "accident_extract"):
        tables.read_table(spark, f"{data_dir}/sf0.001", name).write.parquet(f"{root}/{name}.parquet")
    refreshed = jobs.refresh_service_requests(spark, root)
    assert refreshed.columns == SERVICE_REQUESTS.names and refreshed.count() > 0
    assert {r.report: r.rows for r in jobs.report_suite(spark, root).collect()}["accidents_per_season"] > 0


def test_forecast_has_every_neighbourhood_and_beats_the_weekday_mean(spark, data_dir):
    requests = tables.service_requests(spark, f"{data_dir}/sf0.01")
    keys = {r[0] for r in requests.where("case_created_dttm is not null").select(name_key("neighborhood")).distinct().collect()}
    rows = jobs.daily_request_forecast(spark, f"{data_dir}/sf0.01").collect()
    assert {r.name_key for r in rows} == keys and len(rows) == 28 * len(keys)

    from civicflow.plans.models import daily_request_forecast

    end = requests.agg(F.max(F.to_date("case_created_dttm"))).first()[0] - dt.timedelta(days=28)
    past = requests.where(F.to_date("case_created_dttm") <= F.lit(end))
    actual = requests.where(F.to_date("case_created_dttm") > F.lit(end)).groupBy(
        name_key("neighborhood").alias("name_key"), F.to_date("case_created_dttm").alias("day")).count()

    def error(prior_weeks: int) -> float:
        forecast = daily_request_forecast(past, prior_weeks=prior_weeks)
        both = forecast.join(actual, forecast.name_key.eqNullSafe(actual.name_key) & (forecast.day == actual.day), "left")
        return both.agg(F.avg((F.coalesce("count", F.lit(0)) - F.col("forecast_requests")) ** 2)).first()[0]

    assert error(4) <= error(0)


def test_limits_count_characters_and_forgive_spaces_at_the_end(spark):
    texts = ["abc", "abcd", "äöü", "äöü ", "äöüß", "abc  ", " abc", "", None]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select(csv_fields.fit_text(F.col("t"), 3).alias("v"))
    assert [r["v"] for r in out.collect()] == ["abc", None, "äöü", "äöü", None, "abc", None, "", None]


def test_dates_written_with_slashes(spark):
    texts = ["1/2/2018", "11/12/2018 1:05:09 PM", "1/2/2018 12:00:00 AM", "09/25/2013 16:12:00", "2/30/2018 1:00:00 AM", "1/2/2018 13:00:00 PM"]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select(csv_fields.parse_timestamp(F.col("t")).cast("string").alias("v"))
    assert [r["v"] for r in out.collect()] == [
        "2018-01-02 00:00:00", "2018-11-12 13:05:09", "2018-01-02 00:00:00", "2013-09-25 16:12:00", None, None]
