"""Handlers of streamed files: nothing is lost or applied twice, and bad records stay readable."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicflow.plans import quality, refresh
from civicflow.schemas import EXTRACT_SCHEMA, TRAFFIC_ACCIDENTS
from civicflow.session import new_workspace
from civicflow.sources import extracts
from civicflow.streaming.aggregates import ResultTable
from civicflow.streaming.feeds import FileStatusReport, ValidatedFeed, delivered_files
from civicflow.streaming.refresh_stream import StreamedTable


def _record(incident: str, reported: str, offense: str = "hit-and-run") -> str:
    values = {"incident_id": incident, "reported_date": reported, "offense_type_id": offense}
    return ",".join(values.get(name, "") for name in TRAFFIC_ACCIDENTS.names)


def _file(spark, day: int, *records: str):
    rows = [(f"day-{day}.csv", dt.datetime(2018, 1, day), i, r) for i, r in enumerate(("header", *records))]
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


@pytest.fixture(scope="module")
def files(spark):
    """Made-up deliveries: the second and third file hold a bad record each, the last one a late record."""
    return [
        _file(spark, 1, _record("1", "2018-01-10"), _record("2", "2018-01-01")),
        _file(spark, 2, _record("x", "2018-01-02")),
        _file(spark, 3, _record("4", "2018-02-30"), _record("5", "2018-01-03")),
        _file(spark, 4, _record("1", "2018-01-10"), _record("6", "2018-01-02"), _record("7", "2018-01-03")),
    ]


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("mode", ["merge", "gated"])
def test_streamed_table_equals_batch_refresh(spark, files, mode):
    spec = TRAFFIC_ACCIDENTS
    handler = StreamedTable(spark, new_workspace(spark, "streamed"), spec, mode)
    for batch_id, file in enumerate(files):
        handler(file, batch_id)
        handler(file, batch_id)
        if batch_id == 1 and mode == "merge":
            handler.compact()
    everything = files[0].union(files[1]).union(files[2]).union(files[3])
    parsed = extracts.stage_records(extracts.parse_records(everything, spec), new_workspace(spark, "parsed"))
    empty = spark.createDataFrame([], spec.nullable_schema)
    assert _bag(handler.read()) == _bag(refresh.refreshed_table(empty, parsed, spec, mode))
    bad = [(r["file_name"], r["column_name"]) for r in handler.bad_records().collect()]
    assert sorted(bad) == [("day-2.csv", "incident_id"), ("day-3.csv", "reported_date")]


def test_feed_cuts_late_records_once(spark, files):
    def feed_of(*batches):
        feed = ValidatedFeed(spark, new_workspace(spark, "feed"), TRAFFIC_ACCIDENTS, "reported_date", dt.timedelta(days=7))
        for batch_id, batch in enumerate(batches):
            feed(batch, batch_id)
        rows = sorted((r["file_name"], r["incident_id"]) for r in feed.rows.read().collect())
        return rows, feed.bad.read().count()

    want = ([("day-1.csv", 1.0), ("day-1.csv", 2.0), ("day-4.csv", 1.0), ("day-4.csv", 7.0)], 2)
    assert feed_of(*files, files[3], files[1]) == want
    assert feed_of(files[0].union(files[1]), files[2].union(files[3])) == want
    assert feed_of(files[0].union(files[1]).union(files[2]).union(files[3])) == want


def test_result_table_keeps_newest_row_per_key(spark):
    updates = [[("a", 1), (None, 1)], [("a", 5), ("b", 2)], [(None, 0)]]
    frames = [spark.createDataFrame(rows, "k string, n int") for rows in updates]
    results = ResultTable(spark, new_workspace(spark, "results"), frames[0].schema, ["k"])
    assert results.read().count() == 0
    for batch_id, frame in enumerate(frames):
        results(frame, batch_id)
        results(frame, batch_id)
    assert _bag(results.read()) == Counter([("a", 5), ("b", 2), (None, 0)])


def test_file_status_is_reported_once_however_files_arrive(spark, files):
    header_only = _file(spark, 5)
    everything = files[0].union(files[1]).union(files[2]).union(files[3]).union(header_only)
    want = _bag(quality.extract_status(everything, TRAFFIC_ACCIDENTS))
    assert len(want) == 5
    for batches in ([*files, header_only], [files[0].union(files[1]), everything], [everything, files[3]]):
        report = FileStatusReport(spark, new_workspace(spark, "status"), TRAFFIC_ACCIDENTS)
        assert report.status.read().count() == 0
        for batch_id, batch in enumerate(batches):
            report(batch, batch_id)
        assert _bag(report.status.read()) == want


def test_a_replayed_batch_leaves_published_files_alone(spark, files):
    feed = ValidatedFeed(spark, new_workspace(spark, "feed"), TRAFFIC_ACCIDENTS)
    feed(files[0], 0)
    published = feed.rows.read().inputFiles()
    # As after a stop before the last step: the file's row is missing, its records are there.
    again = ValidatedFeed(spark, new_workspace(spark, "feed"), TRAFFIC_ACCIDENTS)
    again.rows, again.bad = feed.rows, feed.bad
    again(files[0].union(files[3]), 0)
    assert set(published) < set(feed.rows.read().inputFiles())
    assert feed.rows.read().count() == 5


def test_a_backlog_of_files_is_handled_together(spark):
    ws = new_workspace(spark, "backlog")
    for day in range(1, 4):
        _file(spark, day, *[_record(str(i), f"2018-01-{day:02d}") for i in range(40)]).coalesce(1).write.mode("append").parquet(f"{ws}/landing")

    def arrivals(name, **limit):
        handler, batches = StreamedTable(spark, f"{ws}/{name}", TRAFFIC_ACCIDENTS), []

        def handle(batch, batch_id):
            batches.append(sorted(r["file_name"] for r in batch.select("file_name").distinct().collect()))
            handler(batch, batch_id)

        stream = delivered_files(spark, f"{ws}/landing", **limit).writeStream.foreachBatch(handle)
        stream.option("checkpointLocation", f"{ws}/{name}-checkpoint").trigger(availableNow=True).start().awaitTermination()
        return batches, handler

    names = [f"day-{day}.csv" for day in range(1, 4)]
    together, table = arrivals("together")
    assert together == [names]
    # Each file is stored whole in one part, not in a part for each task that parsed it.
    assert len(table.delivered.read().inputFiles()) == len(names)
    one_by_one, same = arrivals("alone", bytes_per_trigger=1)
    assert one_by_one == [[name] for name in names]
    assert _bag(same.read()) == _bag(table.read())


def test_files_that_arrive_together_share_their_parts(spark, files):
    feed = ValidatedFeed(spark, new_workspace(spark, "feed"), TRAFFIC_ACCIDENTS)
    feed(files[0].union(files[1]).union(files[3]), 0)
    assert feed.files.read().count() == 3
    assert len(feed.files.read().inputFiles()) == 1


def test_nothing_is_looked_up_before_the_first_write(spark, tmp_path):
    from civicflow.sources.by_file import FileBatches, FileRows

    batch = spark.createDataFrame([("a.csv",)], "file_name string")
    for kind in (FileRows, FileBatches):
        assert kind(spark, f"{tmp_path}/none", batch.schema).unseen(batch) is batch


def test_records_of_a_file_are_parsed_where_they_are_stored(spark, monkeypatch):
    parsed = []
    handler = StreamedTable(spark, new_workspace(spark, "dealt"), TRAFFIC_ACCIDENTS)
    monkeypatch.setattr(handler.delivered, "keep", parsed.append)
    days = [_file(spark, day, *[_record(str(i), f"2018-01-{day:02d}") for i in range(40)]) for day in (1, 2)]
    handler(days[0].union(days[1]), 0)
    rows = parsed[0].select("file_name", F.spark_partition_id().alias("task"))
    tasks = rows.groupBy("file_name").agg(F.countDistinct("task"), F.count("task"))
    assert _bag(tasks) == Counter([("day-1.csv", 1, 40), ("day-2.csv", 1, 40)])
