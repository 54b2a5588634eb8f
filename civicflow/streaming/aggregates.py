"""Stateful streaming aggregations over the validated feeds and appended rows.

They use Spark's own state store: watermarks bound state where late data
is dropped, de-duplication keeps each key once, and grouped aggregates are
updated per micro-batch.  Results go to a :class:`ResultTable` sink, which
stores the groups that each micro-batch updated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.dates import hour_start, season
from civicflow.functions.names import name_key
from civicflow.sources.tables import path_exists
from civicflow.streaming.feeds import event_instant

ACCIDENT_KEY = ["incident_id", "reported_date", "offense_type_id"]
REQUEST_KEY = ["case_summary", "case_created_dttm"]

BATCH = "batch_id"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class ResultTable:
    """``foreachBatch`` sink: each micro-batch stores its updated groups; readers take the newest row per key.

    Keys are null-safe.  With ``complete``, every micro-batch holds the whole
    result and readers take the newest one.  Micro-batches are partitions, and a
    replayed one replaces itself.  Their numbers come from the stream's
    checkpoint, so a new checkpoint needs a new ``location``.
    """

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, keys: Sequence[str],
                 complete: bool = False):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.complete = complete

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        writer = updates.select(*self.schema.names, F.lit(batch_id).cast("long").alias(BATCH)).write
        writer.partitionBy(BATCH).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.location)

    def read(self) -> DataFrame:
        """The present result; no rows before the first micro-batch."""
        if not path_exists(self.spark, self.location):
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])).parquet(self.location)
        columns = self.schema.names
        if self.complete:
            newest = rows.agg(F.max(BATCH)).first()[0]
            return rows.where(F.col(BATCH) == newest).select(*columns)
        values = [c for c in columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max(F.struct(BATCH, *values)).alias("_newest"))
        return newest.select(*[c if c in self.keys else F.col(f"_newest.{c}").alias(c) for c in columns])


def daily_new_accidents(feed: DataFrame, late_after: str = "7 days") -> DataFrame:
    """Distinct accident keys per calendar day of report, state bounded by a watermark.

    The feed has already dropped records earlier than the exact per-file
    watermark; Spark's watermark here lags it by one millisecond more, so it
    never drops a record the feed kept, and it lets de-duplication state and
    finished days be evicted.
    """
    return (
        feed.where(F.col("reported_date").isNotNull())
        .withColumn("_event", event_instant("reported_date"))
        .withWatermark("_event", f"{late_after} 1 millisecond")
        .dropDuplicates(["incident_id", "_event", "offense_type_id"])
        .groupBy(F.window("_event", "1 day"), F.col("reported_date").cast("date").alias("day"))
        .agg(F.count(F.lit(1)).alias("accidents"))
        .select("day", "accidents")
    )


def latest_request_state(feed: DataFrame) -> DataFrame:
    """Latest delivered status and closing time per request key, and its delivery count."""
    latest = F.max(F.struct("delivered_at", "file_name", "record_no", "case_status",
                            "case_closed_dttm"))
    return (
        feed.groupBy(*REQUEST_KEY)
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("deliveries"))
        .select(
            *REQUEST_KEY,
            F.col("_latest.case_status").alias("case_status"),
            F.col("_latest.case_closed_dttm").alias("case_closed_dttm"),
            F.col("_latest.case_closed_dttm").isNull().alias("is_open"),
            "deliveries",
        )
    )


def hourly_new_requests(feed: DataFrame) -> DataFrame:
    """Distinct request keys per creation hour and neighbourhood name key."""
    return (
        feed.where(F.col("case_created_dttm").isNotNull())
        .select(*REQUEST_KEY, name_key("neighborhood").alias("name_key"))
        .dropDuplicates([*REQUEST_KEY, "name_key"])
        .groupBy(hour_start("case_created_dttm").alias("window_start"), "name_key")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def accidents_per_season(rows: DataFrame) -> DataFrame:
    """Typed accidents per season of first occurrence, maintained as rows stream in."""
    return (
        rows.select(season("first_occurrence_date").alias("season"), "offense_type_id")
        .groupBy("season")
        .agg(F.count("offense_type_id").alias("accidents_per_season"))
    )


def start(aggregate: DataFrame, sink: ResultTable, checkpoint: str, mode: str = "update",
          available_now: bool = False, state_parts: int | None = None) -> StreamingQuery:
    """Start an aggregation stream into ``sink``; ``available_now`` stops once caught up.

    Every micro-batch writes each part of the state anew, even one without changes.
    ``state_parts`` is their number (default: the session's shuffle partitions); it
    holds for the life of the checkpoint.
    """
    writer = (
        aggregate.writeStream.outputMode(mode).foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = aggregate.sparkSession.conf
    before = conf.get(SHUFFLE_PARTITIONS)
    # The stream takes over the session's settings as it starts.
    conf.set(SHUFFLE_PARTITIONS, state_parts or before)
    try:
        return writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, before)
