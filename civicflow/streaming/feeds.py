"""Streams of delivered files and the validated feed built from them.

Delivered extract files land in a folder as Parquet files, each with one or more whole
delivered CSV files (rows of ``file_name``, ``delivered_at``, ``record_no``, ``record``).
Spark's file stream source picks them up oldest first.  A micro-batch takes the
files that have arrived by then, up to ``bytes_per_trigger``: a file that comes
alone is handled at once, and a backlog of many files is handled together.

Whether a file is accepted depends on all of its records, which a streaming
operator cannot see at once, so validation runs per micro-batch in
``foreachBatch``: the batch is parsed and staged once, whole files are
accepted or rejected, bad records are kept apart, and accepted typed records
are published to a *validated feed* together; downstream streams see each
file entirely or not at all.

Downstream queries read the feed as a stream and use Spark's own stateful
operators (watermarks, de-duplication, windowed and grouped aggregation).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions.dates import epoch_micros, wall_clock
from civicflow.plans import quality
from civicflow.schemas import EXTRACT_SCHEMA, TableSpec
from civicflow.sources import extracts
from civicflow.sources.by_file import FileBatches

FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("accepted", T.BooleanType()), T.StructField("latest", T.TimestampNTZType()),
])

STATUS_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()), T.StructField("records", T.LongType()),
    T.StructField("bad_records", T.LongType()), T.StructField("accepted", T.BooleanType()),
])


# Landed Parquet that one micro-batch takes, and at most repeats after a stop.
BYTES_PER_TRIGGER = 128 << 20


def delivered_files(spark: SparkSession, landing: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Stream of extract records from files landing in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(EXTRACT_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing)
    )


def appended_rows(spark: SparkSession, folder: str, schema: T.StructType,
                  files_per_trigger: int = 1) -> DataFrame:
    """Stream of rows appended to a table folder as new Parquet files."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def event_instant(c: str) -> Column:
    """A ``timestamp`` carrying the same wall-clock value as ``timestamp_ntz`` column ``c``.

    Watermarks and time windows need ``timestamp``; reading the wall-clock
    microseconds as UTC keeps every comparison zone free.
    """
    return F.timestamp_micros(epoch_micros(c))


class ValidatedFeed:
    """``foreachBatch`` handler publishing accepted typed records of delivered files.

    ``late_column`` and ``late_after`` enable an exact lateness cut: before
    each file, in delivery order, the watermark is the latest
    ``late_column`` of all records of earlier accepted files minus
    ``late_after``; records earlier than it are left out of the feed.
    Records with a null ``late_column`` are then left out too.

    ``rows`` is the feed, ``bad`` holds the bad records of every rejected
    file, and ``files`` one row per file seen, written last.  After a stop in
    between, the replayed batch stores only files that the feed lacks.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec,
                 late_column: str | None = None, late_after: dt.timedelta = dt.timedelta(0)):
        self.spec = spec
        self.staging = f"{location}/staging"
        self.late_column = late_column
        self.late_after = late_after
        position = EXTRACT_SCHEMA.fields[:3]
        self.rows = FileBatches(spark, f"{location}/rows", T.StructType([*position, *spec.nullable_schema.fields]))
        self.bad = FileBatches(spark, f"{location}/bad", extracts.BAD_RECORD_SCHEMA)
        self.files = FileBatches(spark, f"{location}/files", FILES_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = extracts.stage_records(
            extracts.parse_records(self.files.unseen(batch), self.spec), f"{self.staging}/{uuid.uuid4().hex}")
        latest = F.max(self.late_column) if self.late_column else F.lit(None).cast("timestamp_ntz")
        # One row per file, which all steps below read.
        files = extracts.stage_records(extracts.file_status(parsed).join(
            parsed.groupBy("file_name").agg(latest.alias("latest")), "file_name"), f"{self.staging}/{uuid.uuid4().hex}")
        accepted = files.where("accepted")
        if self.late_column:
            before = self.files.read().where("accepted").agg(F.max("latest")).first()[0]
            rows = self._in_time(parsed, accepted, before)
        else:
            rows = parsed.join(accepted, "file_name", "left_semi")
        # Streams may have read a file's rows already, so these are never written anew.
        self.rows.keep(rows.join(self.rows.unseen(accepted), "file_name", "left_semi"))
        rejected = self.bad.unseen(files.where(~F.col("accepted")))
        self.bad.keep(extracts.bad_records(parsed).join(rejected, "file_name", "left_semi"))
        self.files.keep(files)

    def _in_time(self, parsed: DataFrame, accepted: DataFrame, before: dt.datetime | None) -> DataFrame:
        """Records of accepted files that are no earlier than their file's watermark."""
        # One row per file of the micro-batch, so one task can order them.
        earlier = Window.orderBy("delivered_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
        latest = F.max("latest").over(earlier)
        if before is not None:
            latest = F.greatest(latest, wall_clock(before))
        cuts = accepted.select("file_name", (latest - F.lit(self.late_after)).alias("_cut"))
        event = F.col(self.late_column)
        return parsed.join(cuts, "file_name").where(
            event.isNotNull() & (F.col("_cut").isNull() | (event >= F.col("_cut"))))


def read_feed(spark: SparkSession, feed: ValidatedFeed) -> DataFrame:
    """The validated feed as a stream; each accepted file arrives whole."""
    return (
        spark.readStream.schema(feed.rows.schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(feed.rows.location)
    )


class FileStatusReport:
    """``foreachBatch`` handler that judges each delivered file once, as it arrives.

    ``status`` has one final row per file, rejected files included.  Files reported
    before are left out, so a restart resumes after the last reported one, and a
    row never changes later.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spec = spec
        self.status = FileBatches(spark, location, STATUS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.status.keep(quality.extract_status(self.status.unseen(batch), self.spec))
