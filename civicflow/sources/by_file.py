"""Rows of delivered files, stored file by file with Spark's own Parquet writer.

Each file is one partition, which Spark puts in place whole when its write job
commits.  A file that is written again, as after a restart, replaces itself, so a
repeated step leaves nothing twice and needs no record of what was done before.
:class:`FileBatches` makes one partition of all files that come together instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.sources.tables import path_exists

PARTITION = "of_file"
# Records of one file that a task parses and writes together; longer files are dealt out.
RECORDS_PER_PART = 25_000


def file_by_file(records: DataFrame) -> DataFrame:
    """Bring the records of each file together, long files in blocks, with a few tasks per core.

    Done with raw records, this moves them once for parsing and storing, and far
    less than their typed rows would take.
    """
    session = records.sparkSession
    tasks = min(int(session.conf.get("spark.sql.shuffle.partitions")), 4 * session.sparkContext.defaultParallelism)
    return records.repartition(tasks, "file_name", F.floor(F.col("record_no") / RECORDS_PER_PART))


class FileRows:
    """Rows with a ``file_name``, kept at ``location`` by file."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    def read(self) -> DataFrame:
        """All rows stored so far; none before the first write."""
        return self._stored().select(*self.schema.names)

    def _stored(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(PARTITION, T.StringType())])
        if not path_exists(self.spark, self.location):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.location)

    def unseen(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` whose file is not stored yet.

        The names of the micro-batch's files are looked up as partitions: no other
        file's rows are read, however many there are.
        """
        if not path_exists(self.spark, self.location):
            return batch
        names = [row["file_name"] for row in batch.select("file_name").distinct().collect()]
        stored = self._stored().where(F.col(PARTITION).isin(names)).select(PARTITION).distinct()
        known = [row[PARTITION] for row in stored.collect()]
        return batch.where(~F.col("file_name").isin(known)) if known else batch

    def keep(self, rows: DataFrame) -> None:
        """Store whole files; rows of the same files that are there already are replaced.

        A file's rows should lie together (see :func:`file_by_file`), or each task writes a part of every file.
        """
        writer = rows.select(*self.schema.names, F.col("file_name").alias(PARTITION)).write
        writer.partitionBy(PARTITION).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.location)


class FileBatches(FileRows):
    """Rows with a ``file_name``, kept at ``location`` by the write that brought them.

    All files of a write share its parts, so many small files cost no more than one
    large file.  They are put in place at once, or not at all.  Nothing is replaced:
    only files that are not stored yet may be kept.
    """

    def unseen(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` whose file is not stored yet."""
        if not path_exists(self.spark, self.location):
            return batch
        names = [row["file_name"] for row in batch.select("file_name").distinct().collect()]
        stored = self.read().where(F.col("file_name").isin(names)).select("file_name").distinct()
        known = [row["file_name"] for row in stored.collect()]
        return batch.where(~F.col("file_name").isin(known)) if known else batch

    def keep(self, rows: DataFrame) -> None:
        """Store whole files that are not stored yet."""
        named = rows.select(*self.schema.names, F.lit(uuid.uuid4().hex).alias(PARTITION))
        writer = named.write.partitionBy(PARTITION).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.location)
