"""A stored table kept as a series of complete Parquet snapshots.

Parquet has no transactions, and overwriting a path that is being read
deletes the data under the reader.  A :class:`SnapshotTable` therefore never
overwrites: each write goes to a new numbered folder
``<location>/snapshot-<n>``, and a snapshot counts only once Spark's output
committer has written its ``_SUCCESS`` marker at job commit.  Readers take
the newest complete snapshot, so while a write runs, and after one fails,
they keep seeing the previous complete table.  One writer per location is
assumed.

Beside the snapshots, ``applied`` holds one partition per snapshot with the names
of the delivered files that it newly took in, so a restarted refresh can skip
them.  Names are written before the data, and count only if the snapshot of
the same number is complete.

File system access goes through Hadoop's ``FileSystem`` of the session, so
locations may be on any store Spark can write (HDFS, object stores, local).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPLIED_SCHEMA = "file_name string, snapshot int"
_SNAPSHOT = re.compile(r"^snapshot-(\d{8})$")


class SnapshotTable:
    """Versioned table at ``location``; see the module description."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.location).getFileSystem(conf)

    # -- locations --------------------------------------------------------
    def _dir(self, version: int) -> str:
        return f"{self.location}/snapshot-{version:08d}"

    def versions(self) -> list[int]:
        """Numbers of all snapshot folders, complete or not, ascending."""
        root = self._Path(self.location)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            m = _SNAPSHOT.match(status.getPath().getName())
            if m and status.isDirectory():
                found.append(int(m.group(1)))
        return sorted(found)

    def complete_versions(self) -> list[int]:
        done = self._fs.globStatus(self._Path(f"{self.location}/snapshot-*/_SUCCESS")) or []
        return sorted(int(status.getPath().getParent().getName().split("-")[1]) for status in done)

    def latest_version(self) -> int | None:
        done = self.complete_versions()
        return done[-1] if done else None

    # -- reading ------------------------------------------------------------
    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The newest complete snapshot (or the given one)."""
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no complete snapshot under {self.location}")
        return self.spark.read.parquet(self._dir(v))

    def applied_files(self) -> DataFrame:
        """``file_name`` of the delivered files that complete snapshots have taken in."""
        path = f"{self.location}/applied"
        if not self._fs.exists(self._Path(path)):
            return self.spark.createDataFrame([], "file_name string")
        rows = self.spark.read.schema(APPLIED_SCHEMA).parquet(path)
        return rows.where(F.col("snapshot").isin(self.complete_versions())).select("file_name")

    # -- writing ------------------------------------------------------------
    def write(self, df: DataFrame, applied_files: DataFrame | None = None) -> int:
        """Write ``df`` as the next snapshot and return its number.

        ``applied_files`` names, in ``file_name``, the delivered files that it newly takes in.
        The snapshot is published by the job commit; a failed write leaves
        an incomplete folder that readers ignore.
        """
        version = max(self.versions(), default=0) + 1
        if applied_files is not None:
            # Names left by a write that failed later keep their number, so take a free one.
            while self._fs.exists(self._Path(f"{self.location}/applied/snapshot={version}")):
                version += 1
            applied_files.select("file_name").write.parquet(f"{self.location}/applied/snapshot={version}")
        df.write.mode("errorifexists").parquet(self._dir(version))
        return version

    def ensure(self, schema: T.StructType) -> DataFrame:
        """Create an empty first snapshot with ``schema`` when none exists; return the table.

        An existing table is left untouched, so calling this twice changes nothing.
        """
        if not self.exists():
            empty = self.spark.createDataFrame([], schema)
            self.write(empty)
        return self.read()


def empty_like(df: DataFrame) -> DataFrame:
    """A staging table with no rows and exactly ``df``'s columns, types and order."""
    return df.limit(0)
