"""Reading the stored and delivered tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; scans prune columns and push filters down."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def service_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SERVICE_REQUESTS.name)


def traffic_accidents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRAFFIC_ACCIDENTS.name)


def request_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SERVICE_REQUESTS.extract_table)


def accident_extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRAFFIC_ACCIDENTS.extract_table)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any store Spark can reach)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The stored table ``name``, or None if no load has created it yet."""
    if not path_exists(spark, f"{root.rstrip('/')}/{name}.parquet"):
        return None
    return read_table(spark, root, name)


def ensure_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists; read it.

    An existing table is left untouched (``ignore`` save mode), so calling
    this twice changes nothing.
    """
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)
