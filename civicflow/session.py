"""Session settings and the shared working folder of jobs that write tables.

Jobs that store snapshots, quarantine tables or streaming checkpoints write
under a shared working folder.  On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir`` (shared storage every executor and
the driver can reach); it is read from the session, never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job expects; the session owner decides whether to apply them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams that keep a row per key hold it on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Settings fixed when executors start.  The CSV conversion of a wide record
# compiles to large methods; HotSpot does not JIT-compile methods above 8000
# bytes of bytecode unless told to, and interpreted they run slower.  Worth
# it for large loads; short jobs spend more on compiling than they gain.
LAUNCH_CONF = {
    "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared working folder: set spark.checkpoint.dir for the cluster"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the shared working folder, unique to this call."""
    return f"{checkpoint_root(spark)}/civicflow/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared working folder and read it back.

    For results that several later steps read: nothing upstream runs twice, and
    a lost executor costs a read of files that all others can reach.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
