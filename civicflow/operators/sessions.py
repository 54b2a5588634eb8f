"""Gap-based clustering (sessionisation) of timestamped rows within groups.

Rows of one group belong to one cluster when they are joined by a chain of
gaps no larger than ``gap``.  The textbook plan, a ``lag`` and a running
count over a window partitioned by the group, sends a whole group to one
task; a group holding a third of the table would then be one task.  Here
time is cut into buckets of width ``gap`` and every window is partitioned by
(group, bucket) instead:

1. A row's predecessor is the previous row of its bucket, or else the
   latest row of the previous bucket: a row two or more buckets back is
   always more than ``gap`` away.
2. A row starts a cluster when it has no predecessor within ``gap``.
3. A row's cluster start is the latest start at or before it in its
   bucket, or else the latest start of an earlier bucket, found with a
   running maximum over one summary row per (group, bucket).

Only the summary rows (at most the time span divided by ``gap`` per group)
are ordered per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.dates import epoch_micros, from_epoch_micros


def cluster_starts(df: DataFrame, groups: Sequence[str], ts: str, gap_hours: float,
                   alias: str = "cluster_start") -> DataFrame:
    """Add ``alias``: the timestamp of the first row of each row's cluster."""
    gap = int(gap_hours * 3_600_000_000)
    g = list(groups)
    rows = df.withColumn("_t", epoch_micros(ts)).withColumn("_b", F.floor(F.col("_t") / F.lit(gap)))
    in_bucket = Window.partitionBy(*g, "_b").orderBy("_t")
    bucket_last = rows.groupBy(*g, "_b").agg(F.max("_t").alias("_prev_bucket_last")).withColumn(
        "_b", F.col("_b") + F.lit(1))
    marked = (
        rows.withColumn("_prev", F.lag("_t").over(in_bucket))
        .join(bucket_last, [*g, "_b"], "left")
        .withColumn("_prev", F.coalesce("_prev", "_prev_bucket_last"))
        .withColumn("_start", F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > F.lit(gap)))
        .withColumn("_start_t", F.when(F.col("_start"), F.col("_t")))
    )
    # A range frame, so rows with equal timestamps all see a start among them.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_local", F.max("_start_t").over(running))
    summary = marked.groupBy(*g, "_b").agg(F.max("_start_t").alias("_bucket_start"))
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_bucket_start").over(earlier)).select(
        *g, "_b", "_carry")
    start_micros = F.coalesce("_local", "_carry")
    out = marked.join(summary, [*g, "_b"], "left").withColumn(
        alias, from_epoch_micros(start_micros))
    return out.drop("_t", "_b", "_prev", "_prev_bucket_last", "_start", "_start_t", "_local", "_carry")


def duplicate_request_clusters(sr: DataFrame, gap_hours: float = 48.0) -> DataFrame:
    """Requests of the same topic and address created in a chain of gaps of at most ``gap_hours``.

    One row per cluster of two or more requests: topic, incident_address_1,
    first and last creation time, requests, and how many were closed as
    duplicates.  Exact duplicate rows are separate requests.

    Requests are counted per creation time first, so a burst of them at one address
    reaches the windows as one row per moment.
    """
    keys = ["topic", "incident_address_1"]
    kept = sr.where(
        F.col("topic").isNotNull() & F.col("incident_address_1").isNotNull()
        & F.col("case_created_dttm").isNotNull()
    )
    moments = kept.groupBy(*keys, "case_created_dttm").agg(
        F.count(F.lit(1)).alias("_requests"),
        F.count_if(F.col("case_status") == F.lit("Closed - Duplicate")).alias("_closed"),
    )
    clustered = cluster_starts(moments, keys, "case_created_dttm", gap_hours)
    return (
        clustered.groupBy(*keys, "cluster_start")
        .agg(
            F.min("case_created_dttm").alias("first_created"),
            F.max("case_created_dttm").alias("last_created"),
            F.sum("_requests").alias("requests"),
            F.sum("_closed").alias("closed_as_duplicate"),
        )
        .where(F.col("requests") >= F.lit(2))
        .select(*keys, "first_created", "last_created", "requests", "closed_as_duplicate")
    )
