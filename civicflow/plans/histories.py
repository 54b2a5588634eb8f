"""One consolidated row per accident, and every version of a request that was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS
from civicflow.sources.extracts import accepted_records


def accident_incidents(accidents: DataFrame) -> DataFrame:
    """One row per ``incident_id`` from the rows of its offenses; equal rows count as one.

    ``neighborhood_id`` is the one on most rows, the smallest among equals.  Rows
    are counted per accident and neighbourhood first, so nothing but counts and the
    few different offense types is gathered per accident.
    """
    involved = {"bicycle_involved": "bicycle_ind", "pedestrian_involved": "pedestrian_ind"}
    distinct = accidents.select(*TRAFFIC_ACCIDENTS.names).distinct()
    by_name = distinct.groupBy("incident_id", "neighborhood_id").agg(
        F.count("*").alias("n"),
        F.collect_set("offense_type_id").alias("types"),
        F.min("first_occurrence_date").alias("occurred"),
        F.min("reported_date").alias("reported"),
        *[F.max(F.col(flag) == 1).alias(name) for name, flag in involved.items()],
    )
    most_frequent = F.min(F.when(F.col("neighborhood_id").isNotNull(), F.struct((-F.col("n")).alias("rank"), "neighborhood_id")))
    return by_name.groupBy("incident_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("offense_types"),
        F.min("occurred").alias("first_occurrence_date"),
        F.min("reported").alias("reported_date"),
        most_frequent["neighborhood_id"].alias("neighborhood_id"),
        *[F.max(name).alias(name) for name in involved],
    )


def request_version_history(parsed: DataFrame) -> DataFrame:
    """Every version of each delivered request, with the time for which it held.

    ``parsed`` has the staged records of all files; only accepted files count.  A
    file's last record of a key is its state of that key.  A state starts a new
    version if any column differs from the state before it, so a return to earlier
    values is a new version, and an unchanged delivery adds none.
    """
    key = list(SERVICE_REQUESTS.key)
    others = [name for name in SERVICE_REQUESTS.names if name not in key]
    state = F.struct(*others)
    # A key has at most one state per file left when its states are put in order.
    states = accepted_records(parsed).groupBy(*key, "file_name", "delivered_at").agg(F.max_by(state, "record_no").alias("state"))
    in_order = Window.partitionBy(*key).orderBy("delivered_at", "file_name")
    before = F.lag("state").over(in_order)
    changed = before.isNull() | ~F.col("state").eqNullSafe(before)
    versions = states.withColumn("changed", changed).where("changed").drop("changed")
    return versions.select(
        *[F.col(name) if name in key else F.col(f"state.{name}").alias(name) for name in SERVICE_REQUESTS.names],
        F.row_number().over(in_order).alias("version"),
        "file_name",
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(in_order).alias("valid_to"),
    )
