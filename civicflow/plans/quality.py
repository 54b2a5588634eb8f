"""Data-quality jobs over the stored tables and the delivered extracts.

All checks are single grouped aggregates.  Counting different rows per key
is done as two aggregates (first by key and whole row, then by key), both
combined on each partition before the shuffle, so a key held by a third of
the table never gathers its raw rows in one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators import merge
from civicflow.schemas import SERVICE_REQUESTS, TRAFFIC_ACCIDENTS, TableSpec
from civicflow.sources import extracts

log = logging.getLogger(__name__)


class RuleViolation(Exception):
    """Raised when a stored table breaks one of its declared rules."""


def rule_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations per declared rule of one table, in one pass.

    Rules: ``max_length`` for every text column (characters, not bytes;
    nulls never break it) and ``not_null`` for required columns.  Columns:
    table_name, column_name, rule, limit, violations.  Rules with no
    violation are listed too.
    """
    checks = []
    for name in spec.text_columns:
        limit = spec.max_length[name]
        checks.append((name, "max_length", limit, F.length(name) > F.lit(limit)))
    for name in sorted(spec.required):
        checks.append((name, "not_null", None, F.col(name).isNull()))
    counted = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, _, cond) in enumerate(checks)])
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.lit(limit).cast("int").alias("limit"),
            F.col(f"c{i}").alias("violations"),
        )
        for i, (name, rule, limit, _) in enumerate(checks)
    ])
    return counted.select(F.inline(rows)).select(
        F.lit(spec.name).alias("table_name"), "column_name", "rule", "limit", "violations"
    )


def validate_tables(tables: list[tuple[DataFrame, TableSpec]], strict: bool = True) -> DataFrame:
    """Rule counts of several tables; with ``strict``, fail after reporting all counts.

    The counts are a few dozen rows, one per rule, so they are collected to
    decide; the job fails with every count in its message.
    """
    report = None
    for df, spec in tables:
        part = rule_counts(df, spec)
        report = part if report is None else report.unionByName(part)
    if strict:
        rows = report.collect()
        for r in rows:
            log.info("%s.%s %s: %d", r["table_name"], r["column_name"], r["rule"], r["violations"])
        broken = [r for r in rows if r["violations"] > 0]
        if broken:
            detail = "; ".join(
                f"{r['table_name']}.{r['column_name']} {r['rule']}={r['violations']}" for r in broken
            )
            raise RuleViolation(f"{len(broken)} rule(s) broken: {detail}")
    return report


def duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge keys held by two or more rows: rows and different rows per key.

    Keys group null with null; rows compare on every column, nulls equal.
    """
    keys = list(spec.key)
    per_row = df.groupBy(*spec.names).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= F.lit(2))
    )


def exact_duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Total, distinct and surplus rows of one table (whole-row equality, nulls equal)."""
    per_row = df.groupBy(*spec.names).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(spec.name).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def extract_status(extract: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per delivered file of one source: records, bad records, accepted."""
    parsed = extracts.parse_records(extract, spec)
    return extracts.all_file_status(extract, parsed).select(
        F.lit(spec.name).alias("source"), "file_name", "delivered_at", "records", "bad_records",
        "accepted",
    )


def quarantine(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Every failure of every bad record of one source (staged parsed records)."""
    return extracts.bad_records(parsed).select(
        F.lit(spec.name).alias("source"), "file_name", "record_no", "column_name", "reason",
        "raw_record",
    )


EVENT_TIME = {
    SERVICE_REQUESTS.name: "case_created_dttm",
    TRAFFIC_ACCIDENTS.name: "reported_date",
}


def late_records(parsed: DataFrame, spec: TableSpec, days: float = 7.0) -> DataFrame:
    """Per accepted file of staged records: records, records over ``days`` late, and the worst lateness in days."""
    rows = extracts.accepted_records(parsed)
    event = EVENT_TIME[spec.name]
    micros = F.timestamp_diff("MICROSECOND", F.col(event), F.col("delivered_at"))
    lateness = micros.cast("double") / F.lit(86_400_000_000.0)
    return (
        rows.select("file_name", lateness.alias("_late"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_late") > F.lit(days)).alias("late_records"),
            F.max("_late").alias("max_lateness_days"),
        )
        .select(F.lit(spec.name).alias("source"), "file_name", "records", "late_records",
                "max_lateness_days")
    )


def composite_key_matches(stored: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys (no null part) present on both sides, with row counts on each side.

    Both sides are counted per key before the join, so the join sees one
    row per key and side.
    """
    keys = list(spec.key)
    left = stored.where(merge.all_not_null(keys)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stored_rows"))
    right = batch.where(merge.all_not_null(keys)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("batch_rows"))
    return left.join(right, keys, "inner").select(*keys, "stored_rows", "batch_rows")

