"""Refresh a stored table from delivered CSV extracts.

A refresh validates every delivered file, rejects files with any bad record
whole, and applies the accepted files one at a time in delivery order
(``delivered_at``, then ``file_name``).  Applying files one by one would
mean one full join of the stored table per file; instead each mode is
computed for all files at once, with a result equal to the file-by-file
definition:

**merge** -- applying a file replaces every stored row of each key in the
file by the file's rows for that key.  After all files, a key's rows are
therefore those of the *last* accepted file holding the key, or the stored
rows when no file holds it.  That is one grouped ``max`` of the delivery
position per key, a semi join to keep the winning file's rows, and an anti
join to drop replaced stored rows.

**gated** -- applying a file updates key-matched rows (plain equality, null
never matches) from one matching file row and appends the file only when no
stored row matched.  Keys of the stored table change only by appends, so
whether a file is appended depends on (a) whether any of its keys is in the
original table, and (b) whether it shares a key with an earlier appended
file.  Both are found with joins over keys, deciding candidate files in
rounds with only file names reaching the driver.  A
row's final values then come from the last accepted file holding its key
that was applied after the row was stored.

Each run writes the refreshed table as a new snapshot and records the files
applied, so a restart skips files already applied and a failed run leaves
the previous snapshot readable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators import merge
from civicflow.schemas import SERVICE_REQUESTS, TableSpec
from civicflow.sources import extracts
from civicflow.sources.snapshots import SnapshotTable

POSITION = "_delivery"

# Columns a gated refresh never writes: the request source channel is read
# from the file but neither updated nor inserted.
GATED_SKIPPED = {SERVICE_REQUESTS.name: ("case_source",)}


def with_position(rows: DataFrame) -> DataFrame:
    """Add the delivery position ``(delivered_at, file_name)`` as one ordered struct."""
    return rows.withColumn(POSITION, F.struct("delivered_at", "file_name"))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of accepted files with their delivery position.

    ``parsed`` holds parsed records, best staged (see
    :func:`civicflow.sources.extracts.stage_records`).
    """
    return with_position(extracts.accepted_records(parsed))


def merge_files(stored: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply all accepted files, in delivery order, in merge mode."""
    keys = list(spec.key)
    last = rows.groupBy(*keys).agg(F.max(POSITION).alias("_last"))
    winners = rows.join(
        last, merge.null_safe_on(rows, last, keys) & (rows[POSITION] == last["_last"]), "left_semi"
    )
    kept = merge.remove_keys(stored.select(*spec.names), rows, keys)
    return kept.unionByName(winners.select(*spec.names))


def _appended_files(stored: DataFrame, rows: DataFrame, spec: TableSpec) -> list[str]:
    """Files a gated refresh appends, decided in delivery order.

    A file is a candidate when none of its keys matches the original stored
    table; a candidate is appended unless it shares a key with an earlier
    appended file.  The decision runs in rounds over the candidates' keys:
    every undecided candidate that no earlier undecided candidate shares a
    key with is appended, then undecided candidates sharing a key with those
    are blocked.  The earliest undecided file is always appended, so rounds
    end; usually one or two suffice.  Each round is a grouped ``min`` and a
    semi join; only file names reach the driver.
    """
    keys = list(spec.key)
    keyed = rows.where(merge.all_not_null(keys)).select(*keys, "file_name", POSITION).distinct()
    matching = keyed.join(stored.select(*keys), keys, "left_semi").select("file_name").distinct()
    files = rows.select("file_name", POSITION).distinct()
    candidates = files.join(matching, "file_name", "left_anti")
    undecided = {r["file_name"] for r in candidates.collect()}
    if not undecided:
        return []
    cand_keys = keyed.join(candidates.select("file_name"), "file_name", "left_semi").persist()
    appended: list[str] = []
    try:
        while undecided:
            open_keys = cand_keys.where(F.col("file_name").isin(sorted(undecided)))
            first = open_keys.groupBy(*keys).agg(F.min(POSITION).alias("_first"))
            waiting = {
                r["file_name"]
                for r in open_keys.join(first, keys)
                .where(F.col(POSITION) != F.col("_first"))
                .select("file_name").distinct().collect()
            }
            free = undecided - waiting
            appended += sorted(free)
            undecided -= free
            if not undecided:
                break
            taken = cand_keys.where(F.col("file_name").isin(sorted(free))).select(*keys)
            blocked = {
                r["file_name"]
                for r in cand_keys.where(F.col("file_name").isin(sorted(undecided)))
                .join(taken, keys, "left_semi").select("file_name").distinct().collect()
            }
            undecided -= blocked
    finally:
        cand_keys.unpersist()
    return appended


def gated_files(stored: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply all accepted files, in delivery order, in gated mode."""
    keys = list(spec.key)
    skipped = GATED_SKIPPED.get(spec.name, ())
    columns = [c for c in spec.names if c not in skipped]
    appended = _appended_files(stored, rows, spec)
    origin = "_origin"
    base = stored.select(*spec.names).withColumn(
        origin, F.lit(None).cast(rows.schema[POSITION].dataType)
    )
    added = rows.where(F.col("file_name").isin(appended)).select(
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) if c in skipped else F.col(c)
          for c in spec.names],
        F.col(POSITION).alias(origin),
    )
    current = base.unionByName(added)
    winners = merge.winner_per_key(rows, keys, columns, rank=POSITION)
    newer = F.col(origin).isNull() | (F.col("_w._rank") > F.col(origin))
    return merge.apply_winners(current, winners, keys, columns, newer_than=newer).select(*spec.names)


def refreshed_table(stored: DataFrame, parsed: DataFrame, spec: TableSpec,
                    mode: str = "merge") -> DataFrame:
    """The stored table after applying every accepted file of the parsed records."""
    rows = accepted_rows(parsed)
    if mode == "merge":
        return merge_files(stored, rows, spec)
    if mode == "gated":
        return gated_files(stored, rows, spec)
    raise ValueError(f"unknown refresh mode {mode!r}")


@dataclass
class RefreshOutcome:
    table: DataFrame
    version: int
    applied_files: DataFrame


def run_refresh(store: SnapshotTable, extract: DataFrame, spec: TableSpec,
                mode: str = "merge", initial: DataFrame | None = None,
                quarantine: SnapshotTable | None = None) -> RefreshOutcome:
    """Refresh the table kept in ``store`` and publish the result as a new snapshot.

    The table is created (from ``initial``, or empty with the declared
    schema) when the store holds none.  Files already applied to the newest
    snapshot are skipped before parsing, so a restart after a stop applies no
    file twice.
    Bad records of rejected files are written to ``quarantine`` when given.
    """
    if store.exists():
        stored = store.read()
        extract = extract.join(store.applied_files(), "file_name", "left_anti")
    elif initial is not None:
        # First run: start from the given table where it lies, without a copy.
        stored = initial
    else:
        stored = store.spark.createDataFrame([], spec.nullable_schema)
    parsed = extracts.stage_records(
        extracts.parse_records(extract, spec), f"{store.location}/_staging/{uuid.uuid4().hex}"
    )
    if quarantine is not None:
        quarantine.write(extracts.bad_records(parsed).select(F.lit(spec.name).alias("source"), "*"))
    new_files = extracts.file_status(parsed).where("accepted").select("file_name")
    version = store.write(refreshed_table(stored, parsed, spec, mode), applied_files=new_files)
    return RefreshOutcome(store.read(version), version, new_files)


def change_summary(stored: DataFrame, parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Per accepted file, in delivery order, how a merge refresh changes keys and rows.

    Each file is measured against the table as it stands just before the
    file is applied: ``new_keys`` (keys without stored rows),
    ``replaced_keys`` (keys with stored rows), ``rows_removed`` and
    ``rows_added``.
    """
    keys = list(spec.key)
    rows = accepted_rows(parsed)
    per_key = rows.groupBy(*keys, "file_name", POSITION).agg(F.count(F.lit(1)).alias("_n"))
    # Rows a key holds just before a file: those of the previous file with the key.
    w = Window.partitionBy(*keys).orderBy(POSITION)
    per_key = per_key.withColumn("_prev", F.lag("_n").over(w)).withColumn(
        "_first", F.row_number().over(w) == F.lit(1)
    )
    base = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_stored"))
    joined = per_key.join(base, merge.null_safe_on(per_key, base, keys), "left").select(
        "file_name", POSITION, "_n",
        F.when(F.col("_first"), F.coalesce(F.col("_stored"), F.lit(0)))
        .otherwise(F.col("_prev")).alias("_before"),
    )
    return (
        joined.groupBy("file_name")
        .agg(
            F.count_if(F.col("_before") == F.lit(0)).alias("new_keys"),
            F.count_if(F.col("_before") > F.lit(0)).alias("replaced_keys"),
            F.sum("_before").cast("long").alias("rows_removed"),
            F.sum("_n").cast("long").alias("rows_added"),
        )
        .select(F.lit(spec.name).alias("source"), "file_name", "new_keys", "replaced_keys",
                "rows_removed", "rows_added")
    )
