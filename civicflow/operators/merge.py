"""Keyed maintenance of a stored table from a batch of delivered rows.

Two families of behaviour are offered:

* **merge** (:func:`upsert_merge`): every stored row whose key occurs in the
  batch is replaced by all batch rows of that key, and new keys are
  inserted.  Keys compare null-equal-to-null, so running the same batch
  twice changes nothing.
* **gated** (:func:`update_matched`, :func:`insert_if_no_match`,
  :func:`upsert_gated`): key-matched stored rows are overwritten from one
  matching batch row, and the batch is appended only when no stored row
  matched at all.  Keys compare with plain equality, so a null never
  matches.  This reproduces a classic ``UPDATE ... ; INSERT ... WHERE NOT
  EXISTS`` script whose ``NOT EXISTS`` is not correlated.

All operators are joins and aggregates over the key columns.  Choosing the
batch row that wins a key is a grouped ``max`` over a struct, computed
partially before the shuffle, so a key held by a third of the rows costs one
partial aggregate per partition.  Joins of the (possibly skewed) stored
table against one row per key are left for adaptive execution, which splits
skewed partitions of the stored side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(keys: Sequence[str], prefix: str = "") -> Column:
    cond = None
    for k in keys:
        c = F.col(f"{prefix}{k}").isNotNull()
        cond = c if cond is None else cond & c
    return cond


def distinct_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch's distinct keys (null a value like any other)."""
    return batch.select(*keys).distinct()


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def remove_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key, null equal to null, occurs nowhere in the batch."""
    bk = distinct_keys(batch, keys)
    return target.join(bk, null_safe_on(target, bk, keys), "left_anti")


def upsert_merge(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace all stored rows of every batch key by the batch rows of that key.

    Output: stored rows of keys absent from the batch, then every batch row
    (all target columns, as delivered).  Applying the same batch twice gives
    the same result.
    """
    return remove_keys(target, batch, keys).unionByName(batch.select(*target.columns))


def winner_per_key(batch: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   rank: str | None = None) -> DataFrame:
    """One batch row per non-null key: ``keys`` plus struct ``_w`` of ``columns``.

    When several batch rows share a key, the greatest ``rank`` wins (if
    given), then the greatest row by column order; any choice would be
    valid, this one is deterministic.
    """
    fields = ([F.col(rank).alias("_rank")] if rank else []) + [F.col(c) for c in columns]
    return (
        batch.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(F.max(F.struct(*fields)).alias("_w"))
    )


def apply_winners(target: DataFrame, winners: DataFrame, keys: Sequence[str],
                  columns: Sequence[str], newer_than: Column | None = None) -> DataFrame:
    """Overwrite ``columns`` of stored rows that match a winner by plain key equality.

    ``newer_than`` (a condition over the target and ``_w._rank``) limits
    which matches apply; by default every match does.  Row count is kept.
    """
    joined = target.join(winners, list(keys), "left")
    hit = F.col("_w").isNotNull()
    if newer_than is not None:
        hit = hit & newer_than
    out = []
    for c in target.columns:
        if c in columns and c not in keys:
            out.append(F.when(hit, F.col(f"_w.{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_matched(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Overwrite stored rows whose key equals some batch row's key, nulls included.

    Every column except ``keep`` takes the value of one matching batch row.
    Rows whose key holds a null never match.  Row count is unchanged.
    """
    columns = [c for c in target.columns if c not in keep]
    winners = winner_per_key(batch, keys, columns)
    return apply_winners(target, winners, keys, columns)


def any_match(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> Column:
    """Boolean column: does any stored row equal any batch row on the key (nulls never)?

    Evaluated once as an uncorrelated ``EXISTS`` subquery that stops at the
    first match.
    """
    bk = batch.where(all_not_null(keys)).select(*keys)
    return target.select(*keys).join(bk, list(keys), "left_semi").exists()


def insert_rows(batch: DataFrame, columns: Sequence[str], null_columns: Sequence[str] = ()) -> DataFrame:
    """Batch rows shaped as the target: ``null_columns`` set to null."""
    return batch.select(
        *[F.lit(None).cast(batch.schema[c].dataType).alias(c) if c in null_columns else F.col(c)
          for c in columns]
    )


def insert_if_no_match(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                       null_columns: Sequence[str] = ()) -> DataFrame:
    """Append the whole batch only if no stored row matches any batch row.

    Otherwise the stored rows come back unchanged.  ``null_columns`` are
    stored as null in appended rows.
    """
    added = insert_rows(batch, target.columns, null_columns).where(~any_match(target, batch, keys))
    return target.unionByName(added)


def upsert_gated(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Update key-matched rows, and append the batch only when nothing matched.

    Both steps see the stored table as it was before either; ``keep``
    columns are never updated and are stored as null in appended rows.
    Nothing is removed, so the row count never falls.
    """
    updated = update_matched(target, batch, keys, keep)
    added = insert_rows(batch, target.columns, keep).where(~any_match(target, batch, keys))
    return updated.unionByName(added)
