"""Grouped counts, winners per group and rank pairing.

Winners per group are found with one aggregate of ``min`` over a struct
instead of a sorted window: the aggregate is computed partially on each
partition before the shuffle, so a hot group costs no more than any other
and nothing is sorted.  Ties are broken by the candidate value, ascending,
with null last, which is always one of the answers a plain ``row_number``
over the count alone could give.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], counted: str | None = None,
             alias: str = "n") -> DataFrame:
    """Grouped count: rows (``counted`` None) or non-null values of ``counted``.

    Null keys form their own groups.
    """
    measure = F.count(F.lit(1)) if counted is None else F.count(F.col(counted))
    return df.groupBy(*keys).agg(measure.alias(alias))


def _winner(df: DataFrame, groups: Sequence[str], measure: str, candidate: str,
            largest: bool) -> DataFrame:
    m = F.col(measure)
    ordered = F.struct(
        (-m if largest else m).alias("_m"),
        F.col(candidate).isNull().alias("_null"),
        F.col(candidate).alias("_c"),
    )
    best = df.groupBy(*groups).agg(F.min(ordered).alias("_best"))
    sign = -1 if largest else 1
    return best.select(
        *groups,
        (F.col("_best._m") * F.lit(sign)).alias(measure),
        F.col("_best._c").alias(candidate),
    )


def top_per_group(df: DataFrame, groups: Sequence[str], measure: str,
                  candidate: str) -> DataFrame:
    """One row per group holding the candidate with the largest measure."""
    return _winner(df, groups, measure, candidate, largest=True)


def bottom_per_group(df: DataFrame, groups: Sequence[str], measure: str,
                     candidate: str) -> DataFrame:
    """One row per group holding the candidate with the smallest measure."""
    return _winner(df, groups, measure, candidate, largest=False)


def number_by_count(df: DataFrame, measure: str, candidate: str,
                    alias: str = "rank") -> DataFrame:
    """Number all rows 1..n by descending measure; ties take consecutive numbers.

    The window has no partition, so all rows meet in one task.  Callers use
    it only on already aggregated data whose size is bounded by the domain
    (at most 367 month-days).
    """
    order = Window.orderBy(F.col(measure).desc(), F.col(candidate).asc_nulls_last())
    return df.withColumn(alias, F.row_number().over(order))


def dense_rank_within(df: DataFrame, groups: Sequence[str], measure: str,
                      alias: str = "count_rank", max_rank: int | None = None) -> DataFrame:
    """Dense rank of ``measure`` (largest first) within each group, optionally cut at ``max_rank``.

    Ties share a rank, so cutting at ``k`` can keep more than ``k`` rows.
    Spark plans the cut as a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(measure).desc())
    ranked = df.withColumn(alias, F.dense_rank().over(w))
    if max_rank is not None:
        ranked = ranked.where(F.col(alias) <= F.lit(max_rank))
    return ranked


def pair_by_rank(left: DataFrame, right: DataFrame, rank: str = "rank") -> DataFrame:
    """Inner join of two numbered tables on their position."""
    return left.join(right, rank, "inner")


def null_safe_join_condition(left: DataFrame, right: DataFrame,
                             keys: Sequence[str]) -> Column:
    """``left.k <=> right.k`` for every key, null equal to null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
