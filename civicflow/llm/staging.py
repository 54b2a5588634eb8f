"""Intermediate tables and stable hashes shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.session import new_workspace

# A word is a maximal run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs a read, and nothing upstream is computed twice.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; ``bytes.split`` cuts at ASCII white space only."""
    return text.encode("utf-8", "replace").split() if text else []


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the columns that another ``seed`` makes another one."""
    return F.xxhash64(F.lit(seed).cast("long"), *cols)


def bounded_sample(df: DataFrame, key: str, most_rows: int, seed: int) -> DataFrame:
    """All rows if there are at most ``most_rows``, else about that many, chosen by a hash of ``key``.

    Tasks filter on their own, so only the sample ever moves.  ``df`` is read twice.
    """
    total, range_ = df.count(), 1_000_000_007
    if total <= most_rows:
        return df
    return df.where(F.pmod(seeded_hash(seed, key), F.lit(range_)) < int(range_ * most_rows / total))
