"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Each table keeps another subset of the 64 fingerprint bits.  The subsets are
built so that any ``radius`` bits are all left out by at least one table: every
bit gets a vector of ``radius + 1`` binary digits, and a table keeps the bits
whose vector has odd overlap with the table's own.  Any ``radius`` vectors leave
a direction free, so two fingerprints within the radius agree in some table.
No link is lost, unlike with random hash tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import connected_components
from civicflow.llm.staging import stage, words

BITS = 64
# Fingerprints compared in one task at a time; larger groups are cut into blocks of this size.
BLOCK = 2048


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash over word shingles with A-Z in lower case, as a signed 64-bit number.

    A bit is set if it is set in over half of the shingles' XXH64 hashes, repeats
    included.  A text with fewer words than a shingle is one shingle; without
    words the fingerprint is zero.
    """
    found = words(text)
    if not found:
        return 0
    found = [w.lower() for w in found]
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(found))
    last = ends[size - 1 :].tolist()
    first = starts[: len(last)].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(first, last, strict=True)), np.uint64, len(last))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at : at + 8192].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks, as signed numbers, of which one misses any given ``radius`` bits."""
    vectors = 2 ** (radius + 1)
    of_bit = [1 + bit % (vectors - 1) for bit in range(BITS)]
    masks = [sum(1 << bit for bit in range(BITS) if (of_bit[bit] & table).bit_count() % 2) for table in range(1, vectors)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def spanning_links(codes: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints joined by steps of at most ``radius`` bits.

    Walks from fingerprint to fingerprint and drops what it has reached, so a
    group of near copies costs little more than one pass and gives one link a
    member, not one a pair.
    """
    # Unsigned, as numpy counts the bits of a negative number's absolute value.
    left = np.unique(codes.view(np.uint64))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(left ^ here) <= radius
            if near.any():
                hits = left[near]
                left = left[~near]
                reached.extend(hits)
                yield np.full(len(hits), here).view(np.int64), hits.view(np.int64)


def near_links(codes: DataFrame, radius: int, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``code`` that connect all within ``radius`` bits.

    Buckets of two are settled by the bucket's smallest and largest member.
    Larger ones are compared in tasks of bounded size: a bucket is dealt into
    blocks by hash, and each pair of blocks is one piece of work.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius)])
    tables = codes.select("code", F.posexplode(masks).alias("table", "mask"))
    # One hash names a bucket of a table.  Buckets that share one by chance cost a comparison, no link.
    keyed = tables.select("code", F.xxhash64("table", F.col("code").bitwiseAND(F.col("mask"))).alias("bucket"))
    buckets = keyed.groupBy("bucket").agg(
        F.count("*").alias("members"), F.min("code").alias("a"), F.max("code").alias("b")
    )
    buckets = stage(buckets.where("members > 1"), "simhash-buckets")
    pairs = buckets.where((F.col("members") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))

    crowded = buckets.where("members > 2").select("bucket", F.ceil(F.col("members") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int")
    work = (
        keyed.join(crowded, "bucket")
        .select("code", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("code").alias("codes"))
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for codes in batch["codes"] for pair in spanning_links(np.asarray(codes, np.int64), radius)]
            if found:
                yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    return pairs.select("a", "b").union(work.select("codes").mapInPandas(link, "a long, b long"))


def _coded(docs: DataFrame, shingle: int, *columns: Column | str) -> DataFrame:
    """The ``columns`` of ``docs`` and each text's fingerprint ``code``, written out."""

    @F.pandas_udf("long")
    def code(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return stage(docs.select(*columns, code.asNondeterministic()(F.col("text")).alias("code")), "simhash-codes")


def _rooted(coded: DataFrame, first: Column, radius: int) -> DataFrame:
    """``code, first, root`` per distinct fingerprint; ``root`` is the smallest fingerprint of its group."""
    distinct = stage(coded.groupBy("code").agg(first.alias("first")), "simhash-distinct")
    roots = connected_components(near_links(distinct.select("code"), radius))
    return distinct.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, code, component_id`` per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to, a document's
    own included.  Null and empty texts have fingerprint zero and are linked like
    any other; repeated rows are copies of each other; an empty table gives no rows.
    Copies share one fingerprint, and only distinct fingerprints are compared.
    """
    coded = _coded(docs, shingle, "doc_id")
    rooted = _rooted(coded, F.min("doc_id"), radius)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return coded.join(rooted.join(smallest, "root").select("code", "component_id"), "code", "left").select("doc_id", "code", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each group of near duplicates, with the columns of ``docs``: that of smallest ``doc_id``, null last.

    Rows are told apart by ``doc_id`` and text together, so different texts
    without a ``doc_id``, or with the same one, each stay.
    """
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest")
    coded = _coded(docs, shingle, "doc_id", digest)
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest"))
    first = _rooted(coded, smallest, radius).groupBy("root").agg(F.min("first").alias("first"))
    kept = first.select(F.col("first.doc_id").alias("_kept"), F.col("first.digest").alias("_digest"))
    rows = docs.select("doc_id", digest, F.struct(*docs.columns).alias("doc"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept")) & (F.col("digest") == F.col("_digest"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("doc.*")
