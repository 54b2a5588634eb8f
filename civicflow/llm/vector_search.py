"""Exact top-k search by inner product, term at a time.

Vectors are rows of integer weights, and each component is a term with a list of
postings.  Queries and candidates are cut into blocks.  One task takes a block of
each, adds every query weight times a term's postings to dense score arrays, and
keeps the best ``k`` per query; the best of all blocks are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.staging import stage

CANDIDATES = 16_384
# A stored vector is sent out once for each block of queries, so blocks are as large as a task can hold.
QUERIES = 16_384
# Query rows scored together; the score array is this high and a candidate block wide.
ROWS = 16


def quantized(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(rows: pd.Series) -> np.ndarray:
    """Weights as one matrix; shorter vectors lack the last terms."""
    width = max(map(len, rows), default=0)
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones the first places."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)]))


def search_block(asked: pd.DataFrame, stored: pd.DataFrame, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its best candidates of the block: its place in ``asked``, their ids and scores."""
    stored = stored.sort_values("vec_id", kind="stable")
    ids, weights, queries = stored["vec_id"].to_numpy(), _matrix(stored["weights"]), _matrix(asked["weights"])
    postings = [(at := np.flatnonzero(column), column[at]) for column in weights.T]
    for top in range(0, len(queries), ROWS):
        rows = queries[top : top + ROWS]
        scores, gains = np.zeros((2, len(rows), len(ids)), np.int64)
        for term in range(min(rows.shape[1], len(postings))):
            at, weight = postings[term]
            using = np.flatnonzero(rows[:, term])
            if len(at) == len(ids) and len(using) == len(rows):
                scores += np.multiply.outer(rows[:, term], weight, out=gains)
            else:
                scores[np.ix_(using, at)] += np.multiply.outer(rows[using, term], weight)
        for place, (query_id, row) in enumerate(zip(asked["vec_id"].iloc[top : top + ROWS], scores, strict=True), top):
            others = ids != query_id
            best = _best(row[others], k)
            yield place, ids[others][best], row[others][best]


def top_k(vectors: DataFrame, queries: Column, k: int = 5, candidates: int = CANDIDATES, query_rows: int = QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best partners of each query vector.

    ``vectors`` has ``vec_id`` and ``weights`` (integers); ``queries`` is a condition
    on it that marks the query rows.  Every row is a candidate, except rows with the
    query's own ``vec_id``.  Ties go to the smaller ``vec_id``.  Repeated rows count
    once, as query and as candidate; different vectors that share a ``vec_id`` are
    searched each on its own.  Rows without id or weights take no part; with fewer
    than ``k`` partners all are returned.
    """
    usable = vectors.where("vec_id is not null and weights is not null")
    distinct = usable.select("vec_id", "weights", queries.alias("asks")).groupBy("vec_id", "weights").agg(F.bool_or("asks").alias("asks"))
    rows = stage(distinct.withColumn("key", F.monotonically_increasing_id()), "vectors")
    size = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    stored_blocks, query_blocks = (max(1, math.ceil(n / most)) for n, most in ((size["all"], candidates), (size["asking"], query_rows)))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    stored = rows.select("key", "vec_id", "weights", F.lit(False).alias("asks"), own(stored_blocks).alias("s"), each(query_blocks).alias("q"))
    asked = rows.where("asks").select("key", "vec_id", "weights", "asks", each(stored_blocks).alias("s"), own(query_blocks).alias("q"))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asked = block[block["asks"]]
        found = list(search_block(asked, block[~block["asks"]], k)) if len(asked) else []
        places = np.repeat([p for p, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)
        return pd.DataFrame({
            "key": asked["key"].to_numpy()[places],
            "query_id": asked["vec_id"].to_numpy()[places],
            "vec_id": np.concatenate([i for _, i, _ in found] or [[]]).astype(np.int64),
            "score": np.concatenate([s for _, _, s in found] or [[]]).astype(np.int64),
        })

    best = stored.union(asked).groupBy("s", "q").applyInPandas(search, "key long, query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
