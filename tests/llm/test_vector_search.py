"""Top-k search against scoring every pair."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from civicflow.llm import vector_search


def test_matches_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, [float(rng.choice([0, 0, 0.5, -0.25, rng.random()])) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # ties
    odd = [(2000, None), (2010, [1.0, None]), (2020, [math.nan, 1.0]), (2030, [math.inf, 1.0]), (2040, []), (2050, [0.1]), (None, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    vectors = frame.select("vec_id", vector_search.quantized(F.col("embedding")).alias("weights"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 10 == 0, candidates=64, query_rows=8)
    weights = {i: [math.floor(256 * x) for x in v] for i, v in rows + [(2040, []), (2050, [0.1])]}
    expected = set()
    for q in (i for i in weights if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(weights[q], weights[i])), i) for i in weights if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_repeated_rows_take_no_places(spark):
    rows = [(0, [1])] * 5 + [(0, [-1])] + [(i, [i]) for i in range(1, 9)] + [(8, [8])] * 5
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, weights array<long>"), F.col("vec_id") == 0)
    expected = [(0, rank, 9 - rank, 9 - rank) for rank in range(1, 6)] + [(0, rank, rank, -rank) for rank in range(1, 6)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_fewer_partners_than_asked_for_and_none(spark):
    rows = spark.createDataFrame([(0, [1]), (1, [2]), (2, [2])], "vec_id long, weights array<long>")
    assert [tuple(r) for r in vector_search.top_k(rows, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert vector_search.top_k(rows.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0
