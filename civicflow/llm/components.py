"""Connected components of a graph given as links, without a driver-side union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; a root is its component's smallest node.

    ``links`` has two integer columns ``a, b``; loops and repeats are ignored, and
    no links give no rows.  Alternates two star steps: each node passes its
    smallest neighbour on to its larger neighbours, then to its smaller ones.
    Hubs are only ever reduced with ``min``, which combines before the shuffle.
    Every round is written out, and a checksum tells when nothing moved.
    """
    ordered = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root")
    stars = stage(ordered.distinct(), "components")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))"), F.expr("bit_xor(xxhash64(root, node, 1))")).first()
        if now == before or not now[0]:
            return stars
        before = now
        both = stars.select("node", F.col("root").alias("other")).union(stars.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        outward = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
        nearest = outward.groupBy("node").agg(F.min("root").alias("low"))
        inward = outward.join(nearest, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).where("node > root")
        stars = stage(inward.union(nearest).distinct(), "components")
