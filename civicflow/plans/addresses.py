"""Patterns of request addresses: likely double spellings, and topics that follow one another."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.session import staged


def pieces(text: str) -> Column:
    """The different runs of three characters, with A-Z in lower case; shorter texts are one piece."""
    small = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(small, at, F.lit(3))))


def address_spelling_pairs(requests: DataFrame, tenths: int = 7) -> DataFrame:
    """Pairs of address spellings with equal numbers that share at least ``tenths`` tenths of their pieces.

    Pieces are ranked from rare to common.  Two spellings that are similar enough
    share one of their first, rarest pieces, so only spellings that do, and whose
    numbers agree, are compared.  A pair that shares several is compared at the first.
    """
    numbers = F.array_join(F.regexp_extract_all("address", F.lit("([0-9]+)")), ",")
    spellings = requests.where("incident_address_1 is not null").groupBy(F.col("incident_address_1").alias("address")).agg(F.count("*").alias("requests"))
    spellings = staged(spellings.select("address", "requests", numbers.alias("numbers"), pieces("address").alias("pieces")), "address-spellings")
    listed = spellings.select("address", "numbers", F.explode("pieces").alias("piece"))
    frequency = listed.groupBy("numbers", "piece").agg(F.count("*").alias("n")).where("n > 1")
    # Pieces that no other spelling with these numbers has cannot make a pair, but count in the rank.
    ranked = listed.join(frequency, ["numbers", "piece"], "left").groupBy("address").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "piece"))).alias("ranked")
    )
    size = F.size("ranked")
    rarest = F.slice("ranked", F.lit(1), size - F.floor((size * tenths + 9) / 10).cast("int") + 1)
    first = ranked.select("address", F.transform(rarest, lambda p: p["piece"]).alias("rarest"))
    ready = spellings.join(first, "address")
    keyed = ready.select("*", F.explode("rarest").alias("piece"))
    a, b = keyed.alias("a"), keyed.alias("b")
    sizes = F.size("a.pieces"), F.size("b.pieces")
    shared = F.size(F.array_intersect("a.pieces", "b.pieces"))
    met = F.get(F.array_intersect("a.rarest", "b.rarest"), F.lit(0)) == F.col("a.piece")
    candidates = a.join(b, (F.col("a.numbers") == F.col("b.numbers")) & (F.col("a.piece") == F.col("b.piece")) & (F.col("a.address") < F.col("b.address")))
    near = candidates.where((10 * F.least(*sizes) >= tenths * F.greatest(*sizes)) & met).select(
        F.col("a.address").alias("address_a"), F.col("b.address").alias("address_b"),
        shared.alias("shared"), (sizes[0] + sizes[1]).alias("both"),
        F.col("a.requests").alias("requests_a"), F.col("b.requests").alias("requests_b"),
    )
    either = F.col("both") - F.col("shared")
    return near.where(10 * F.col("shared") >= tenths * either).select(
        "address_a", "address_b", (F.col("shared") / either).alias("similarity"), "requests_a", "requests_b"
    )


def topic_sequences_by_address(requests: DataFrame, least_addresses: int = 2) -> DataFrame:
    """Sequences of up to three request topics that at least ``least_addresses`` addresses show.

    An address shows a sequence if it has requests with these topics, each created
    later than the one before.  The earliest request of the first topic leaves most
    room for the rest, so each step needs only the earliest time at which a
    sequence can end, never the combinations of requests.
    """
    known = requests.where("topic is not null and incident_address_1 is not null and case_created_dttm is not null")
    seen = known.select(F.col("incident_address_1").alias("address"), "topic", F.col("case_created_dttm").alias("at")).distinct()
    seen = staged(seen, "address-topics")
    spans = seen.groupBy("address", "topic").agg(F.min("at").alias("since"), F.max("at").alias("until"))
    single = spans.select("address", F.col("topic").alias("first_topic"), F.col("since").alias("ended"))
    double = single.join(seen, "address").where("at > ended").groupBy("address", "first_topic", F.col("topic").alias("second_topic")).agg(F.min("at").alias("ended"))
    triple = double.join(spans, "address").where("until > ended").select("address", "first_topic", "second_topic", F.col("topic").alias("third_topic"))

    def counted(shown: DataFrame, *topics: str) -> DataFrame:
        return shown.groupBy(*topics).agg(F.count("*").alias("addresses")).where(F.col("addresses") >= least_addresses)

    names = ["first_topic", "second_topic", "third_topic"]
    levels = [staged(counted(shown, *names[:n]), "topic-sequences") for n, shown in enumerate((single, double, triple), 1)]
    result = levels[0].withColumn("follow_share", F.lit(None).cast("double"))
    for n in (2, 3):
        start = levels[n - 2].withColumnRenamed("addresses", "started")
        share = F.col("addresses") / F.col("started")
        result = result.unionByName(levels[n - 1].join(start, names[: n - 1]).withColumn("follow_share", share).drop("started"), allowMissingColumns=True)
    return result.select(*names, "addresses", "follow_share")
