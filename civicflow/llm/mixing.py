"""Mixing sources to target weights with Sainte-Laguë apportionment.

The mix is made of equal blocks of words.  Blocks are seats, sources are
parties: the highest quotients ``target / (2 * seats + 1)`` win them.  Each
source then deals its blocks to its shards (hash buckets of documents) by the
same rule, so every shard knows an integer quota and picks its documents in
seeded order on its own: no global sort, and no task that holds a whole source.

A shard whose quota exceeds its words repeats all its documents as often as
that takes; what is left over is taken from the front of the seeded order, the
last document in part.  Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.staging import WORD_PATTERN, seeded_hash, stage

BLOCK_WORDS = 16
# Size a source's shards are planned for; each has one document taken in part.
SHARD_WORDS = 1_000_000
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """What ``mix`` needs of each row: ``doc_id, source, size`` and a hash of the text."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))


def apportion(parties: DataFrame, group: list[str], order: list[str], votes: str, seats: str) -> DataFrame:
    """Add ``quota``: the seats each party wins by Sainte-Laguë within its group.

    ``votes`` are non-negative weights and ``seats`` the group's integer number
    of seats, the same on all its rows.  Equal quotients go to the party that is
    first in ``order``.  Rounding each party's proportional share misses the
    number of seats by a few; only those few are awarded, or taken back, by
    comparing quotients, so the work does not grow with the number of seats.
    A group without votes gets no seats.
    """
    whole = Window.partitionBy(*group)
    share = F.col(votes) * F.col(seats) / F.col("_total")
    rounded = (
        parties.withColumn("_total", F.sum(votes).over(whole))
        .withColumn("_base", F.when(F.col("_total") > 0, F.floor(share + 0.5)).otherwise(0).cast("long"))
        .withColumn("_open", F.when(F.col("_total") > 0, F.col(seats) - F.sum("_base").over(whole)).otherwise(0))
    )
    # Seats to award lie above the rounded share, seats to take back below it.
    step = F.explode_outer(F.when(F.col("_open") != 0, F.sequence(F.lit(0), F.abs("_open") - 1)))
    seat = F.when(F.col("_open") > 0, F.col("_base") + F.col("_step")).otherwise(F.col("_base") - 1 - F.col("_step"))
    quotient = F.when(F.col("_seat") >= 0, F.col(votes) / (2 * F.col("_seat") + 1))
    best = F.when(F.col("_open") > 0, -F.col("_quotient")).otherwise(F.col("_quotient"))
    contest = (
        rounded.select("*", step.alias("_step"))
        .withColumn("_seat", seat)
        .withColumn("_quotient", quotient)
        .withColumn("_place", F.row_number().over(Window.partitionBy(*group).orderBy(best.asc_nulls_last(), *order, "_step")))
    )
    won = F.when((F.col("_place") <= F.abs("_open")) & F.col("_quotient").isNotNull(), F.signum("_open")).otherwise(0)
    return (
        contest.groupBy(*parties.columns, "_base").agg(F.sum(won).cast("long").alias("_change"))
        .withColumn("quota", F.col("_base") + F.col("_change"))
        .drop("_base", "_change")
    )


def source_targets(sizes: DataFrame, weight_cycle: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS) -> DataFrame:
    """Target words per source: ``source, source_size, target``.

    Sources in code-point order, null last, get the weights of ``weight_cycle``
    in turn and share all words by weight.  No target exceeds ``most`` times its
    source's size; what it cannot use goes to the others by weight.  Sources
    that reach their ceiling first are those with the least ``ceiling / weight``,
    so one ordered pass over the sources finds them all.
    """
    # One row per source from here on, already summed.
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in weight_cycle])
    per_source = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(weight_cycle)))
        .withColumn("_most", (most * F.col("source_size")).cast("double"))
        .withColumn("_level", F.col("_most") / F.col("_weight"))
    )
    filling = everything.orderBy("_level", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    # The common level if this source and all that fill up later stay below their
    # ceilings; the first source of which that is true sets it.
    level = F.struct(F.row_number().over(filling).alias("place"), (rest / F.sum("_weight").over(onward)).alias("value"))
    return (
        per_source.withColumn("_try", level)
        .withColumn("_water", F.min(F.when(F.col("_try.value") <= F.col("_level"), F.col("_try"))).over(everything)["value"])
        .withColumn("target", F.least("_most", F.coalesce(F.col("_water") * F.col("_weight"), F.col("_most"))))
        .select("source", "source_size", "target")
    )


def mix(
    sizes: DataFrame,
    targets: DataFrame,
    seed: int = 17,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    most: int = MOST_REPEATS,
) -> DataFrame:
    """Add ``source_size, target, taken`` to rows of ``doc_id, source, size, text_hash``.

    ``taken`` counts the words the mix takes from a row, repeats included; it is
    at most ``most`` times the row's size.  The same input and seed give the same
    result.  Documents without ``doc_id``, or with the same one, are told apart by
    ``text_hash`` and taken each on its own; a null source is a source; empty documents give nothing; an empty table gives no rows.
    ``sizes`` is read several times, so stage it first.
    """
    per_source = targets.withColumn("_all", F.lit(0)).withColumn(
        "_seats", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    )
    quotas = apportion(per_source, ["_all"], ["source"], "target", "_seats").withColumn(
        "_shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    )
    quotas = stage(quotas.select(F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("_seats"), "_shards"), "mix-quotas")
    sharded = sizes.join(quotas, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sharded = sharded.withColumn("_shard", F.pmod(seeded_hash(seed, "doc_id", "text_hash"), F.col("_shards")))

    per_shard = sharded.groupBy("source", "_shard", "_seats").agg(F.sum("size").alias("_words"))
    units = apportion(per_shard, ["source"], ["_shard"], "_words", "_seats")
    units = units.select(
        F.col("source").alias("_source"), F.col("_shard").alias("_unit"), "_words",
        F.least(F.col("quota") * block_words, F.col("_words") * most).alias("_quota"),
    )

    seeded = Window.partitionBy("source", "_shard").orderBy(seeded_hash(seed + 1, "doc_id", "text_hash"), "doc_id", "size")
    start = F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rounds = F.when(F.col("_words") > 0, F.floor(F.col("_quota") / F.col("_words"))).otherwise(0)
    left_over = F.col("_quota") - F.col("_rounds") * F.col("_words")
    return (
        sharded.withColumn("_start", start)
        .join(units, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_unit")), "left")
        .withColumn("_rounds", rounds)
        .withColumn("_part", F.greatest(F.lit(0), F.least(F.col("size"), left_over - F.col("_start"))))
        .withColumn("taken", (F.col("_rounds") * F.col("size") + F.col("_part")).cast("long"))
        .drop("_seats", "_shards", "_shard", "_start", "_source", "_unit", "_words", "_quota", "_rounds", "_part")
    )


def mix_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix of ``docs`` itself: whole copies, and the front part of documents taken in part.

    Columns are those of ``docs``; ``n_chars`` follows the text where it exists.
    A document taken several times becomes as many rows.  Equal rows are taken alike:
    each as often as the one of them that is taken most.
    """
    sizes = stage(document_sizes(docs), "mix-sizes")
    identity = ["doc_id", "source", "size", "text_hash"]
    taken = mix(sizes, source_targets(sizes), seed).where("taken > 0").groupBy(*identity).agg(F.max("taken").alias("taken"))
    kept = taken.select(*[F.col(c).alias(f"_{c}") for c in taken.columns])
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"), "text", F.struct(*docs.columns).alias("doc"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in identity]
    copies = F.ceil(F.col("_taken") / F.col("_size")).cast("int")
    left = (F.col("_taken") - F.col("_copy") * F.col("_size")).cast("int")
    front = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)), 1, F.greatest(left, F.lit(0))), " ")
    mixed = (
        rows.join(kept, same)
        .withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
        .withColumn("text", F.when(left >= F.col("_size"), F.col("text")).otherwise(front))
    )
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
