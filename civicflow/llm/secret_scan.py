"""Finding credentials in texts, and telling live ones from copied examples.

Patterns give candidates.  How a candidate's value spreads over the corpus tells
what it is: examples from manuals are copied by many owners, a live credential
stays with the one that made the mistake.  Values are compared by their hash.

Everything is a DataFrame expression.  Positions come from the lengths of the
text between matches, summed up in a window over the matches of one text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.staging import stage


class Kind(NamedTuple):
    """A pattern for candidates; matches count if ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Kind("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    Kind("hex", r"([0-9a-f]{24,})", 1, 24),
)
# Long mixed runs that no rule names; they count only where one owner has them.
OPAQUE = Kind("opaque", r"(\b(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{32,})", 1, 32)


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """All matches of a kind in a text, each with the number of characters since the one before."""
    pattern = F.lit(kind.pattern)
    whole, value = (F.regexp_extract_all(text, pattern, F.lit(group)) for group in (0, kind.group))
    parts = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.split(text, kind.pattern, -1).alias("gap"))

    def measured(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(number).alias("kind"),
            index.alias("index"),
            F.length(part["gap"]).cast("long").alias("gap"),
            F.length(part["whole"]).cast("long").alias("length"),
            (F.length(part["value"]) >= kind.least).alias("counts"),
            F.sha2(part["value"], 256).alias("value_hash"),
        )

    # The text behind the last match has no match beside it.
    found = F.filter(F.transform(parts, measured), lambda part: part["length"].isNotNull())
    return F.when(text.rlike(kind.pattern), found)


def find_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", most_owners: int = 1, kinds: tuple[Kind, ...] = KINDS
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with a number each, and the secrets found in their texts.

    The first table has ``row, doc_id``.  The second has ``row, kind`` (position in
    ``kinds``, then ``OPAQUE``), ``start, end`` in characters, ``value_hash``,
    ``repositories`` and ``owners`` (how many different ones hold the value) and
    ``live``: whether at most ``most_owners`` do.  Matches of ``kinds`` are all
    listed; opaque runs only if they are live and outside all other matches.

    A null owner or repository counts as one of its own; null and empty texts hold
    nothing; repeated rows are searched one by one and add no owners.
    """
    all_kinds = (*kinds, OPAQUE)
    text = F.col("text")
    found = F.flatten(F.array_compact(F.array(*[_matches(text, number, kind) for number, kind in enumerate(all_kinds)])))
    rows = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.col(repository).alias("repository"),
            F.col(owner).alias("owner"),
            found.alias("found"),
        ),
        "secret-candidates",
    )
    before = Window.partitionBy("row", "found.kind").orderBy("found.index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("found.gap") + F.col("found.length")).over(before)
    placed = rows.select("row", "repository", "owner", F.explode("found").alias("found")).select(
        "row", "repository", "owner", "found.*", end.alias("end")
    )
    placed = placed.where("counts").withColumn("start", F.col("end") - F.col("length"))
    candidates = stage(_outside_others(placed, len(kinds)), "secret-candidates")

    # Copies combine before each shuffle, so a value that half the corpus holds costs no more than others.
    holders = candidates.select("value_hash", "owner", "repository").distinct().groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
    spread = holders.groupBy("value_hash").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    secrets = (
        candidates.join(spread, "value_hash")
        .withColumn("live", F.col("owners") <= most_owners)
        .where(F.col("live") | (F.col("kind") < len(kinds)))
    )
    return rows.select("row", "doc_id"), secrets.select("row", "kind", "start", "end", "value_hash", "repositories", "owners", "live")


def _outside_others(placed: DataFrame, opaque: int) -> DataFrame:
    """Drop opaque runs that overlap a match of another kind in the same text."""
    named = F.col("kind") < opaque
    by_start = Window.partitionBy("row").orderBy("start", "kind")
    earlier = F.max(F.when(named, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(named, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    return placed.withColumn("free", named | free).where("free").drop("free")


def list_spans(rows: DataFrame, secrets: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Per row: how many secrets of each kind, and all spans as ``kind:start:end`` text.

    ``base_spans`` leaves out opaque runs.  Spans stand in the order of their start,
    then of their kind; rows without any have empty texts.
    """
    names = F.array(*[F.lit(kind.name) for kind in (*kinds, OPAQUE)])
    span = F.struct("start", "kind", "end")
    counts = [F.count_if(F.col("kind") == number).alias(f"n_{kind.name}") for number, kind in enumerate(kinds)]
    grouped = secrets.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("found"), *counts)

    def listed(found: Column) -> Column:
        texts = F.transform(found, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
        return F.coalesce(F.array_join(texts, ","), F.lit(""))

    base = F.filter("found", lambda s: s["kind"] < len(kinds))
    return rows.join(grouped, "row", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{kind.name}", F.lit(0)).alias(f"n_{kind.name}") for kind in kinds],
        listed(base).alias("base_spans"),
        listed(F.col("found")).alias("spans"),
    )
