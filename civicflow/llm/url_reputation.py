"""Judging URLs by fixed rules and by the reputation of their hosts.

A host's share of bad pages is estimated from labelled pages.  Hosts with few
labels borrow from their registered domain, domains from their suffix, and
suffixes from the whole: each level is the beta prior of the next, with a
strength fitted to how much the groups of that level really differ.  A host is
blocked once even the low end of its posterior is bad, so hosts that are merely
unknown pass.  Only DataFrame operations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts so."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _sentences(text: str, end: str, least: int = 30) -> Column:
    """Hashes of a text's different sentences of at least ``least`` characters; ``end`` is a pattern that also ends one."""
    parts = F.transform(F.split(text, rf"(?:{end})|(?<=[.!?])\s+"), F.trim)
    return F.transform(F.array_distinct(F.filter(parts, lambda part: F.length(part) >= least)), lambda part: F.xxhash64(part))


def outcomes_by_text(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id, bad`` of the pages that hold text of labelled documents.

    ``pages`` has ``page_id, html``, ``docs`` has ``doc_id, text``, and ``labels``
    has ``doc_id, bad``.  Sentences carry the label that all their documents share;
    those of good and bad documents alike say nothing.  A page is bad if most of its
    sentences with a label are, and has no outcome on a tie.
    """
    marked = docs.select("doc_id", _sentences("text", r"\n").alias("sentences")).join(labels.where("bad is not null"), "doc_id")
    known = marked.select("bad", F.explode("sentences").alias("sentence")).groupBy("sentence").agg(F.min("bad").alias("bad"), F.max("bad").alias("worst"))
    known = known.where("bad = worst").drop("worst")
    shown = pages.select("page_id", F.explode(_sentences("html", "<[^>]*>")).alias("sentence"))
    votes = shown.join(known, "sentence").groupBy("page_id").agg(F.sum(F.when(F.col("bad"), 1).otherwise(-1)).alias("votes"))
    return votes.where("votes <> 0").select("page_id", (F.col("votes") > 0).alias("bad"))


def _host(page: Column) -> tuple[Column, Column]:
    """How many last labels of a host make its suffix and its registered domain."""
    names = F.split(page, r"\.")
    suffix = F.when(F.concat_ws(".", F.slice(names, -2, 2)).isin(*LONG_SUFFIXES), 2).otherwise(1)
    # An address has no names to share: it is its own suffix and domain.
    address = page.rlike(r"^\[|^[0-9]+(?:\.[0-9]+){3}(?::[0-9]+)?$")
    return F.when(address, F.size(names)).otherwise(suffix), F.when(address, F.size(names)).otherwise(suffix + 1)


def _prior_strength(groups: DataFrame, centre: str) -> float:
    """How many labels a prior is worth, by the moments of groups with ``n`` labels, ``bad`` of them.

    Groups that differ no more than chance allows make the prior strong, groups
    that differ widely make it weak.  One row of sums reaches the driver.
    """
    rate, mean = F.col("bad") / F.col("n"), F.col(centre)
    row = groups.where("n > 0").agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (rate - mean) ** 2).alias("spread"),
        F.avg(mean * (1 - mean)).alias("noise"),
    ).first()
    if row["groups"] < 2 or not row["noise"]:
        return 10.0
    between = (row["spread"] - (row["groups"] - 1) * row["noise"]) / max(row["n"] - row["squares"] / row["n"], 1.0)
    return min(max(row["noise"] / max(between, 1e-6) - 1, 2.0), 1000.0)


def host_reputation(pages: DataFrame, outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """One row per host: ``host, labels, bad_rate, bad_rate_low``.

    ``pages`` has ``page_id, host``; ``outcomes`` has ``page_id, bad`` (boolean,
    null: not labelled).  ``bad_rate`` is the posterior mean and
    ``bad_rate_low`` lies ``z`` posterior standard deviations below it.
    """
    names, (suffix_labels, domain_labels) = F.split("host", r"\."), _host(F.col("host"))
    tail = lambda n: F.concat_ws(".", F.slice(names, -F.least(n, F.size(names)), F.least(n, F.size(names))))
    labelled = outcomes.where("bad is not null").select("page_id", F.col("bad").cast("long").alias("bad"))
    counted = pages.where("host <> ''").join(labelled, "page_id", "left")
    hosts = counted.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = stage(
        hosts.withColumn("suffix", tail(suffix_labels)).withColumn("domain", tail(domain_labels)), "host-labels"
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 1) / ((total["n"] or 0) + 2)

    def shrunk(groups: DataFrame, out: str) -> DataFrame:
        strength = _prior_strength(groups, "prior")
        return groups.withColumn(out, (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength))

    def summed(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))

    suffixes = shrunk(summed("suffix").withColumn("prior", F.lit(overall)), "rate").select("suffix", F.col("rate").alias("prior"))
    domains = shrunk(summed("suffix", "domain").join(suffixes, "suffix"), "rate").select("domain", F.col("rate").alias("prior"))
    priors = hosts.join(domains, "domain")
    strength = _prior_strength(priors, "prior")
    mean = (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + strength + 1))
    return priors.select("host", F.col("n").alias("labels"), mean.alias("bad_rate"), (mean - z * deviation).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...], most_bad: float = 0.5) -> DataFrame:
    """One row per row of ``pages``: ``page_id, host, path, rule, verdict, bad_rate, bad_rate_low``.

    The longest fitting rule decides.  Without one, a host is blocked if
    ``bad_rate_low`` exceeds ``most_bad``.  A null URL, or one without ``://``,
    has an empty host and path and is allowed, as are hosts without labels.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = stage(host_reputation(parts.select("page_id", "host"), outcomes), "host-reputation")
    matched = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("bad_rate_low") > most_bad, "block").otherwise("allow")
    return (
        parts.withColumn("match", matched)
        .join(known.drop("labels"), "host", "left")
        .select(
            "page_id", "host", "path", F.col("match.rule").alias("rule"),
            F.coalesce(F.col("match.verdict"), learned).alias("verdict"), "bad_rate", "bad_rate_low",
        )
    )
