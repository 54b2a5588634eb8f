"""URL verdicts: rules, and host records that shrink towards their domains."""

from __future__ import annotations

from civicflow.llm import url_reputation
from civicflow.llm.jobs import URL_RULES
from tests.llm.samples import prose

NONE = "page_id long, bad boolean"


def test_parts_and_rules(spark):
    cases = {
        "https://WWW.Example.org/es/a?b#c": ("www.example.org", "/es/a", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/x://y/fr/": ("a.com", "/de/x://y/fr/", "com/de/", "block"),
        "http://a.com?/de/": ("a.com", "", None, "allow"),
        "http://org#/": ("org", "", None, "allow"),
        "http://ÄB.com/fr/": ("Äb.com", "/fr/", "com/fr/", "allow"),
        "x\ny://a.net/\nb": ("a.net", "/\nb", None, "allow"),
        "no scheme/com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, verdict string")
    got = url_reputation.judge_urls(pages, spark.createDataFrame([], NONE), URL_RULES).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_hosts_are_judged_by_their_record(spark):
    pages, outcomes = [], []

    def add(host, labels, bad, unlabelled=1):
        for i in range(labels + unlabelled):
            pages.append((len(pages), f"http://{host}/{i}"))
            if i < labels:
                outcomes.append((len(pages) - 1, i < bad))

    for i in range(30):
        add(f"good{i}.net", 40, 2)
    add("bad.net", 60, 58)
    add("few.net", 1, 1)
    for i in range(5):
        add(f"h{i}.farm.co.uk", 40, 39)
    add("new.farm.co.uk", 0, 0)
    outcomes.append((0, None))
    judged = url_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, NONE), ())
    rows = judged.collect()
    assert len(rows) == len(pages)
    verdict, rate = {r.host: r.verdict for r in rows}, {r.host: r.bad_rate for r in rows}
    assert verdict["bad.net"] == "block" and verdict["h1.farm.co.uk"] == "block"
    assert verdict["few.net"] == verdict["good3.net"] == "allow"
    assert rate["few.net"] < 0.6 < rate["bad.net"]
    # A host without labels takes after its registered domain.
    assert rate["new.farm.co.uk"] > 0.6 > rate["good1.net"]


def test_outcomes_come_from_labelled_text(spark):
    sentence = lambda seed: " ".join(prose(seed, 12)) + "."
    docs = [(0, f"{sentence(1)} {sentence(2)}\n{sentence(3)}"), (1, f"{sentence(4)}\n{sentence(9)}"), (2, sentence(5)), (3, None), (4, f"{sentence(9)} {sentence(6)}")]
    labels = [(0, True), (1, False), (4, True), (3, True), (None, True), (2, None)]
    pages = [
        (10, f"<p>{sentence(1)}</p><div>{sentence(3)} <b>{sentence(2)}</b></div>"), (11, f"<p>{sentence(4)}<p>{sentence(9)}"), (12, sentence(5)),
        (13, None), (14, f"<p>{sentence(9)}"), (15, f"<p>{sentence(6)}<p>{sentence(4)}"), (16, "<p>Short."),
    ]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((pages, "page_id long, html string"), (docs, "doc_id long, text string"), (labels, "doc_id long, bad boolean"))]
    got = {r.page_id: r.bad for r in url_reputation.outcomes_by_text(*frames).collect()}
    # Text of good and bad documents alike, of unlabelled ones, and a tie say nothing.
    assert got == {10: True, 11: False}


def test_records_follow_from_counts(spark):
    """Each level's estimate, worked out again for a host from its counts and the levels above."""
    pages = [(i, h) for i, h in enumerate(["a.x.org"] * 8 + ["b.x.org"] * 4 + ["c.y.net"] * 6 + ["10.0.0.7"] * 3 + ["10.1.1.7"] * 3)]
    outcomes = [(i, h[0] == "a" or i % 5 == 0) for i, h in pages if i % 4]
    frames = spark.createDataFrame(pages, "page_id long, host string"), spark.createDataFrame(outcomes, NONE)
    got = {r.host: r for r in url_reputation.host_reputation(*frames).collect()}
    bad = dict(outcomes)
    count = lambda ids: (sum(i in bad for i in ids), sum(bad.get(i, False) for i in ids))

    def level(key, prior_of):
        """Posterior mean per group, with the strength that the moments of all groups give."""
        groups = {key(h): count([i for i, other in pages if key(other) == key(h)]) for _, h in pages}
        priors = {key(h): prior_of(h) for _, h in pages}
        seen = [(n, b / n, priors[g]) for g, (n, b) in groups.items() if n]
        total, noise = sum(n for n, _, _ in seen), sum(p * (1 - p) for _, _, p in seen) / len(seen)
        spread = sum(n * (rate - p) ** 2 for n, rate, p in seen)
        between = (spread - (len(seen) - 1) * noise) / max(total - sum(n * n for n, _, _ in seen) / total, 1)
        strength = min(max(noise / max(between, 1e-6) - 1, 2), 1000)
        return {g: (b + strength * priors[g]) / (n + strength) for g, (n, b) in groups.items()}

    # An address is its own suffix and domain.
    part = lambda n: lambda h: h if h[0] == "1" else ".".join(h.split(".")[-n:])
    everything = (sum(bad.values()) + 1) / (len(bad) + 2)
    suffixes = level(part(1), lambda h: everything)
    domains = level(part(2), lambda h: suffixes[part(1)(h)])
    hosts = level(lambda h: h, lambda h: domains[part(2)(h)])
    assert {h: round(r.bad_rate, 9) for h, r in got.items()} == {h: round(rate, 9) for h, rate in hosts.items()}


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_reputation.judge_urls(pages, spark.createDataFrame([], NONE), URL_RULES).count() == 0
