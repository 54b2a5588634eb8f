"""Conversation repair against a plain programme that keeps every string."""

from __future__ import annotations

import hashlib
import random

import pytest

from civicflow.llm import conversations as c

SCHEMA = "conv_id long, turn long, role string, text string, report string, digest string"


def plain_repair(turns: list[tuple[str, str]]) -> tuple[dict, list[tuple[str, str]]]:
    """Counts, cheapest edits and repaired turns, from whole strings for every state."""
    counts, seen, options = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), []
    for role, text in turns:
        fault = "blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen else None
        if not fault and text.rstrip(" \t\n\v\f\r")[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        options.append((role[:1], fault))
    initials = [initial for initial, _ in options]
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    follow = {"": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}

    def inserted(best):
        for _ in range(4):
            for state in follow:
                for new in follow[state] - {"s"}:
                    if new in best:
                        cost, edits = best[new]
                        best[state] = min(best.get(state, (10**9, "")), (cost + 3, "I" + edits))
        return best

    best = inserted({"": (0, ""), "a": (0, "")})
    for initial, fault in reversed(options):
        here = {state: (cost + 4, "D" + edits) for state, (cost, edits) in best.items()}
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault else 0
            for state in follow:
                for new in follow[state]:
                    cost, edits = best[new]
                    if new == initial:
                        here[state] = min(here[state], (cost + extra, "K" + edits))
                    if new != "s":
                        here[state] = min(here[state], (cost + extra + 3, "R" + edits))
        best = inserted(here)
    counts["cost"], counts["audit"] = best[""]
    repaired, state, rest = [], "", iter(turns)
    for edit in counts["audit"]:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            state = role[0] if edit == "K" else (follow[state] - {"s"}).pop()
            repaired.append((role if edit == "K" else {"u": "user", "a": "assistant"}[state], text))
    return counts, repaired


def made_up(seed: int, n: int) -> list[tuple[str, str]]:
    """Made-up turns with wrong roles, repeats, blanks and missing ends."""
    rng = random.Random(seed)
    texts = ["", " \n", "cut short", "Fine.", "Fine. \n", "Really?", *[f"Turn {i}." for i in range(n)], " "]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), rng.choice(texts)) for _ in range(n)]


@pytest.fixture(scope="module")
def talks():
    sizes = [1, 2, 3, 4, 5, 7, 9, 16, 17, 40]
    return {seed: made_up(seed, sizes[seed % len(sizes)]) for seed in range(200)}


def frame(spark, talks):
    rows = [(conv_id, turn, role, text, "x", "y") for conv_id, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_reports_and_repairs_equal_the_plain_programme(spark, talks):
    turns = frame(spark, talks)
    reports = c.audit_conversations(turns).cache()
    digests = {row.conv_id: row for row in c.repaired_digests(turns, reports).collect()}
    repaired: dict[int, list] = {}
    for row in sorted(c.repair_conversations(turns, reports).collect(), key=lambda r: (r.conv_id, r.position)):
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert len(digests) == len(talks)
    for conv_id, turns in talks.items():
        counts, expected = plain_repair(turns)
        assert {name: digests[conv_id][name] for name in counts} == counts
        assert repaired.get(conv_id, []) == expected
        lines = "\n".join(f"{role}:{text}" for role, text in expected)
        assert digests[conv_id].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_long_conversation_needs_few_vectors():
    codes = bytes(random.Random(1).choice([1, 2, 3, 2, 3, 6, 10]) for _ in range(50_000))
    cost, edits = c.cheapest_edits(codes)
    assert cost > 0 and len(edits) - edits.count("I") == len(codes)


def test_nulls_gaps_ties_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 3, "user", "A."), (1, 3, "user", "A."), (1, 7, "assistant", "B."), (None, None, "user", "C."), (2**60 + 1, 5, "user", "D.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {row.conv_id: row for row in c.audit_conversations(turns).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].audit) == (3, 1, 1, "DKDK")
    assert (got[None].gaps, got[None].audit) == (0, "KI")
    assert got[2**60 + 1].gaps == 0
    assert c.audit_conversations(turns.limit(0)).count() == 0
