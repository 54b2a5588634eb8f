"""Repairing the turn structure of conversations with the fewest edits.

A well-formed conversation is an optional system turn and then pairs of a user
and an assistant turn.  A dynamic programme over the turns finds the cheapest
edits that lead there.  It keeps its cost vectors at every square root of the
turns only; walking forward, it works out the vectors of one block at a time
and takes the first edit, in ASCII order, that stays on a cheapest way.

Turns stream through sorted tasks twice: once as nine bytes a turn to find the
edits, and once as text to apply them.  No conversation's text is ever held whole.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# Where a conversation can stand: nothing yet, after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that may follow each state; a system turn only opens a conversation.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# A turn's code: the state its role leads to (0 for other roles), plus one of these.
CUT_SHORT, MUST_GO = 4, 8

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
Costs = tuple[int, int, int, int]


def _with_inserts(start: int, system: int, user: int, assistant: int) -> Costs:
    """The same costs where turns may be inserted first."""
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


END = _with_inserts(0, 10**15, 10**15, 0)


def _kept(code: int, state: int) -> int | None:
    """The state after keeping the turn as it is, or None if it does not fit."""
    role = code & 3
    return role if role and (role == NEXT[state] or (role == SYSTEM and state == START)) else None


def _before(code: int, after: Costs) -> Costs:
    """Least cost from each state before a turn, given those after it."""
    costs = [DELETE + cost for cost in after]
    if not code & MUST_GO:
        extra = TRUNCATED if code & CUT_SHORT else 0
        for state in range(4):
            costs[state] = min(costs[state], REROLE + extra + after[NEXT[state]])
            kept = _kept(code, state)
            if kept is not None:
                costs[state] = min(costs[state], extra + after[kept])
    return _with_inserts(*costs)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Least cost and the ASCII-least edits of that cost, for the codes of a conversation's turns.

    ``D`` deletes a turn, ``I`` inserts an empty one, ``K`` keeps one and ``R`` gives it the other role.
    """
    size = isqrt(len(codes)) + 1
    costs, checkpoints = END, {len(codes): END}
    for at in range(len(codes) - 1, -1, -1):
        costs = _before(codes[at], costs)
        if at % size == 0:
            checkpoints[at] = costs
    total, state, edits = costs[START], START, []
    for first in range(0, len(codes), size):
        last = min(first + size, len(codes))
        block = [checkpoints[last]]
        for at in range(last - 1, first - 1, -1):
            block.append(_before(codes[at], block[-1]))
        for code in codes[first:last]:
            here, after = block.pop(), block[-1]
            extra = TRUNCATED if code & CUT_SHORT else 0
            while True:
                kept = _kept(code, state)
                if here[state] == DELETE + after[state]:
                    edits.append("D")
                elif here[state] == INSERT + here[NEXT[state]]:
                    edits.append("I")
                    state = NEXT[state]
                    continue
                elif kept is not None and here[state] == extra + after[kept]:
                    edits.append("K")
                    state = kept
                else:
                    edits.append("R")
                    state = NEXT[state]
                break
    while END[state]:
        edits.append("I")
        state = NEXT[state]
    return total, "".join(edits)


def edited(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """``edit, role, text`` of each turn that ``turns`` (role, text) have after the edits."""
    turns, state = iter(turns), START
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = STATE_OF[role[0]] if edit == "K" else NEXT[state]
        yield edit, role if edit == "K" else ROLE[state], text


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches, one at a time, with exact integers beside nulls."""
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns), strict=True) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _digest() -> Column:
    return F.xxhash64("role", "text")


def _schema(turns: DataFrame, *parts: str) -> T.StructType:
    """``conv_id`` as in ``turns``, then the columns of the DDL ``parts``."""
    fields = chain.from_iterable(T.StructType.fromDDL(part).fields for part in parts)
    return T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *fields])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (conv_id, turn, role, text): its faults and cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (role and text
    seen earlier) and ``truncated`` (no closing mark at the end) count turns by
    their first fault; ``illegal`` counts neighbours whose roles may not follow one
    another.  ``audit`` has the edits that ``cheapest_edits`` finds and ``cost`` their cost.

    Turns are taken by number, null first, then by role and text, so repeated rows
    stand together.  A null role or text counts as empty; a null ``conv_id`` is a
    conversation of its own; an empty table gives no rows.
    """
    schema = _schema(turns, REPORT)
    arrow = _arrow(schema)
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    role = F.substring("role", 1, 1)
    slim = filled.select(
        "conv_id",
        "turn",
        F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(0).alias("state"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
        _digest().alias("digest"),
        "role",
    )
    sorted_turns = slim.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest").drop("role")

    def report(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, key=itemgetter(0)):
            states, faults, digests = bytearray(), bytearray(), array("q")
            first = last = None
            numbers = 0
            for _, turn, state, blank, cut, digest in conversation:
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                states.append(state)
                faults.append(MUST_GO if blank else CUT_SHORT if cut else 0)
                digests.append(digest)
            state, fault = np.frombuffer(states, np.uint8), np.frombuffer(faults, np.uint8)
            repeated = np.ones(len(state), bool)
            repeated[np.unique(np.frombuffer(digests, np.int64), return_index=True)[1]] = False
            blank = fault == MUST_GO
            repeated &= ~blank
            truncated = (fault == CUT_SHORT) & ~repeated
            legal = np.isin(state[:-1] * 4 + state[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
            cost, audit = cheapest_edits((state + np.where(repeated, MUST_GO, fault)).astype(np.uint8).tobytes())
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, int(blank.sum()), int(repeated.sum()), int(truncated.sum()), int((~legal).sum()), cost, audit

    return sorted_turns.mapInArrow(lambda batches: _batches(report(_rows(batches)), arrow), schema)


def _with_edits(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """Each conversation's report and then its turns, in the order in which they were judged."""
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = filled.withColumn("digest", _digest())
    heads = reports.select("conv_id", F.struct(*reports.columns[1:]).alias("report"))
    both = heads.unionByName(texts, allowMissingColumns=True).repartition("conv_id")
    order = (F.col("report").isNull(), F.asc_nulls_first("turn"), "role", "digest")
    return both.sortWithinPartitions("conv_id", *order).select("conv_id", "report", "role", "text")


def repair_conversations(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns that the repairs leave: ``conv_id, position, edit, role, text``, with ``position`` from 0.

    ``reports`` comes from ``audit_conversations`` on the same turns and should be staged.
    """
    schema = _schema(turns, "position long, edit string, role string, text string")
    arrow = _arrow(schema)

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, key=itemgetter(0)):
            audit = next(conversation)[1]["audit"]
            for position, turn in enumerate(edited(audit, (row[2:] for row in conversation))):
                yield conv_id, position, *turn

    return _with_edits(turns, reports).mapInArrow(lambda batches: _batches(repair(_rows(batches)), arrow), schema)


def repaired_digests(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """``reports`` with ``repaired_sha256``, the hash of each repaired conversation as lines of ``role:text``."""
    schema = _schema(turns, REPORT, "repaired_sha256 string")
    arrow = _arrow(schema)

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, key=itemgetter(0)):
            report = next(conversation)[1]
            sha = hashlib.sha256()
            for position, (_, role, text) in enumerate(edited(report["audit"], (row[2:] for row in conversation))):
                sha.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conv_id, *report.values(), sha.hexdigest()

    return _with_edits(turns, reports).mapInArrow(lambda batches: _batches(digest(_rows(batches)), arrow), schema)
