"""Packing tokenised documents into training sequences by minimum bin slack.

Documents are cut into full sequences and one remainder each.  Remainders are
packed group by group: the longest one left opens a window, and a subset-sum
over a bitset of reachable lengths finds the set of other remainders that fills
the window closest to its capacity.  Only how many remainders of each length are
left matters, so a good filling is repeated for as long as its lengths last.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.llm.staging import stage

CAPACITY = 2048
END_ID = 1
# Tokens that a task gathers before it hands pieces on: a few MB.
YIELD_TOKENS = 1 << 20
# The split pattern that belongs to the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary's one special token; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def _encoding(path: str | None) -> tiktoken.Encoding:
    """The tokenizer of a rank file; by default the public one in the folder ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """``doc_id, start, length, ids_crc32, doc_tokens`` of each piece of at most ``capacity`` tokens.

    Every document ends with ``end_id``, so null and empty texts are one piece of
    one token.  ``with_ids`` adds the piece's token ids as little-endian unsigned
    32-bit numbers.  ``<|endoftext|>`` in a text is that one special token.
    Pieces leave the task every ``YIELD_TOKENS`` tokens, however many texts came in at once.
    """
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: 5 + with_ids]

    def pieces(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        ids = np.append(_encoding(tokenizer).encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity].tobytes()
            yield (doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids)) + ((piece,) if with_ids else ())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, tokens = [], 0
            for doc_id, text in batch.itertuples(index=False):
                for row in pieces(doc_id, text):
                    rows.append(row)
                    tokens += row[2]
                    if tokens >= YIELD_TOKENS:
                        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                        rows, tokens = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def best_filling(left: dict[int, int], gap: int) -> Counter[int]:
    """The lengths, with counts, whose sum comes closest to ``gap`` without exceeding it.

    ``left`` says how many of each length there are, longest first.  Bit ``n`` of
    ``reach`` is set if some choice sums to ``n``; a length with many copies enters
    in doubling portions.  The portions are then walked back from the best sum.
    """
    reach, within, steps = 1, (1 << (gap + 1)) - 1, []
    for length, count in left.items():
        count, portion = min(count, gap // length), 1
        while count > 0 and not reach >> gap:
            portion = min(portion, count)
            steps.append((length, portion, reach))
            reach |= (reach << (length * portion)) & within
            count, portion = count - portion, portion * 2
        if reach >> gap:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, portion, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += portion
            total -= length * portion
    return chosen


def fill_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece."""
    order = np.argsort(-lengths, kind="stable")
    values, firsts, counts = np.unique(-lengths[order], return_index=True, return_counts=True)
    left = dict(zip((-values).tolist(), counts.tolist(), strict=True))
    following = dict(zip((-values).tolist(), firsts.tolist(), strict=True))
    window, offset, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    while left:
        longest = next(iter(left))
        rest = {n: c - (n == longest) for n, c in left.items()} if left[longest] * longest <= capacity else left
        filling = best_filling(rest, capacity - longest) + Counter([longest])
        times = max(1, min(left[n] // c for n, c in filling.items()))
        for _ in range(times):
            at = 0
            for length, count in filling.items():
                for piece in order[following[length] : following[length] + count]:
                    window[piece], offset[piece] = number, at
                    at += length
                following[length] += count
            number += 1
        for length, count in filling.items():
            left[length] -= count * times
            if not left[length]:
                del left[length]
    return window, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Pieces are dealt evenly into groups of about ``group_rows`` and each group is
    packed by one task, which leaves at most its last few windows part empty.
    ``pieces`` should be staged: it is counted first, and a repeated task must see
    the same rows.  Other columns are carried along.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = [batch for batch in batches if len(batch)]
        if group:
            rows = pd.concat(group, ignore_index=True)
            window, offset = fill_windows(rows["length"].to_numpy(np.int64), capacity)
            yield rows.assign(sequence_id=(TaskContext.get().partitionId() << 32) + window, offset=offset)

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    groups = max(1, math.ceil(pieces.count() / group_rows))
    return pieces.repartition(groups).mapInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with the sequence and offset where each one goes.

    Documents with the same ``doc_id`` are packed on their own; an empty table
    gives no rows.
    """
    pieces = stage(token_pieces(docs, tokenizer, capacity, with_ids=with_ids), "token-pieces")
    # A task holds its group, so groups are smaller where pieces carry their tokens.
    return pack(pieces, capacity, group_rows=5_000 if with_ids else 20_000)
