"""Removing passages that an earlier document already holds, by relative Lempel-Ziv parsing.

Each document is parsed greedily against all earlier ones: a factor is a run of
text that one reference document holds in the same order, taken as far as it
goes.  Where a factor ends, the next begins in another reference, or after text
that no earlier document has.  Factors of ``window`` words or more are repeated.

The parse goes by blocks that the text itself delimits, so that it needs an index
of blocks and never the reference texts.  Every window of words has an anchor, the
least hash among its short word sequences, and a block is a run of windows with one
anchor, so equal passages fall into equal blocks wherever they stand.  The index
leads from a block to its earliest document and its place there.  A factor grows by
whole blocks for as long as their places follow one another.

A repeated passage may begin or end inside a block, and a short one may lie inside
one.  So the blocks at factor boundaries, which share an anchor with an earlier
document without being equal, are checked window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.staging import stage, words

WINDOW = 50
ANCHOR = 8


class _WordHashes(dict):
    """Hashes of words seen by this worker, emptied when full, at about 30 MB."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


class _Sums:
    """Hashes of any run of words in constant time, from running sums modulo 2**64."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, hashes: np.ndarray, base: int):
        n = len(hashes) + 1
        if base not in self._powers or len(self._powers[base][0]) < n:
            steps = np.ones((2, 2 * n), np.uint64)
            steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 2**64)
            self._powers[base] = tuple(np.cumprod(steps, axis=1))
        powers, self.inverses = self._powers[base]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[: n - 1])))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return mixed ^ (mixed >> np.uint64(29))


# Two odd bases: together they give a block or window a 128-bit identity.
_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _word_hashes(text: str | None) -> np.ndarray:
    found = words(text)
    return np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` consecutive ones, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cut_blocks(text: str | None, window: int, anchor: int) -> tuple[np.ndarray, ...] | None:
    """``anchor, block, start, windows`` of each block; None if the text has no window."""
    hashes = _word_hashes(text)
    if len(hashes) < window:
        return None
    sums = _Sums(hashes, _BASES[0])
    at = np.arange(len(hashes) - anchor + 1)
    least = _sliding_min(sums.of(at, at + anchor), window - anchor + 1)
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    ends = np.concatenate((starts[1:], [len(least)]))
    block = _Sums(hashes, _BASES[1]).of(starts, ends + window - 1)
    return least[starts].view(np.int64), block.view(np.int64), starts.astype(np.int32), (ends - starts).astype(np.int32)


def _text_key() -> Column:
    """Tells apart the texts of one ``doc_id``."""
    return F.xxhash64("text").alias("text_key")


def index_blocks(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """All blocks of all documents: ``doc_id, text_key, anchor, block, start, windows``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(i, b) for i, t in enumerate(batch["text"]) if (b := cut_blocks(t, window, anchor))]
            if parts:
                rows = np.repeat([i for i, _ in parts], [len(b[0]) for _, b in parts])
                columns = [np.concatenate([b[c] for _, b in parts]) for c in range(4)]
                ids = {c: batch[c].to_numpy()[rows] for c in ("doc_id", "text_key")}
                yield pd.DataFrame({**ids, **dict(zip(("anchor", "block", "start", "windows"), columns, strict=True))})

    known = docs.where("doc_id is not null").select("doc_id", _text_key(), "text")
    return known.mapInPandas(cut, "doc_id long, text_key long, anchor long, block long, start int, windows int")


def window_hashes(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """``doc_id, text_key, anchor, hash, start`` of every window in ``places`` (``doc_id, text_key, anchor, start, windows``)."""

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text_key, text, anchors, starts, counts in batch.itertuples(index=False):
                hashes, counts = _word_hashes(text), np.asarray(counts, np.int64)
                shift = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                at = np.repeat(np.asarray(starts, np.int64), counts) + shift
                anchors = np.repeat(np.asarray(anchors, np.int64), counts)
                fits = at + window <= len(hashes)
                at, anchors = at[fits], anchors[fits]
                found = _Sums(hashes, _BASES[1]).of(at, at + window).view(np.int64)
                parts.append((np.full(len(at), doc_id), np.full(len(at), text_key), anchors, found, at))
            if parts:
                yield pd.DataFrame({c: np.concatenate(v) for c, v in zip(("doc_id", "text_key", "anchor", "hash", "start"), zip(*parts), strict=True)})

    of_doc = places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("p"))
    of_doc = of_doc.select("doc_id", "text_key", "p.anchor", "p.start", "p.windows")
    joined = docs.select("doc_id", _text_key(), "text").join(of_doc, ["doc_id", "text_key"])
    return joined.select("doc_id", "text_key", "text", "anchor", "start", "windows").mapInPandas(
        look, "doc_id long, text_key long, anchor long, hash long, start int"
    )


def factors(found: DataFrame) -> DataFrame:
    """``doc_id, text_key, start, windows, source_id, source_start`` of each factor of the documents.

    ``found`` has the blocks that earlier documents hold, with their place ``source``
    (``doc_id, text_key, start``) in the earliest one.  A factor takes in the next
    block if both follow on: in the document, and at the source.
    """
    of_text = Window.partitionBy("doc_id", "text_key").orderBy("start")
    before = F.lag(F.struct("start", "windows", "source")).over(of_text)
    follows = (
        (before["start"] + before["windows"] == F.col("start"))
        & (before["source"]["doc_id"] == F.col("source.doc_id"))
        & (before["source"]["text_key"] == F.col("source.text_key"))
        & (before["source"]["start"] + before["windows"] == F.col("source.start"))
    )
    begins = found.withColumn("begins", F.when(follows, 0).otherwise(1))
    numbered = begins.withColumn("factor", F.sum("begins").over(of_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("doc_id", "text_key", "factor").agg(
        F.min("start").alias("start"), F.sum("windows").cast("int").alias("windows"), F.min("source").alias("source")
    ).select("doc_id", "text_key", "start", "windows", F.col("source.doc_id").alias("source_id"), F.col("source.start").alias("source_start"))


def parse_documents(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[DataFrame, DataFrame]:
    """The factors of all documents (see ``factors``), and the blocks at their boundaries.

    The second table has ``doc_id, text_key, anchor, start, windows`` of blocks whose
    anchor other documents share, but with other text, and which no earlier document
    holds whole.
    """
    blocks = stage(index_blocks(docs, window, anchor), "passage-blocks")
    anchors = blocks.groupBy("anchor").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
        (F.min("block") != F.max("block")).alias("varies"),
    )
    shared = stage(blocks.join(anchors.where("first < last").select("anchor", "varies"), "anchor"), "passage-shared")
    # The index is written before it is joined, so that Spark can split a frequent key's rows.
    index = stage(shared.groupBy("anchor", "block").agg(F.min(F.struct("doc_id", "text_key", "start")).alias("source")), "passage-index")
    placed = stage(shared.join(index, ["anchor", "block"]).drop("block"), "passage-placed")
    found = placed.where("source.doc_id < doc_id").select("doc_id", "text_key", "start", "windows", "source")
    boundaries = placed.where("varies and source.doc_id = doc_id").select("doc_id", "text_key", "anchor", "start", "windows")
    return factors(found), boundaries


def repeated_windows(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, text_key, start, windows``: runs of windows that also start in a document with a smaller ``doc_id``."""
    whole, boundaries = parse_documents(docs, window, anchor)
    edges = stage(window_hashes(docs, boundaries, window), "passage-edges")
    seen = edges.groupBy("anchor", "hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    seen = stage(seen.where("first < last").drop("last"), "passage-seen")
    single = edges.join(seen, ["anchor", "hash"]).where("first < doc_id").select("doc_id", "text_key", "start", F.lit(1).alias("windows"))
    return whole.select("doc_id", "text_key", "start", "windows").union(single)


def cut_text(text: str | None, starts: list[int] | None, counts: list[int] | None, window: int) -> tuple[int, int, str | None]:
    """Number of words, number removed, and the text that is left.

    An untouched text stays as it is; otherwise the words that are left are
    joined by one space.
    """
    found = words(text)
    if starts is None or not len(starts):
        return len(found), 0, text
    change = np.zeros(len(found) + 1, np.int64)
    begin, end = np.asarray(starts, np.int64), np.asarray(starts, np.int64) + np.asarray(counts, np.int64) + window - 1
    np.add.at(change, np.minimum(begin, len(found)), 1)
    np.add.at(change, np.minimum(end, len(found)), -1)
    left = [w for w, covered in zip(found, np.cumsum(change[:-1]).tolist(), strict=True) if not covered]
    return len(found), len(found) - len(left), b" ".join(left).decode("utf-8")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, with_text: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` and, if asked for, ``text`` per row of ``docs``.

    A word goes if a window of ``window`` words covers it whose words also start
    in a document with a smaller ``doc_id``; windows are judged on the input.
    ``kept_sha256`` is over the words left, joined by one space.  Null texts have
    no words; repeated rows are treated alike; texts that share a ``doc_id`` are
    judged each on its own, and neither is earlier than the other; rows without
    ``doc_id`` are kept whole and are no reference; an empty table gives no rows.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, counts in batch.itertuples(index=False):
                n_words, n_removed, left = cut_text(text, starts, counts, window)
                digest = hashlib.sha256(b" ".join(words(left))).hexdigest()
                rows.append((doc_id, n_words, n_removed, digest) + ((left,) if with_text else ()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256", "text"][: 4 + with_text]).astype({"doc_id": "Int64"})

    joined = _with_runs(docs.select("doc_id", _text_key(), "text"), docs, window, anchor)
    return joined.select("doc_id", "text", "_start", "_windows").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    )


def _with_runs(rows: DataFrame, docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Add each text's repeated windows, as arrays ``_start, _windows``, by ``doc_id, text_key``."""
    runs = repeated_windows(docs, window, anchor).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows")).alias("r"))
    runs = runs.select("doc_id", "text_key", F.col("r.start").alias("_start"), F.col("r.windows").alias("_windows"))
    return rows.join(runs, ["doc_id", "text_key"], "left")


def without_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars`` adjusted where it exists.

    Documents of which nothing is left go; those without repeats stay as they are.
    """

    @F.pandas_udf("string")
    def left(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([cut_text(t, s, c, window)[2] for t, s, c in zip(texts, starts, counts, strict=True)], dtype=object)

    rows = _with_runs(docs.select("doc_id", _text_key(), "text", F.struct(*docs.columns).alias("_doc")), docs, window, anchor)
    rows = rows.select("_doc", F.col("_start").isNotNull().alias("_cut"), left.asNondeterministic()("text", "_start", "_windows").alias("_text"))
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_cut"), F.length("_text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("_doc.n_chars"))
    return rows.where("not _cut or _text <> ''").select(*[changed.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns])
