"""Main text of web pages by deducing each host's page template.

Pages of one host are filled from a template.  Its tokens, here elements with
their path and text blocks, share occurrence vectors: they occur equally often on
the same pages.  Tokens with one vector form an equivalence class; classes that
cover enough pages are valid, and the paths nest them into the template.  What
varies between its tokens are slots.  The slot that holds nearly all of a host's
text is the article, and text that every page repeats there belongs to the
template.

Vectors are never built: each token keeps one hash over (page, count), combined
with exclusive or, so a host with a third of all pages needs no large group.

Pages are parsed once.  What they hold is stored with the reason that speaks
against each part, so that later steps decide without their markup.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from civicflow.llm.staging import stage
from civicflow.llm.url_reputation import url_host

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.S
)
LABELS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
# Elements that lay out a page in columns.  Equal ones side by side are told apart by their position.
COLUMNS = ("div", "section", "td")
# Elements that never hold the article.
ASIDE = frozenset("aside button dialog footer head iframe menu nav noscript script select style svg template textarea title".split())
# Words of labels that hint at page furniture, as a form does.
ASIDE_LABELS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer footer login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted recommended "
    "related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that say nothing about an element's content.  A label hints only if all its other words do: "related-posts"
# does, while "related-work" names a subject and "has-sidebar" a layout.
PLAIN_WORDS = frozenset(
    "area bar block bottom box column container content entry inline inner item items left link links list main module outer page panel post posts primary right "
    "secondary section site slot small text top unit wrap wrapper".split()
)
# A hint is overruled where the element holds more than this many times the text that hints leave.
HINT_TRUST = 2
# An opened element closes these, up to the nearest element of the second set.
CLOSES = {"li": ("li", {"ul", "ol", "menu"}), "dt": ("dd", {"dl"}), "dd": ("dt", {"dl"}), "tr": ("tr", {"table"}), "td": ("td", {"tr", "table"}), "th": ("th", {"tr", "table"})}


class Page(NamedTuple):
    """What a page holds outside elements that never hold the article, as parallel lists.

    Text comes in pieces, and pieces with the same ``blocks`` number make up one
    block.  A hint is the key of the innermost element around that looks like page
    furniture: the element's path with no labels but hints.  It is empty if there is none.
    """

    blocks: list[int]
    paths: list[str]
    hints: list[str]
    texts: list[str]
    opened: list[str]
    opened_hints: list[str]
    times: list[int]


PAGE_COLUMNS = (
    "blocks array<int>, paths array<string>, hints array<string>, texts array<string>, "
    "opened array<string>, opened_hints array<string>, times array<int>"
)
# Pages that a parser hands on together.
PAGES_AT_ONCE = 256


def parse_page(page: str | None) -> Page:
    """Text and elements of a page.

    Tolerates unclosed and stray tags.  Character references are decoded.
    """
    page = page or ""
    pieces: list[tuple[int, str, str, str]] = []
    opened: dict[tuple[str, str], int] = {}
    # Tag, path, key, hint (None where text is left out for good), and how often each column was opened directly inside.
    stack: list[tuple[str, str, str, str | None, dict[str, int]]] = [("", "", "", "", {})]
    text: list[tuple[str, str]] = []
    block = 0

    def add(found: str) -> None:
        hint = stack[-1][3]
        if found and hint is not None:
            text.append((hint, found))

    def end_block() -> None:
        nonlocal block
        if any(not found.isspace() for _, found in text):
            path = stack[-1][1]
            pieces.extend((block, path, hint, html.unescape("".join(t for _, t in part))) for hint, part in groupby(text, lambda piece: piece[0]))
            block += 1
        text.clear()

    def close(tag: str, within: set[str] | frozenset[str] = frozenset()) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == tag:
                del stack[i:]
                return
            if stack[i][0] in within:
                return

    at = 0
    while found := MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            close(tag)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            close("p", ASIDE | {"article", "form", "section", "div", "td"})
            if tag in CLOSES:
                close(*CLOSES[tag])
        outer, path, key, hint, columns = stack[-1]
        names = [name for groups in LABELS.findall(attributes) for name in "".join(groups).lower().split()] if "=" in attributes else []
        labels, hints = set(), set()
        for name in names:
            name_words = set(re.split(r"[^a-z]+", name)) - {""}
            labels |= name_words
            if name_words <= ASIDE_LABELS | PLAIN_WORDS:
                hints |= name_words & ASIDE_LABELS
        if tag not in INLINE or hints:
            key = f"{key}>{tag}" + "".join(f".{w}" for w in sorted(hints))
        if tag in ASIDE or (tag == "header" and not re.search(r">(?:article|main)\b", path)):
            hint = None
        elif (hints or tag == "form") and hint is not None:
            hint = key
        if tag not in INLINE:
            path = f"{path}>{tag}" + "".join(f".{w}" for w in sorted(labels))
            if tag in COLUMNS:
                columns[path] = columns.get(path, 0) + 1
                path += f":{columns[path]}" if columns[path] > 1 else ""
            if hint is not None:
                opened[path, hint] = opened.get((path, hint), 0) + 1
        elif not hints and outer not in INLINE:
            continue
        stack.append((tag, path, key, hint, {}))
    add(page[at:])
    end_block()
    columns_of = lambda rows, width: [list(column) for column in zip(*rows, strict=True)] or [[] for _ in range(width)]
    return Page(*columns_of(pieces, 4), *columns_of(opened, 2), list(opened.values()))


def parse_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with the columns of ``Page`` in place of ``html``, its last column."""
    schema = T.StructType([*pages.schema.fields[:-1], *T.StructType.fromDDL(PAGE_COLUMNS).fields])
    arrow = to_arrow_schema(schema)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                *others, markup = batch.slice(at, PAGES_AT_ONCE).columns
                parsed = zip(*map(parse_page, markup.to_pylist()), strict=True)
                found = [pa.array(column, field.type) for column, field in zip(parsed, list(arrow)[len(others) :], strict=True)]
                yield pa.RecordBatch.from_arrays([*others, *found], schema=arrow)

    return pages.mapInArrow(parse, schema)


def outside_furniture(page: Page, holders: frozenset[str] = frozenset()) -> tuple[list[tuple[str, str]], dict[str, int], dict[str, int]]:
    """Text blocks ``(path, text)`` outside page furniture, how often each path is opened there, and what hints left out.

    Hinted parts are left out unless ``holders`` has their hint.  What is left out
    so is counted, in characters, by hint.  White space inside a block becomes one space.
    """
    blocks: list[tuple[str, str]] = []
    hinted: dict[str, int] = {}
    for _, pieces in groupby(zip(*page[:4], strict=True), lambda piece: piece[0]):
        shown = []
        for _, path, hint, text in pieces:
            if not hint or hint in holders:
                shown.append(text)
            elif size := len(text.strip()):
                hinted[hint] = hinted.get(hint, 0) + size
        if block := " ".join("".join(shown).split()):
            blocks.append((path, block))
    opened: dict[str, int] = {}
    for path, hint, times in zip(*page[4:], strict=True):
        if not hint or hint in holders:
            opened[path] = opened.get(path, 0) + times
    return blocks, opened, hinted


def main_holder(blocks: list[tuple[str, str]], hinted: dict[str, int]) -> str | None:
    """Key of the hinted element that holds most of a page's text, if any does."""
    key = max(hinted, key=hinted.get, default=None)
    return key if key and hinted[key] > HINT_TRUST * sum(len(t) for _, t in blocks) else None


def with_outer(keys: Iterable[str]) -> frozenset[str]:
    """The keys and those of all elements around them."""
    return frozenset(">".join(steps[:n]) for steps in (k.split(">") for k in keys) for n in range(2, len(steps) + 1))


def text_holders(pages: DataFrame) -> DataFrame:
    """``host, holders``: keys of elements that hold the text of a host's pages although a hint speaks against them.

    Summed over the pages that have it, such an element holds more than any other
    hinted one, and more than ``HINT_TRUST`` times what the hints leave.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, *page in batch.itertuples(index=False):
                blocks, _, hinted = outside_furniture(Page(*page))
                left, ranked = sum(len(t) for _, t in blocks), [0, *sorted(hinted.values())]
                rows += [(host, k, n, left, ranked[-2] if n == ranked[-1] else ranked[-1]) for k, n in hinted.items()]
            yield pd.DataFrame(rows, columns=["host", "key", "chars", "left", "other"])

    sizes = pages.where("host <> ''").select("host", *Page._fields).mapInPandas(read, "host string, key string, chars long, left long, other long")
    sums = sizes.groupBy("host", "key").agg(*[F.sum(c).alias(c) for c in ("chars", "left", "other")])
    return sums.where((F.col("chars") > HINT_TRUST * F.col("left")) & (F.col("chars") > F.col("other"))).groupBy("host").agg(F.collect_list("key").alias("holders"))


def _token(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}") - 2**63


def page_tokens(pages: DataFrame) -> DataFrame:
    """``host, page_id, token, path, is_text, n, chars``: how often each token is on a page.

    ``chars`` counts the text below an element, or of a text block.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, host, holders, *page in batch.itertuples(index=False):
                blocks, opened, _ = outside_furniture(Page(*page), with_outer(holders if holders is not None else ()))
                chars = dict.fromkeys(opened, 0)
                texts: dict[int, list] = {}
                for path, text in blocks:
                    texts.setdefault(_token(path, text), [path, 0, len(text)])[1] += 1
                    while path:
                        chars[path] = chars.get(path, 0) + len(text)
                        path = path.rpartition(">")[0]
                rows += [(host, page_id, _token(p, ""), p, False, n, chars[p]) for p, n in opened.items()]
                rows += [(host, page_id, token, p, True, n, size) for token, (p, n, size) in texts.items()]
            yield pd.DataFrame(rows, columns=["host", "page_id", "token", "path", "is_text", "n", "chars"])

    return pages.select("page_id", "host", "holders", *Page._fields).mapInPandas(read, "host string, page_id long, token long, path string, is_text boolean, n int, chars long")


def widest_slots(dense: DataFrame, repeated: DataFrame) -> DataFrame:
    """``host, slot``: the outermost element that adds varying text to the ones inside it, else the innermost.

    ``dense`` has each host's nested elements (``host, path, vector, chars``), and
    ``repeated`` the text that most pages show (``host, at, size``).  Where most of
    the innermost element's text is repeated the pages are copies, and all text
    around it counts as theirs.
    """
    below = (dense["host"] == repeated["host"]) & F.startswith(F.concat("at", F.lit(">")), F.concat("path", F.lit(">")))
    nested = dense.join(repeated, below, "left").groupBy(dense["host"], "path", "vector", "chars").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("fixed"))
    nested = nested.withColumn("depth", F.size(F.split("path", ">")))
    outward = Window.partitionBy("host").orderBy(F.desc("depth"), F.desc("chars"), F.desc("path"))
    added, added_fixed = (F.col(c) - F.lag(c).over(outward) for c in ("chars", "fixed"))
    copies = 2 * F.first("fixed").over(outward) >= F.first("chars").over(outward)
    varies = (added > 0) & (copies | (2 * added_fixed < added))
    fitting = nested.withColumn("fits", F.coalesce(varies, F.lit(True))).where("fits")
    return fitting.groupBy("host").agg(F.min_by(F.struct("path", "vector", "chars"), "depth").alias("slot"))


def side_columns(valid: DataFrame, slots: DataFrame, share: float = 0.5) -> DataFrame:
    """``host, aside``: paths in the slot that stand beside the column with most of its text.

    Only columns count: containers that each page has once, side by side, and
    outside ``article`` and ``main`` elements, whose parts belong together.
    """
    columns = valid.where(F.col("path").rlike(rf">(?:{'|'.join(COLUMNS)})\b[^>]*\z") & ~F.col("path").rlike(r">(?:article|main)\b") & ~F.col("is_text"))
    parent = F.regexp_extract("path", r"(?s)^(.*)>[^>]*\z", 1)
    inside = columns.join(slots, "host").where(F.startswith(F.concat(parent, F.lit(">")), F.concat("slot.path", F.lit(">"))))
    beside = inside.select("host", "path", "chars", parent.alias("parent"), F.col("slot.chars").alias("all_chars"))
    widest = beside.withColumn("most", F.max("chars").over(Window.partitionBy("host", "parent"))).where(F.col("most") >= share * F.col("all_chars"))
    return widest.where("2 * chars <= most").groupBy("host").agg(F.collect_list("path").alias("asides"))


def host_templates(pages: DataFrame, least_pages: int = 2, share: float = 0.9) -> DataFrame:
    """``host, region, asides, fixed``: the article's slot, side columns in it, and tokens of template text there.

    A class is valid if its tokens occur once a page on at least half of the host's
    pages.  The slot is the innermost such element with ``share`` of the host's
    text, or one around it that adds text of each page's own, such as a heading.
    Text there is template text if, by the pages seen, most pages of the host show
    it beyond chance, unless that is most of the slot's text: then the pages are
    copies and the text is theirs.  Repeated rows of a page count once.
    """
    by_page = page_tokens(pages.where("host <> ''")).groupBy("host", "token", "is_text", "page_id").agg(
        F.first("path").alias("path"), F.max("n").alias("n"), F.max("chars").alias("chars")
    )
    tokens = by_page.groupBy("host", "token", "is_text").agg(
        F.first("path").alias("path"), F.bit_xor(F.xxhash64("page_id", "n")).alias("vector"),
        F.count("*").alias("pages"), F.max("n").alias("most"), F.sum("chars").alias("chars"),
    )
    of_host = Window.partitionBy("host")
    counts = pages.groupBy("host").agg(F.count_distinct("page_id").alias("host_pages"))
    # Tokens of half a host's pages are no more than a template has.
    valid = stage(tokens.where((F.col("most") == 1) & (F.col("pages") >= least_pages)).join(counts, "host").where("2 * pages >= host_pages"), "page-classes")
    dense = valid.where("not is_text").withColumn("all_chars", F.max("chars").over(of_host)).where(F.col("chars") >= share * F.col("all_chars"))
    slots = widest_slots(dense.select("host", "path", "vector", "chars"), valid.where("is_text").select("host", F.col("path").alias("at"), F.col("chars").alias("size")))
    slots = stage(slots, "page-slots")
    shown = (F.col("pages") + 1) / (F.col("host_pages") + 2)
    surely = shown - 1.64 * F.sqrt(shown * (1 - shown) / (F.col("host_pages") + 3))
    repeated = valid.where(F.col("is_text") & (surely > 0.5)).select("host", "token", "chars", F.col("path").alias("at"))
    inside = F.startswith(F.concat("at", F.lit(">")), F.concat("slot.path", F.lit(">")))
    fixed = repeated.join(slots, "host").where(inside).groupBy("host").agg(F.collect_list("token").alias("tokens"), F.sum("chars").alias("fixed_chars"))
    template_text = F.when(2 * F.col("fixed_chars") < F.col("slot.chars"), F.col("tokens"))
    joined = slots.join(fixed, "host", "left").join(side_columns(valid, slots), "host", "left")
    return joined.select("host", F.col("slot.path").alias("region"), "asides", template_text.alias("fixed"))


def article(page: Page, region: str | None, fixed: set[int], holders: Iterable[str] = (), asides: Iterable[str] = ()) -> str:
    """Text of the slot ``region``; on pages without it, of the page's own article, main part or whole."""
    blocks, opened, hinted = outside_furniture(page, with_outer(holders))
    if region is None and (holder := main_holder(blocks, hinted)):
        blocks, opened, _ = outside_furniture(page, with_outer([holder]))
    if region not in opened:
        own = [p for p in opened if re.search(r">(?:article|main)[^>]*$", p)]
        region = min(own, key=len, default="")
    beside = tuple(aside + ">" for aside in asides)
    kept = [(p, t) for p, t in blocks if ((p + ">").startswith(region + ">") or not region) and not (p + ">").startswith(beside)]
    return "\n\n".join(t for p, t in kept if not fixed or _token(p, t) not in fixed)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` per row of ``page_id, url, html``.

    ``text`` holds the article's blocks in page order, joined by an empty line;
    menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out.  It is empty for null or empty pages, and repeated rows change nothing.  Pages without a
    host, and hosts with one page, are judged by their own markup.
    """
    parsed = stage(parse_pages(pages.select("page_id", "url", url_host(F.col("url")).alias("host"), "html")), "parsed-pages")
    located = parsed.join(stage(text_holders(parsed), "page-holders"), "host", "left")
    templates = stage(host_templates(located), "page-templates")

    @F.pandas_udf("string")
    def text(region: pd.Series, fixed: pd.Series, holders: pd.Series, asides: pd.Series, *page: pd.Series) -> pd.Series:
        rows = zip(region, fixed, holders, asides, zip(*page, strict=True), strict=True)
        listed = lambda value: value if value is not None else ()
        return pd.Series([article(Page(*p), r, set(listed(f)), listed(h), listed(a)) for r, f, h, a, p in rows], dtype=object)

    joined = located.join(templates, "host", "left")
    return joined.select("page_id", "url", text.asNondeterministic()("region", "fixed", "holders", "asides", *Page._fields).alias("text"))
