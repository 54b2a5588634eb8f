"""Main text of pages made up for the test, of which the article is known."""

from __future__ import annotations

import random

import pytest

from civicflow.llm import main_text
from tests.llm.samples import prose


def page(seed: int, shared: str = "") -> tuple[str, str]:
    """A page of a made-up host and its article text."""
    rng = random.Random(seed)
    blocks = [" ".join(prose(seed * 100 + i, rng.randint(3, 40))) for i in range(rng.randint(2, 8))]
    links = "".join(f"<li><a href='/{w}'>{w}</a>" for w in prose(seed, rng.randint(2, 6)))
    body = "".join(f"<p>{b}" + "</p>" * rng.randint(0, 1) for b in blocks[1:])
    text = (
        f"<!DOCTYPE html><html><head><title>{blocks[0]}</title><script>if (a < b) document.write('<p>no</p>')</script></head><body>"
        f"<header><h2>Site</h2></header><nav><ul>{links}</ul></nav><div class='c1'><div id=main-column><h1>{blocks[0]}</h1>{body}{shared}"
        f"</div><div class='sidebar x'><p>{' '.join(prose(seed + 7, 60))}</p></div></div><!-- <p>note</p> -->"
        f"<section class=comments><p>{' '.join(prose(seed + 9, 90))}</p></section><form><p>Name</p></form><footer>&copy; me {seed}</footer>"
    )
    return text, "\n\n".join(blocks)


def test_articles_of_hosts(spark):
    made = {i: page(i, "<p>Read more on this site</p>" if i % 2 else "") for i in range(60)}
    rows = [(i, f"http://{'one' if i % 2 else 'two'}.example/{i}", made[i][0], "x") for i in made]
    rows += [(100, None, None, "x"), (101, "http://one.example/", "", "x"), (102, "no url", "<article><p>a&nbsp;&amp;amp b<br>c</article>", "x"), (0, rows[0][1], rows[0][2], "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = main_text.extract_main_text(frame).collect()
    assert len(got) == len(rows)
    texts = {r.page_id: r.text for r in got}
    assert {i: texts[i] for i in made} == {i: text for i, (_, text) in made.items()}
    assert (texts[100], texts[101], texts[102]) == ("", "", "a &amp b c")


def test_copies_keep_their_text(spark):
    text, article = page(3)
    rows = [(i, f"http://copy.example/{i}", text) for i in range(30)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in got.collect()} == {article}


def test_heading_and_lead_outside_the_body_element_stay(spark):
    rows, articles = [], {}
    for i in range(30):
        title, lead, *body = (" ".join(prose(1000 + 10 * i + part, n)) for part, n in enumerate((4, 8, 150, 150)))
        text = "".join(f"<p>{b}</p>" for b in body)
        page_ = f"<body><p>All rights reserved</p><article><h1>{title}</h1><p>{lead}</p><div class=entry-content>{text}</div></article></body>"
        rows.append((i, f"http://lead.example/{i}", page_))
        articles[i] = "\n\n".join([title, lead, *body])
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == articles


def paragraphs(seed: int, sizes) -> list[str]:
    return [" ".join(prose(seed + part, n)) for part, n in enumerate(sizes)]


def extracted(spark, pages: list[str], copies: int = 1) -> dict[int, str]:
    rows = [(i, f"http://host.example/{i}", page_) for i, page_ in enumerate(pages)] * copies
    return {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_sections_with_labels_of_their_subject_stay(spark):
    made = [paragraphs(4000 + 10 * i, (60, 50, 40)) for i in range(30)]
    pages = [f"<body><article><p>{a}</p><section class=related-work><p>{b}</p></section><p>{c}</p></article></body>" for a, b, c in made]
    assert extracted(spark, pages) == {i: "\n\n".join(blocks) for i, blocks in enumerate(made)}


@pytest.mark.parametrize("title_outside", [False, True])
def test_side_columns_without_labels_go(spark, title_outside):
    made = [paragraphs(5000 + 10 * i, (5, 80, 90, 50)) for i in range(30)]
    head = lambda title, inside: f"<h1>{title}</h1>" if inside != title_outside else ""
    pages = [
        f"<body><div class=c1>{head(t, False)}<div class=c2>{head(t, True)}<p>{a}</p><p>{b}</p></div><div class=c3><p>{side}</p></div></div></body>"
        for t, a, b, side in made
    ]
    assert extracted(spark, pages) == {i: "\n\n".join(blocks[:3]) for i, blocks in enumerate(made)}


@pytest.mark.parametrize("pages_of_host", [4, 12, 24])
def test_notices_go_on_hosts_of_every_size(spark, pages_of_host):
    made = [paragraphs(6000 + 10 * i, (60, 70)) for i in range(pages_of_host)]
    notice = "<p>This site keeps visits for its statistics</p>"
    pages = [f"<body><article><p>{a}</p>{notice if i != 7 else ''}<p>{b}</p></article></body>" for i, (a, b) in enumerate(made)]
    assert extracted(spark, pages) == {i: "\n\n".join(blocks) for i, blocks in enumerate(made)}


@pytest.mark.parametrize("copies", [1, 2])
def test_repeated_rows_change_nothing(spark, copies):
    made = [paragraphs(7000 + 10 * i, (60, 70)) for i in range(40)]
    often = "A paragraph that many articles of this host quote in full"
    texts = [[a, often, b] if i < 24 else [a, b] for i, (a, b) in enumerate(made)]
    pages = ["<body><article>" + "".join(f"<p>{t}</p>" for t in blocks) + "</article></body>" for blocks in texts]
    assert extracted(spark, pages, copies) == {i: "\n\n".join(blocks) for i, blocks in enumerate(texts)}


@pytest.mark.parametrize(
    "around",
    [
        "<body class='single has-sidebar'><article>{}</article>{}</body>",
        "<body><div id=main class='content no-sidebar'>{}</div>{}</body>",
        "<body><article class='post comment-open'>{}</article>{}</body>",
        "<body><form action=x><div>{}</div>{}</form></body>",
    ],
)
def test_layout_labels_do_not_hide_the_article(spark, around):
    rows, articles = [], {}
    for i in range(12):
        blocks = [" ".join(prose(2000 + 10 * i + part, 60)) for part in range(3)]
        comments = f"<section class=comments><p>{' '.join(prose(3000 + i, 90))}</p></section>"
        rows.append((i, f"http://{'layout' if i else 'single'}.example/{i}", around.format("".join(f"<p>{b}</p>" for b in blocks), comments)))
        articles[i] = "\n\n".join(blocks)
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in got.collect()} == articles


@pytest.mark.parametrize(
    ("page_", "blocks"),
    [
        ("<p>a<b>b</b> c\n d<p>e", ["ab c d", "e"]),
        ("<p title='x>y'>a</p>b<!-- c", ["a", "b"]),
        ("1 < 2 <i>and</i> 3 > 2", ["1 < 2 and 3 > 2"]),
        ("<span class=ad>no <i>no</i></span>yes &lt;b&gt; &#233;", ["yes <b> é"]),
        ("<textarea><p>x</textarea>a</div></p>b<script>x", ["a", "b"]),
        ("<p a=\"never closed>text</p>", ["text"]),
        ("<p class=ad>no<p>yes", ["yes"]),
    ],
)
def test_blocks(page_, blocks):
    assert [text for _, text in main_text.outside_furniture(main_text.parse_page(page_))[0]] == blocks


def test_very_long_and_broken_pages_take_linear_time():
    for broken in ("<" * 200_000, "<a " * 100_000, "<p a=" * 60_000, "<!--" * 50_000, "&" * 200_000):
        main_text.outside_furniture(main_text.parse_page(broken))


def test_empty_table(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
