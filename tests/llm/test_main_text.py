"""Tests for main-text extraction on synthetic pages with different layouts."""

import html
import random
import re

import pytest

from tests.llm.support import documents, generate_text
from tests.support import data_dir, read_table_rows, collect_sorted_tuples
from webevents.llm import queries
from webevents.llm.main_text import (
    select_article_lines,
    extract_main_text,
    find_dense_regions,
)
from webevents.llm.markup import parse_page

RNG = random.Random(0)
BLOCKS = ["A title", generate_text(RNG, 60), "Short.", generate_text(RNG, 40), "End."]
BOILERPLATE_TEXT = generate_text(RNG, 25)
MENU = "<ul>" + "<li><a href='/x'>Some other page</a>" * 9 + "</ul>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
LINKS = "<p><a href='/'>Previous page</a> | <a href='/x'>Next page</a></p>"
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(PARAGRAPHS)

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE_TEXT}</header><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><aside><p>{BOILERPLATE_TEXT}</aside>",
    "named": f"<div id=cookieNotice>{BOILERPLATE_TEXT}</div><div class='post has-sidebar'>{ARTICLE_HTML}</div>"
    f"<div class=comments>{f'<p>{BOILERPLATE_TEXT}' * 30}</div>",
    "unmarked": f"<div class=a>{MENU}</div><div class=b>{BOILERPLATE_TEXT}</div><div class=c>{ARTICLE_HTML}</div>"
    f"<div class=d>{f'<div><b>Name</b><p>{BOILERPLATE_TEXT}</p></div>' * 6}</div><div class=e>{BOILERPLATE_TEXT}</div>",
    "bare": f"<div>{MENU}</div><div>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>More</h3><p>{BOILERPLATE_TEXT}</div><div>(c) Site</div>",
    "table": f"<table><tr><td>{MENU}{BOILERPLATE_TEXT}<td>{ARTICLE_HTML}<td>{BOILERPLATE_TEXT}<tr><td>(c) Site</table>",
    "interrupted": f"<article><header><h1>{BLOCKS[0]}</h1></header>{PARAGRAPHS[0]}<div class=ad>{BOILERPLATE_TEXT}</div>"
    f"<form><p>{BOILERPLATE_TEXT}</form>{''.join(PARAGRAPHS[1:])}<article>{BOILERPLATE_TEXT}</article></article>",
    "inside a form": f"<p>Skip</p><form><div class=menu>{BOILERPLATE_TEXT}</div><div class=c>{ARTICLE_HTML}</div></form>",
    "breaks": f"<div>{MENU}</div><div class=c>{'<br> <br/>'.join(BLOCKS)}</div>",
    "boxed blocks": f"<div class=b>{BOILERPLATE_TEXT}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "teasers": f"<div class=c>{ARTICLE_HTML}</div><div>{f'<article><h2><a href=x>Next</a></h2>{BOILERPLATE_TEXT}</article>' * 3}</div>",
    "header in main": f"<header>{BOILERPLATE_TEXT}</header><main><header><h1>{BLOCKS[0]}</h1></header>{''.join(PARAGRAPHS)}",
    "header of a post": f"<header>{BOILERPLATE_TEXT}</header><div><header class=entry-header><h1>{BLOCKS[0]}</h1></header>"
    f"<div class=c>{''.join(PARAGRAPHS)}</div></div>",
    "long discussion": f"<div class=c>{ARTICLE_HTML}</div><div class=d>{f'<div class=e><b>Name</b><p>{BOILERPLATE_TEXT}</div>' * 14}",
    "plug-ins": f"<div class=c>{ARTICLE_HTML}<ins class=adsbygoogle>Buy</ins><ol class=commentlist><li>{BOILERPLATE_TEXT}</ol></div>",
    "named layout": f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><p class=sidebar>{BOILERPLATE_TEXT}",
    "paragraphs of links": LINKS + ARTICLE_HTML + LINKS,
}


def extract(page):
    return [
        line.text
        for line in select_article_lines(parse_page(page).lines, window=2, surge=80)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = "<!DOCTYPE html><head><title>T</title><style>p{}</style><script>if (a<b) x='</p>'</script></head><body>"
    assert extract(head + LAYOUTS[layout]) == BLOCKS
    assert extract(head + LAYOUTS[layout].replace("><", ">\n  <")) == BLOCKS


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a&amp;b &lt;p&gt;&#233;&#x1F600;&nbsp; \n<B>c</B>d<br>e<!-- <p>f -->",
            ["a&b <p>é😀 cd e"],
        ),
        (
            "<p title='1 > 0'>1 < 2 <a href=x>see</a> more<i hidden>unseen</i><p>next<scr",
            ["1 < 2 see more", "next"],
        ),
        ("no markup", ["no markup"]),
        ("<p>cut<script>off", ["cut"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
        (f"<nav>{BOILERPLATE_TEXT}</nav>{MENU}", []),
    ],
    ids=range(6),
)
def test_strips_markup(page, blocks):
    assert extract(page) == blocks


def test_preserves_links_within_article():
    assert extract(
        f"<p>{BOILERPLATE_TEXT}</p>{LINKS}<p>{BOILERPLATE_TEXT}</p>{LINKS}"
    ) == [BOILERPLATE_TEXT, "Previous page | Next page", BOILERPLATE_TEXT]


def test_finds_dense_region_boundaries():
    lengths = [9, 0, 0, 5, 90, 0, 3, 0, 0, 20, 0, 0, 50, 50]
    assert find_dense_regions(
        lengths, [n > 0 for n in lengths], window=2, surge=80
    ) == [(2, 7), (11, 14)]


def test_handles_null_empty_duplicate_and_large_pages(spark):
    long_page = (
        "<div>" * 30_000
        + f"<p>{BOILERPLATE_TEXT}" * 30_000
        + "</span>" * 30_000
        + "<a " * 30_000
    )
    pages_df = documents(
        spark, [(1, None), (2, ""), (3, "<p>x"), (3, "<p>x"), (4, long_page)]
    )
    result_df = pages_df.select("doc_id", extract_main_text("text").alias("text"))
    assert collect_sorted_tuples(result_df) == [
        (1, ""),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (4, "\n\n".join([BOILERPLATE_TEXT] * 30_000)),
    ]
    assert documents(spark, []).select(extract_main_text("text")).collect() == []


def test_extracted_text_matches_article_element_for_all_pages(spark):
    expected = []
    for page in read_table_rows(data_dir("sf0.1"), "pages"):
        parts = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.extract_page_texts(spark, data_dir("sf0.1"))
    ) == sorted(expected)
