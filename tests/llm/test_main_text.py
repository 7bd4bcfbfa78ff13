"""Text extraction on pages built from known parts; all pages are made up."""

from __future__ import annotations

import html
import random

import pytest

from adwarehouse.llm.main_text import extract_main_text, main_text

#: Parts that surround an article, each with text in it.
CLUTTER = [
    '<nav><ul><li><a href="/">{}</a></li><li><a href="/b">x</a></li></ul></nav>', "<footer><p>{}</p></footer>", "<aside><p>{}</p></aside>",
    '<div class="side-bar sidebar"><p>{}</p></div>', '<div id="cookieNotice"><p>{}</p><button>OK</button></div>', '<div class="ad"><p>{}</p></div>',
    '<form action="/s"><label>{}</label><input name="q"></form>', "<script>var x = '<p>{}</p>';</script>", "<style>p {{ content: '{}' }}</style>",
    '<section id="comments"><article><p>{}</p></article></section>', "<!-- <p>{}</p> -->", '<div hidden>{}</div>', "<noscript><p>{}</p></noscript>",
]


def prose(rnd: random.Random, words: int) -> str:
    return " ".join(rnd.choice(["and", "so,", "é", "<", "&", "R&D", '"quoted"', "word", "long", "it."]) for _ in range(words)) + " end."


def markup(rnd: random.Random, text: str) -> str:
    """``text`` as HTML, with inline elements, line breaks and spaces in it."""
    words = [html.escape(w) for w in text.split(" ")]
    words[0] = f"<b>{words[0]}</b>"
    words[-1] = f'<a href="/x">{words[-1]}</a>'
    return "".join(w + rnd.choice([" ", "\n  ", "&#32;", "<br>", "&nbsp;"]) for w in words)


@pytest.mark.parametrize("wrapper", [
    "<article>{}</article>", "<main><div>{}</div></main>", '<div class="content">{}</div>', '<form id="page"><div><article>{}</article></div></form>',
    '<div class="with-sidebar"><main><article>{}</article></main></div>',
])
def test_the_article_is_found_whole_among_clutter(wrapper):
    rnd = random.Random(wrapper)
    for _ in range(60):
        texts = [prose(rnd, rnd.choice([2, 10, 200])) for _ in range(rnd.randint(1, 9))]
        kinds = ["h1", *rnd.choices(["p", "p", "h2", "blockquote", "pre"], k=len(texts) - 1)]
        body = "".join(f"<{kind}>{markup(rnd, text)}" + f"</{kind}>" * (kind != "p" or rnd.random() < 0.5) for kind, text in zip(kinds, texts))
        around = [c.format(prose(rnd, 12).replace("<", "")) for c in rnd.sample(CLUTTER, 8)]
        page = "<!DOCTYPE html><html><head><title>T</title></head><body>" + "".join(around[:4]) + wrapper.format(body) + "".join(around[4:])
        assert main_text(page + "</body></html>" * rnd.randint(0, 1)).split("\n\n") == texts


def test_unmarked_menus_go_and_siblings_that_read_like_text_stay():
    links = "".join(f'<li><a href="/{k}">Page {k}</a></li>' for k in range(9))
    page = f"<body><ul>{links}</ul><div><h1>Title</h1><div><p>One, two, three and more words of prose.</p><p>Four, five.</p></div><p>Last words.</p></div></body>"
    assert main_text(page) == "Title\n\nOne, two, three and more words of prose.\n\nFour, five.\n\nLast words."


@pytest.mark.parametrize("page, text", [
    ("", ""), ("Hello  world", "Hello world"), ("<p>a &lt;b&gt; &amp c", "a <b> & c"), ("<p>cut off<di", "cut off"), ("<![odd]><p>x</p>", "x"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\n\nb\n\nc"), ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", "a\n\nb\n\nc\n\nd"),
    ("<article><header><h1>T</h1><p>By me</p></header><p>x</p></article>", "T\n\nx"), ("<div>" * 20_000 + "deep" + "</div>" * 20_000, "deep"),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_every_row_of_a_table_has_a_text(spark):
    long = "<p>" + "word, " * 400_000 + "</p>"
    rows = [(1, "u", long, "x"), (2, None, None, "x"), (2, None, None, "x"), (None, "u", "<p>a</p>", None)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = extract_main_text(table)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted((r[0] or 0, r[1] or "", r[2]) for r in found.collect()) == [(0, "u", "a"), (1, "u", long[3:-5]), (2, "", ""), (2, "", "")]
    assert extract_main_text(table.limit(0)).count() == 0
