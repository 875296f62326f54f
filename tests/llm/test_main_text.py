"""Tests for main text extraction. All pages, including reader comments, are synthetic."""

import pytest

from tests.llm.corpus import preserves_extra_columns, random_words, table
from vaultloom.llm.main_text import extract_main_text, main_text

ONE, TWO, THREE, NOISE, RANT = (
    " ".join(random_words(seed, count))
    for seed, count in enumerate([60, 45, 80, 14, 110])
)
ARTICLE = f"<h1>The title</h1><p>{ONE}</p><h2>Part</h2><p>Short.</p><p>{TWO}</p><ul><li>an item</ul><p>{THREE}</p>"
EXPECTED = "\n".join(["The title", ONE, "Part", "Short.", TWO, "an item", THREE])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(8))
    + "</ul>"
)
REPLIES = (
    f'<div class="c1"><div><a href="/u">someone</a> <span>2 h</span></div><p>{RANT}</p></div>'
    * 4
)
BODY = ARTICLE.removeprefix("<h1>The title</h1>")

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><p>{NOISE}</p></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<section id=comments><article><p>{RANT} {RANT}</p></article></section></main><aside>{RANT}</aside>"
    f"<footer>{NOISE}</footer>",
    "named": f'<div class="cookie-notice">{NOISE}</div><div class="has-sidebar"><div class=post>{ARTICLE}</div>'
    f'<div id="sideBar"><p>{RANT}</p></div></div><form><p>{NOISE}</p><button>Go</button></form>',
    "unnamed": f"<div>{LINKS}</div><div>{NOISE}</div><div><div>{ARTICLE}</div><div>{REPLIES}</div></div>"
    f"<div>{NOISE}</div>",
    "replies inside": f"<div><div>{LINKS}</div>{ARTICLE}<div>{REPLIES}</div></div>",
    "two headlines": f"<div><h1>Site</h1><p>{RANT}</p></div><div>{LINKS}</div><div>{ARTICLE}</div>",
    "named header": f"<div><div class=post-header><h1>The title</h1><p>By someone</p></div>{BODY}</div>",
    "misnested": f"<div>{LINKS}</div><b><div>{ARTICLE.replace('Short.', 'Short.</b>')}</div><div>{NOISE}</div>",
    "tables": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{NOISE}{LINKS}<tr><td>{NOISE}</table>",
    "title apart": f"<div>{LINKS}</div><div><h1>The title</h1></div><div class=x>{BODY}</div><div>{REPLIES}</div>",
    "article header": f"<article><header><h1>The title</h1><p>By someone</p></header>{BODY}"
    "<footer>Tags</footer></article>",
    "interrupted": "<article>"
    + ARTICLE.replace("<h2>", f'<div class="ad">{NOISE}</div>{LINKS}<h2>')
    + "</article>",
    "sections": f"<div>{LINKS}</div><div><h1>The title</h1><div class=s><p>{ONE}</p><h2>Part</h2><p>Short.</p></div>"
    f"<div class=s><p>{TWO}</p><ul><li>an item</ul><p>{THREE}</p></div></div><div>{NOISE}</div>",
    "divs as paragraphs": f"<div>{LINKS}</div><div>{ARTICLE.replace('p>', 'div>')}</div><div>{NOISE}</div>",
    "all in a form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div><div class=footer>{NOISE}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_across_layouts(layout):
    head = "<head><title>The title | Site</title><style>p{margin:0}</style><script>var t='</p><p>x';</script></head>"
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == EXPECTED
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;\n\tb&#33; <b>c</b>d <a href=x>e</a> &lt;i&gt; </p>",
            "a & b! cd e <i>",
        ),
        ("<p><b>one<br><p>two</b></i><!-- <p>no -->", "one\ntwo"),
        (
            "<p>seen<span hidden>not</span><span style='display: none'>not</span>",
            "seen",
        ),
        (
            "<p>as told in<p><a href=x>this book</a><p>last year",
            "as told in\nthis book\nlast year",
        ),
        ("<![odd]>plain text", "plain text"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        ("", ""),
    ],
    ids=[
        "references",
        "unclosed",
        "hidden",
        "link",
        "bogus",
        "furniture",
        "deep",
        "empty",
    ],
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert main_text(html) == text


def test_extracts_full_text_for_every_row(spark):
    rows = [
        (1, None),
        (None, "<p>\U0001f642"),
        (2, ARTICLE),
        (2, ARTICLE),
        (3, f"<p>{ONE}</p>" * 4000),
    ]
    result = extract_main_text(
        table(spark, rows, "page_id long, html string")
    ).collect()
    assert [row.text for row in result] == [
        "",
        "\U0001f642",
        EXPECTED,
        EXPECTED,
        "\n".join([ONE] * 4000),
    ]
    assert all(
        row.n_chars == len(row.text) for row in result
    ) and preserves_extra_columns(result)
    assert extract_main_text(table(spark, [], "html string")).collect() == []
