"""Test main-text extraction on synthetic page layouts and on the sample pages."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from baudbook.llm.main_text import (
    classify_dense_lines,
    extract_main_text,
    gaussian_smooth,
    main_text,
)
from baudbook.llm.queries import page_main_texts
from baudbook.llm.tables import read_corpus_table
from tests.builders import table
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)

BLOCKS = [
    "Yes.",
    generate_text(40, 1),
    "Short one.",
    generate_text(25, 2),
    generate_text(90, 3),
    "End.",
]
PARTS = {
    "p": "".join(f"<p>{block}</p>" for block in BLOCKS),
    "p1": "".join(f"<p>{block}" for block in BLOCKS[:3]),
    "p2": "".join(f"<p>{block}" for block in BLOCKS[3:]),
    "br": "<br><br>".join(BLOCKS),
    "divs": "".join(f'<div class="t">{block}</div>' for block in BLOCKS),
    "links": "<ul>" + '<li><a href="/x">Some other page</a></li>' * 6 + "</ul>",
    "small": "All rights reserved by Example",
    "long": generate_text(60, "other"),
    "posts": f'<div class="q"><div><a href="/u">Al</a> says</div><p>{generate_text(30, 4)}</p></div>'
    * 9,
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{links}</header><main><article><header><h1>Title</h1>"
    "</header>{p}<footer>{small}</footer></article><section id=comments>{posts}</section></main>"
    "<aside><p>{long}</aside><form><p>{long}<button>Go</button></form>",
    "named": '<div class="cookieNotice">{long}</div><div id="menu">{links}</div>'
    '<div class="page has-sidebar"><div class="post tag-cookies"><h1>Title</h1>{p1}'
    '<div class="ad-slot">{long}</div>{p2}</div><div class="sidebar"><p>{long}</div></div>',
    "unnamed": "<div>{links}</div><div><h1>Title</h1>{p}</div><div>{posts}</div><div>{small}</div>",
    "table": "<table><tr><td>{links}<td><h1>Title</h1>{br}<td>{links}<tr><td>{small}</table>",
    "split": '<div class="a">{links}</div><h1>Title</h1><div class="b">{p1}</div><div>{links}</div>'
    '<div class="b">{p2}</div><div class="c">{small}</div>',
    "divs": "<div>{links}</div><div><h1>Title</h1>{divs}</div><div>{small}</div>",
    "chapters": "<article><h1>Title</h1><section>{p1}</section><section>{p2}</section></article>"
    "<div><p>{long}</div>",
    "one form": "<form><div>{links}</div><div><h1>Title</h1>{p}</div><div>{small}</div></form>",
}
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a/href> </a> <h1> </h1> <article> </article> <main> <nav> </nav> <td> "
    "<tr> <li> <br> <svg> </svg> <section> <form> </body> </html> <![ <!-- < & text é"
).split()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = (
        f"<html><head><title>Name</title></head><body>{LAYOUTS[layout].format(**PARTS)}"
    )
    assert main_text(page).split("\n") == ["Title", *BLOCKS]


def test_text_density_finds_article_without_semantic_markup():
    page = (
        "<div>{links}<p>{small}</div><div>{p}</div><div>{links}</div><div>{small}</div>"
    )
    assert main_text(page.format(**PARTS)).split("\n") == BLOCKS


def test_prefers_short_article_over_long_unmarked_comments():
    short_article = "<div><h1>Title</h1><p>Just one brief paragraph of news.</div>"
    page = f"<a name=top><div>{{links}}</div>{short_article}<div>{{posts}}</div>"
    assert main_text(page.format(**PARTS)) == "Title\nJust one brief paragraph of news."


def test_decodes_html_entities_once_and_strips_markup():
    page = (
        "<article><p> a &amp;lt; <b>b</b>old\n\t&#x1F600;&nbsp; <a href=x>link</a> "
        "<script>var p = '</p>'</script><style>p {}</style><!-- no --><span hidden>no</span></p>"
        '<pre><span class="comment"># kept</span></pre><ul><li>one<li>two</ul></article>'
    )
    assert main_text(page) == "a &lt; bold 😀 link\n# kept\none\ntwo"


def test_boilerplate_only_page_has_no_main_text():
    page = '<nav>{links}</nav><div class="ad">{long}</div><footer>{small}</footer>'
    assert main_text(page.format(**PARTS)) == ""


def test_smoothing_distinguishes_consecutive_dense_lines_from_isolated_line():
    assert gaussian_smooth(np.eye(9)[4], sigma=1).sum() == pytest.approx(1)
    ratios = np.array([0, 0, 0, 100, 0, 0, 0, 400, 100, 400, 400, 0.0])
    assert np.flatnonzero(classify_dense_lines(ratios, sigma=1)).tolist() == [
        7,
        8,
        9,
        10,
    ]


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_extraction_preserves_rows_and_extra_columns(spark):
    long_text = generate_text(200_000, "long")
    rows = [(1, None, None), (2, "u", ""), *[(None, "u", "plain")] * 2]
    rows.append((3, "u", "<div>" * 20_000 + long_text))
    pages = with_conflicting_columns(table(spark, "pages", rows)).withColumn(
        "text", F.lit(0)
    )
    texts = ["", "", "plain", "plain", long_text]
    expected = [
        (*row[:2], *CONFLICTING_COLUMNS, text, len(text))
        for row, text in zip(rows, texts)
    ]
    assert_rows(extract_main_text(pages), expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_main_text_matches_article_element(spark, sample_dir):
    expected = []
    for page in read_corpus_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(page_main_texts(spark, sample_dir), expected)
