"""Tests for article extraction on pages with known article text. All pages and reader comments are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimwing.llm import queries
from claimwing.llm.extraction.line_blocks import extract_main_text, main_text
from claimwing.llm.extraction.markup import LINES_SCHEMA, SPACER, strip_markup
from claimwing.llm.tables import read_corpus_table
from claimwing.operators.frames import create_small_dataframe
from tests.helpers import get_physical_plan
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns

TITLE = generate_text(1, 5)
FIRST = generate_text(2, 70)
SECOND = generate_text(3, 50)
ASIDE = generate_text(4, 22)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE_HTML_WITHOUT_H1 = ARTICLE_HTML.replace("h1>", "h2>")
ARTICLE_TEXT = f"{TITLE} {FIRST} Short. {SECOND}"
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 6)}</a></li>' for n in range(9))
    + "</ul>"
)
REPLIES = "".join(
    f"<div><b>reader</b><p>{generate_text(n, 60)}</p></div>" for n in range(20, 24)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <form> </form> <h1> <li> <td> <nav> <a> <article> <!-- < > x".split()
HTML_FRAGMENTS += ["<a href=/>", "<ul>", "</ul>", "<main>", "<h2>Comments</h2>", "<h2>"]

PAGES = {
    "semantic tags": (
        f"<header><h1>Site</h1>{ASIDE}</header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}<footer>{ASIDE}</footer>"
        f"</article><section id=comments>{REPLIES}</section></main><aside>{ASIDE}</aside><footer>{ASIDE}</footer>",
        ARTICLE_TEXT,
    ),
    "named boxes": (
        f"<div id='header'>{ASIDE}</div><div class='cookieNotice'>{ASIDE}</div><div class='page has-sidebar'>"
        f"<div>{ARTICLE_HTML}</div><div class='comment-list'>{REPLIES}</div><div class=sidebar>{ASIDE}</div></div>",
        ARTICLE_TEXT,
    ),
    "no hints at all": (
        "".join(
            f"<div>{block}</div>"
            for block in (MENU_HTML, ASIDE, ARTICLE_HTML, REPLIES, ASIDE)
        ),
        ARTICLE_TEXT,
    ),
    "a headline in a box of its own": (
        f"<div><h1>{TITLE}</h1></div><div><p>{FIRST}<p>Short.<p>{SECOND}</div>",
        ARTICLE_TEXT,
    ),
    "unnamed replies": (
        f"<main><article>{ARTICLE_HTML}<article>{ASIDE}</article></article><div>{REPLIES * 5}</div></main>",
        ARTICLE_TEXT,
    ),
    "compound names": (
        f"<p id=topnav>{ASIDE}{ARTICLE_HTML}<h2 id=related-work>More</h2><p id=commentbox>x",
        f"{ARTICLE_TEXT} More",
    ),
    "no boxes": (f"{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}", ARTICLE_TEXT),
    "no headline": (
        f"<div>{ASIDE}</div><div><p>{FIRST}<p>{SECOND}</div><div>{MENU_HTML}</div>",
        f"{FIRST} {SECOND}",
    ),
    "a layout table": (
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{ASIDE}</table>",
        ARTICLE_TEXT,
    ),
    "a form around everything": (
        f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div></form>",
        ARTICLE_TEXT,
    ),
    "sections": (
        f"<div class=part><h1>{TITLE}</h1>{FIRST}</div><div class=part><p>Short.<p>{SECOND}</div>",
        ARTICLE_TEXT,
    ),
    "furniture in the article": (
        f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<span hidden>x</span></p><div class=ad><p>{ASIDE}</div>"
        f"<form><label>Mail</label></form><p class=promo>{ASIDE}<p>Short.<button>Like</button><p>{SECOND}</article>",
        ARTICLE_TEXT,
    ),
    "a form around a short article": (
        "<form><article><h1>Hi.</h1><p>Yes.</p></article></form>",
        "Hi. Yes.",
    ),
    "a form and no headline": (
        f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML_WITHOUT_H1}</div></form>",
        ARTICLE_TEXT,
    ),
    "a long form after the article": (
        f"<div>{ARTICLE_HTML_WITHOUT_H1}</div><form><p>{FIRST}<p>{SECOND}</form>",
        ARTICLE_TEXT,
    ),
    "a wrapper named for its sidebar": (
        f"<div class='sidebar-right'><article>{ARTICLE_HTML_WITHOUT_H1}</article><div class=sidebar>{ASIDE}</div></div>",
        ARTICLE_TEXT,
    ),
    "an article that is open to comments": (
        f"<article class='post comments-open'>{ARTICLE_HTML_WITHOUT_H1}</article>",
        ARTICLE_TEXT,
    ),
    "nothing but replies": (
        f"<div id=comments><article>{FIRST}</article><article>{SECOND}</article></div>",
        "",
    ),
    "replies under a heading": (
        f"<div>{ARTICLE_HTML}<h3>4 Comments</h3>{REPLIES}</div>",
        ARTICLE_TEXT,
    ),
    "replies in the article": (
        f"<article>{ARTICLE_HTML}<section><h2>Comentarios</h2>{REPLIES}</section></article>",
        ARTICLE_TEXT,
    ),
    "a heading for replies before the story": (
        f"<h4>Comments</h4><article>{ARTICLE_HTML}</article>",
        ARTICLE_TEXT,
    ),
    "a story about comments": (f"<h1>Comments</h1><p>{FIRST}", f"Comments {FIRST}"),
    "a headline known by the title": (
        f"<title>{TITLE} | Site</title><div>{ARTICLE_HTML_WITHOUT_H1}</div><div><p>{FIRST}<p>{FIRST}<p>{ASIDE}</div>",
        ARTICLE_TEXT,
    ),
    "a header with a byline": (
        f"<main><header><h1>{TITLE}</h1><p>By me</header><div>{f'<p>{FIRST}' * 9}</div></main>",
        f"{TITLE} By me{f' {FIRST}' * 9}",
    ),
    "paragraphs in double wrappers": (
        "".join(
            f"<div><div>{block}</div></div>"
            for block in (f"<h1>{TITLE}</h1>", FIRST, "Short.", SECOND)
        ),
        ARTICLE_TEXT,
    ),
    "menus and linked adverts within the text": (
        f"<div><h1>{TITLE}</h1><p>{FIRST}</p>{MENU_HTML}<p>Short.<div><a href=x>{ASIDE}</a></div><p>{SECOND}</div>",
        ARTICLE_TEXT,
    ),
    "a link and a menu in the article": (
        f"<article>{ARTICLE_HTML}<p><a href=x>Source</a>{MENU_HTML}</article>",
        f"{ARTICLE_TEXT} Source",
    ),
    "unquoted links that end in a slash": (
        f"<p><a href=/>{ASIDE}</a>{ARTICLE_HTML}<p><a href=/more/>{ASIDE}</a>",
        ARTICLE_TEXT,
    ),
    "an anchor left open": (f"<a name=top><div>{ARTICLE_HTML}</div>", ARTICLE_TEXT),
    "a header left open": (
        f"<header><nav>{MENU_HTML}<main>{ARTICLE_HTML}</main>",
        ARTICLE_TEXT,
    ),
    "roles for screen readers": (
        f"<div role=search>{ASIDE}</div>{ARTICLE_HTML}<p aria-hidden=true>{ASIDE}",
        ARTICLE_TEXT,
    ),
    "scripts and comments": (
        f'<title>T</title><style>p>b{{}}</style><SCRIPT>a="</p><p>{ASIDE}"</SCRIPT><!-- <p>{ASIDE} -->{ARTICLE_HTML}<script>x',
        ARTICLE_TEXT,
    ),
    "inline markup": (
        '<p>un<b>ti</b>e <a title="a>b">it</a>,<br>1 < 2\n\t and on',
        "untie it, 1 < 2 and on",
    ),
    "references": (
        "<p>&lt;p&gt; &amp;amp; &#233;&#x1D4B3;&nbsp;&copy</p>",
        "<p> &amp; é𝒳 ©",
    ),
    "highlighted code": (
        "<pre>x = 1 <span class=comment># one</span></pre>",
        "x = 1 # one",
    ),
    "a very short article": (
        f"<div>{ASIDE}</div><article><h1>Hi.</h1><p>Yes.</p></article>",
        "Hi. Yes.",
    ),
    "plain text": ("just  words", "just words"),
    "only furniture": (f"<nav>{ASIDE}</nav>{MENU_HTML}<footer>{ASIDE}</footer>", ""),
    "very long": (
        "<div>" * 3000 + f"<p>{ASIDE}" * 20_000 + "</i>" * 3000,
        " ".join([ASIDE] * 20_000),
    ),
    "an endless reference": (f"<p>a&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}"),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(name, source) for name, (source, _) in PAGES.items()] * 2
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "name string, html string")
    ).withColumn("text", F.lit(1))
    return extract_main_text(pages_df).select("name", "text", "n_chars").collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_across_layouts_and_edge_cases(extracted, name):
    expected = PAGES[name][1]
    assert [row[1:] for row in extracted if row.name == name] == [
        (expected, len(expected))
    ] * 2


@pytest.mark.parametrize(
    ("lengths", "kept"),
    [
        ([9, 0, 0, 0, 5, 200, 0, 0, 7, 0, 0, 0, 40], [5, 200, 7]),
        ([100, 0, 0, 0, 100, 0, 0, 0, 59], [100, 100]),
        ([20, 0, 0] * 9 + [0, 90], [90]),
    ],
    ids=[
        "from the foot of the surge to the dive",
        "equal surges",
        "much text that never surges",
    ],
)
def test_selects_lines_by_text_density(spark, lengths, kept):
    lines_df = spark.createDataFrame(
        [([("x" * n, n, 0) for n in lengths],)], f"lines {LINES_SCHEMA}"
    )
    assert [
        len(line)
        for line in lines_df.select(main_text(F.col("lines"))).first()[0].split(" ")
    ] == kept


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_strip_markup_normalizes_whitespace_in_malformed_html(fragments):
    lines = strip_markup(" ".join(fragments))
    assert all(
        line.text == " ".join(line.text.split()) or line == SPACER for line in lines
    )


def test_page_texts_returns_exact_article_text(spark, small_data):
    result_df = queries.page_texts(spark, small_data)
    plan = get_physical_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    actual = collect_by_id(result_df, "page_id")
    for page in read_corpus_table(spark, small_data, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page.page_id] == (page.page_id, page.url, expected, len(expected))


def test_handles_empty_input(spark):
    assert extract_main_text(create_small_dataframe(spark, [], "html string")).isEmpty()
