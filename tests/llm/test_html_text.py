"""Tests for main-text extraction from synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, collect_tuples
from tests.llm.corpus import collect_by_key, add_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.html_text import main_text

LONG_PARAGRAPH = (
    "It was the first of the storms that came in from the sea, and we had no time to run. "
    * 3
)
LONG_PARAGRAPH = LONG_PARAGRAPH.strip()
MEDIUM_PARAGRAPH = "The harbour was closed for a week, and the boats that were left in it did not survive."
KEYWORDS = "storm harbour boats weather coast damage insurance forecast wind rain waves tide flood"
NAV_LINKS = "<div><a href=/>Home</a> | <a href=/news>News</a></div>"

PAGES = {
    "short blocks between good ones stay": (
        f"{NAV_LINKS}<div><p>{LONG_PARAGRAPH}</div><div>Really.</div><div><p>{LONG_PARAGRAPH}</div>{NAV_LINKS}",
        [LONG_PARAGRAPH, "Really.", LONG_PARAGRAPH],
    ),
    "short blocks between bad ones go": (
        f"{NAV_LINKS}<div>Log in</div>{NAV_LINKS}<div><p>{LONG_PARAGRAPH}</div>{NAV_LINKS}<div>Imprint</div>",
        [LONG_PARAGRAPH],
    ),
    "at the border a short block stays only beside its siblings": (
        f"{NAV_LINKS}<div>Offer!</div><div><p>First.<p>{LONG_PARAGRAPH}<p>Last.</div><div>Share</div>{NAV_LINKS}",
        ["First.", LONG_PARAGRAPH, "Last."],
    ),
    "a nearly good block needs one good neighbour": (
        f"<div>{MEDIUM_PARAGRAPH} Not this.</div>{NAV_LINKS}<div>{LONG_PARAGRAPH}</div><div>{MEDIUM_PARAGRAPH}</div>{NAV_LINKS}",
        [LONG_PARAGRAPH, MEDIUM_PARAGRAPH],
    ),
    "nearly good blocks do when there is no better": (
        f"{NAV_LINKS}<p>{MEDIUM_PARAGRAPH}{NAV_LINKS}",
        [MEDIUM_PARAGRAPH],
    ),
    "words without stop words go": (
        f"<p>{LONG_PARAGRAPH}<p>{KEYWORDS}<p>{LONG_PARAGRAPH}",
        [LONG_PARAGRAPH, LONG_PARAGRAPH],
    ),
    "linked prose goes": (
        f"<p>{LONG_PARAGRAPH}<p><a href=/next>{LONG_PARAGRAPH}</a>",
        [LONG_PARAGRAPH],
    ),
    "a heading follows what it heads": (
        f"<article><h1>Storm</h1><p>{LONG_PARAGRAPH}<h2>More</h2><ul><li><a href=/a>A</a></ul></article>",
        ["Storm", LONG_PARAGRAPH],
    ),
    "everything around and inside an article is left out": (
        f"<header><h1>Site</h1></header><div id=cookieNotice>{LONG_PARAGRAPH}</div><main><article><header>"
        f"<h1>Storm</h1><p>By Sam</p></header><p>One.<div class='ad top'>{LONG_PARAGRAPH}</div><p>Two."
        f"<form><label>{LONG_PARAGRAPH}</label></form><aside>{LONG_PARAGRAPH}</aside><p hidden>No.</p></article>"
        f"<section class=comments><article><p>{LONG_PARAGRAPH}</article></section></main><p>{LONG_PARAGRAPH}"
        f"<footer>{LONG_PARAGRAPH}</footer>",
        ["Storm", "One.", "Two."],
    ),
    "without markup, the article is where the title and most text are": (
        f"{NAV_LINKS}<div><h1>Storm</h1><p>{LONG_PARAGRAPH}<div>Buy now</div><div><p>{LONG_PARAGRAPH}</div><p>{KEYWORDS}"
        f"</div><div><b>Sam</b><p>{LONG_PARAGRAPH}</div>",
        ["Storm", LONG_PARAGRAPH, LONG_PARAGRAPH, KEYWORDS],
    ),
    "bare divs are the paragraphs of their container": (
        f"{NAV_LINKS}<div><div>Storm</div><div>{LONG_PARAGRAPH}</div><div>{KEYWORDS}</div><div>End.</div></div>"
        f"<div>Imprint</div>",
        ["Storm", LONG_PARAGRAPH, KEYWORDS, "End."],
    ),
    "the parts of a page's frame are no paragraphs": (
        f"<div>{NAV_LINKS}<div>Offer!</div><div>{LONG_PARAGRAPH}</div><div>© Site</div></div>",
        [LONG_PARAGRAPH],
    ),
    "a heading opens the readers' comments": (
        f"<article><h1>Storm</h1><p>{MEDIUM_PARAGRAPH}<h2>2 Comments</h2><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}"
        f"<h2>Leave a reply</h2><p>Be kind.</article>",
        ["Storm", MEDIUM_PARAGRAPH],
    ),
    "comments do not become the article by being longer": (
        f"<div><p>{MEDIUM_PARAGRAPH}</div><div><h3>Kommentare (3)</h3><p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}</div>",
        [MEDIUM_PARAGRAPH],
    ),
    "a section about comments is part of its article": (
        f"<article><p>{LONG_PARAGRAPH}<h2>Comments</h2><p>{MEDIUM_PARAGRAPH}<h2>Strings</h2><p>{LONG_PARAGRAPH}</article>",
        [LONG_PARAGRAPH, "Comments", MEDIUM_PARAGRAPH, "Strings", LONG_PARAGRAPH],
    ),
    "comments before the article do not end the page": (
        f"<div><h3>Comments</h3><p>{MEDIUM_PARAGRAPH}</div><article><p>{LONG_PARAGRAPH}</article>",
        [LONG_PARAGRAPH],
    ),
    "a form and a layout around the whole page do not hide the article": (
        f"<form><nav>{MEDIUM_PARAGRAPH}</nav><div class=sidebar-layout><div><h1>Storm</h1><p>{LONG_PARAGRAPH}</div>"
        f"<div class=sidebar>{MEDIUM_PARAGRAPH}</div></div></form>",
        ["Storm", LONG_PARAGRAPH],
    ),
    "a masthead is no article for want of another": (
        f"<div class=masthead><h1>Site</h1><p>{MEDIUM_PARAGRAPH}</div>{NAV_LINKS}",
        [],
    ),
    "highlighted code keeps its comments": (
        "<main><pre>x = 1 <span class=comment># one</span></pre>",
        ["x = 1 # one"],
    ),
    "layout classes do not hide the article": (
        f"<body class=sidebar><div class=has-sidebar><article><p>{KEYWORDS}</article></div>",
        [KEYWORDS],
    ),
    "scripts, styles and comments are not text": (
        "<title>T</title><main><p>a<script>x='</p>no'</script>b<style>p{}</style>c<!-- <p> -->d",
        ["abcd"],
    ),
    "references are decoded once and white space is made single": (
        "<article><p> x &amp;amp; y&#33;\n\t&lt;b&gt;&nbsp;<i>z</i>z <br> w<br> <br>v</article>",
        ["x &amp; y! <b> zz w", "v"],
    ),
    "a page cut off inside a tag ends there": (
        "<article><p>Text <a href='/x",
        ["Text"],
    ),
    "a page cut off inside a comment ends there": (
        "<article><p>Text<!-- no <p> no",
        ["Text"],
    ),
    "a page of boilerplate is empty": (f"<nav>{LONG_PARAGRAPH}</nav>{NAV_LINKS}", []),
}


@pytest.mark.parametrize(("page", "blocks"), PAGES.values(), ids=PAGES)
def test_extracts_expected_blocks(page, blocks):
    assert main_text(page) == "\n\n".join(blocks)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from("< > </ <! <![ <? -- &# x p li br main script = ' \0".split())
    )
)
def test_handles_malformed_html(fragments):
    assert "  " not in main_text("".join(fragments))


def test_preserves_edge_case_rows(spark):
    deeply_nested_html = "<article>" + "<div><p>Line." * 20_000
    rows = [
        (1, None),
        (2, ""),
        (3, deeply_nested_html),
        (None, "<main>Hi"),
        (None, "<main>Hi"),
    ]
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id bigint, html string", rows)
    )
    result_df = queries.extract_main_text(pages_df.withColumn("text", pages_df.page_id))
    expected = [
        (None, "Hi"),
        (None, "Hi"),
        (1, ""),
        (2, ""),
        (3, "\n\n".join(["Line."] * 20_000)),
    ]
    assert collect_tuples(result_df, "page_id", "text") == expected
    assert queries.extract_main_text(pages_df.filter("page_id > 9")).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_dir):
    results = collect_by_key(queries.page_texts(spark, sample_dir), "page_id")
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = re.split("</?(?:p|h1)>", re.sub("<br?>", " ", article))
        expected = "\n\n".join(
            " ".join(html.unescape(b).split()) for b in blocks if b.strip()
        )
        assert results[page.page_id][1:] == (page.url, expected, len(expected))
