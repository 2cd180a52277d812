"""Test main text extraction on synthetic HTML pages with known article content."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stepledger.llm import queries
from stepledger.llm.main_text import extract_main_text, main_text
from tests.llm.support import read_stored_records
from tests.support import sorted_rows

FIRST_PARAGRAPH = "The festival opened on Friday, with rain, wind and a full programme of dances that went on until dawn."
SECOND_PARAGRAPH = "By Sunday, the organisers said, more than nine hundred players had taken part in at least one round."
BOILERPLATE_TEXT = "Some other words, on some other matter, which belong to the page around the article and not to it."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "<ul>" + f'<li><a href="/more">{BOILERPLATE_TEXT}</a></li>' * 12 + "</ul>"
COMMENTS_HTML = f"<p>{BOILERPLATE_TEXT}</p>" * 9
REPLY_HTML = f'<div class=d><a href="/ann">Ann</a><p>{BOILERPLATE_TEXT}</p></div>'
HTML_FRAGMENTS = "<p>|</p>|<div>|</div>|<a href=x>|</a>|<li>|<td>|</b>|<br>|<h1>|</h2>|<article>|<main>|<header>".split(
    "|"
)
HTML_FRAGMENTS += ["<!--", *'<>"=&', "text"]

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside><footer>{COMMENTS_HTML}",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div><p>All rights reserved.</p></div>",
    "classes": f'<div id=cookieBar>{COMMENTS_HTML}</div><div class="post">{ARTICLE_HTML}</div><div class="right-sidebar">{COMMENTS_HTML}</div>',
    "comments": f'<main><article>{ARTICLE_HTML}</article><section class="comments"><article>{COMMENTS_HTML}</article></section></main>',
    "records": f"<div class=a><div class=b>{ARTICLE_HTML}</div><div class=c>{REPLY_HTML * 2}</div></div><div class=e>{BOILERPLATE_TEXT}</div>",
    "inside": f"<article><p>{FIRST_PARAGRAPH}</p><div class=ad>{BOILERPLATE_TEXT}</div><p>Yes.</p><form>{COMMENTS_HTML}</form><p>{SECOND_PARAGRAPH}</p>{LINKS_HTML}",
    "split": f"<div class=text><p>{FIRST_PARAGRAPH}</p><p>Yes.</p></div><div>{LINKS_HTML}</div><div class=text><p>{SECOND_PARAGRAPH}</p></div>",
    "sections": f"<article><section><p>{FIRST_PARAGRAPH}</p></section><div><div><p>Yes.</p><p>{SECOND_PARAGRAPH}</p></div></div></article>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br><br>Yes.<br>{SECOND_PARAGRAPH}<tr><td><a href=/>Home</a></table>",
    "divisions": f"<div>{LINKS_HTML}</div><div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{SECOND_PARAGRAPH}</div></div>",
    "wrapped": f'<form><div class="page has-sidebar"><main>{ARTICLE_HTML}</main><div role=menu>{COMMENTS_HTML}</div></div></form>',
    "hidden": f'<div>{ARTICLE_HTML}<p hidden>{BOILERPLATE_TEXT}</p><div style="display: none">{COMMENTS_HTML}</div><!-- {COMMENTS_HTML} --></div>',
    "scripts": f"<title>a<b</title><SCRIPT>x = '</p>{COMMENTS_HTML}'</SCRIPT ><div>{ARTICLE_HTML}<style>p > a {{}}</style></div>",
    "unclosed": f"<nav><a href=/>Home<div>x</nav><div title='a>b'><p><b>{FIRST_PARAGRAPH}<br><p>Yes.</i></span><p>{SECOND_PARAGRAPH}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]) == f"{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"


def test_extracts_headings_lists_and_tables_as_blocks_in_document_order():
    page = f"""<article><header><h1>Big <em>news</em></h1><p>Share this</p></header><p>{FIRST_PARAGRAPH}</p>
        <h2 id="related-work">Related work</h2><ul><li>one<li>two <a href="/x">too</a>, more</ul>tail
        <table><tr><th>a<td>b</table><blockquote><p>{SECOND_PARAGRAPH}</blockquote></article>"""

    assert main_text(page).split("\n") == [
        "Big news",
        FIRST_PARAGRAPH,
        "Related work",
        "one",
        "two too, more",
        "tail",
        "a",
        "b",
        SECOND_PARAGRAPH,
    ]


def test_misleading_class_names_do_not_drop_article_content():
    page = f"""<div class="site-header"><h1>The site</h1><p>{BOILERPLATE_TEXT}</p></div><div class="layout sidebar-right">
        <div class="post"><div class="post-header"><h1>Title</h1><p>By Ann</p></div><div class="post-body">{ARTICLE_HTML}
        <pre>x = 1 <span class="comment"># one</span></pre></div></div><div class="sidebar">{COMMENTS_HTML}</div></div>"""

    assert main_text(page).split("\n") == [
        "Title",
        FIRST_PARAGRAPH,
        "Yes.",
        SECOND_PARAGRAPH,
        "x = 1 # one",
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=n>{COMMENTS_HTML}</div><div class=a><h1>Title</h1>{ARTICLE_HTML * 2}</div><div class=c>{REPLY_HTML * 40}</div>",
        f"<article><h1>Title</h1>{ARTICLE_HTML * 2}<div>{REPLY_HTML * 2}</div></article><article>{COMMENTS_HTML}</article>",
        f"<main><h1>Title</h1><div class=a>{ARTICLE_HTML}<p>{FIRST_PARAGRAPH}<p>Yes.</div><div class=b><p>{SECOND_PARAGRAPH}</div></main>",
        f"<main><div class=a><h1>Title</h1>{ARTICLE_HTML * 2}</div><div class=b><p>{BOILERPLATE_TEXT}</div></main>",
    ],
    ids=["notice and thread", "replies inside", "unlike parts", "box beside"],
)
def test_locates_unmarked_article_by_title(page):
    assert main_text(page).split("\n") == [
        "Title",
        *[FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH] * 2,
    ]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p>\n caf&eacute; &amp;lt; &#8364;&#x31;\t&nbsp; un<b>bro</b>ken <i>1</i> <i>< 2</i>"
    page += f" &bogus; &#{'9' * 5000};</p>"
    assert main_text(page) == "café &lt; €1 unbroken 1 < 2 &bogus; \ufffd"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None, max_examples=500)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x",
        "<b>x",
        "<p>x</p>",
        "<a b='",
        '<a b="x',
        "<!--",
        "<",
        "<i><div></i>",
        "</b><i>",
    ],
)
def test_parses_large_adversarial_pages_in_linear_time(unit):
    start_time = time.process_time()
    main_text("<b><div>" + unit * 40_000)
    assert time.process_time() - start_time < 8


def test_handles_null_empty_and_duplicate_pages(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav>Home</nav>"),
        (None, "\ufeffjust 🎵"),
        (4, "<p>a"),
        (4, "<p>a"),
    ]

    result_df = extract_main_text(
        spark.createDataFrame(pages, "page_id BIGINT, html STRING")
    )

    assert sorted_rows(result_df, "page_id", "text", "n_chars") == [
        (None, "just 🎵", 6),
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (4, "a", 1),
        (4, "a", 1),
    ]


def test_query_extracts_article_from_every_sample_page(spark, folders):
    expected = []
    for page in read_stored_records(folders["small"], "pages"):
        segments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(segment).split())
            for segment in segments
            if segment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))

    assert sorted_rows(queries.page_texts(spark, folders["small"])) == expected
