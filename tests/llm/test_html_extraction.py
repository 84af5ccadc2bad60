"""Test article extraction on hand-written HTML pages. All pages are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staymart.llm import queries
from staymart.llm.html_extraction import extract_main_text, main_text
from tests.llm.corpora import create_documents_df
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The harbour, closed since March, reopened on Monday, and the first boats were out before the sun came up."
SECOND_PARAGRAPH = "Fishers, ferry crews and the council all welcomed the news, though dredging is to go on until the autumn."
BOILERPLATE_TEXT = (
    "Something else entirely, at length, with commas, clauses, asides, and more words than the article has. "
    * 3
)
STORY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
TOLD = f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
BOILERPLATE_LINKS = f'<li><a href="/other">{BOILERPLATE_TEXT}</a></li>' * 9
HTML_FRAGMENTS = "<p> </p> <div> </div> <a/href> </a> <li> <td> <nav> <article> <svg> </svg> <h1/> <![ <!-- &# < x".split()

PAGES = {
    "semantic_tags": (
        f"<header><h1>Site</h1></header><nav><p>{BOILERPLATE_TEXT}</p></nav><main><article><h1>Port</h1>{STORY}</article>"
        f"<aside><p>{BOILERPLATE_TEXT}</p></aside></main><footer>{BOILERPLATE_TEXT}</footer>",
        f"Port\n{TOLD}",
    ),
    "class_names": (
        f'<div id="cookieNotice">{BOILERPLATE_TEXT}</div><div class="post">{STORY}</div><div class="left-sidebar">{BOILERPLATE_TEXT}</div>'
        f'<section id="comments">{f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 9}</section>',
        TOLD,
    ),
    "link_density_alone": (
        f"<div><ul>{BOILERPLATE_LINKS}</ul></div><div>{STORY}</div><div>All rights reserved</div>",
        TOLD,
    ),
    "table_layout": (
        f"<table><tr><td><ul>{BOILERPLATE_LINKS}</ul><td>{STORY}<tr><td>Imprint</table>",
        TOLD,
    ),
    "furniture_inside": (
        f'<article><p>{FIRST_PARAGRAPH}</p><div class="ad">Buy</div><form><p>Sign up</p></form><ul>{BOILERPLATE_LINKS}</ul><!-- <p>no</p> -->'
        f'<script>let t = "</p>";</script><style>p {{}}</style><p hidden>no</p><p>{SECOND_PARAGRAPH}</p></article>',
        TOLD,
    ),
    "siblings": (
        f'<div><h1>Port</h1><p>{FIRST_PARAGRAPH}</p><div class="a">{STORY * 2}</div><div>Print</div><div class="a">End.</div>',
        f"Port\n{FIRST_PARAGRAPH}\n{TOLD}\n{TOLD}\nEnd.",
    ),
    "sections": (
        f"<article><header><h1>Port</h1><p>2 min read</p></header><section>{STORY * 2}</section><section>End.",
        f"Port\n{TOLD}\n{TOLD}\nEnd.",
    ),
    "marked_wrappers": (
        f'<body class="nav-open"><form><div class="sidebar-top"><div><h1>Port</h1>{STORY}</div><aside>no</aside></div>',
        f"Port\n{TOLD}",
    ),
    "descriptive_classes": (
        f'<div class="post tag-social has-comments">{STORY}</div><aside>{BOILERPLATE_TEXT}</aside>',
        TOLD,
    ),
    "divisions_as_paragraphs": (
        f"<div><div>{BOILERPLATE_TEXT}</div><div>End.</div></div><div>Imprint",
        f"{BOILERPLATE_TEXT[:-1]}\nEnd.",
    ),
    "white_space_and_references": (
        "<p> Fish\n\t&amp; <i>ch</i>ips&nbsp;&#8364;5 &lt;p&gt; &amp;amp; </p><p> </p><p>a<br>b</p>",
        "Fish & chips €5 <p> &amp;\na\nb",
    ),
    "short_blocks_lists_and_links": (
        f'<div>{STORY}<h2>Why</h2><ul><li>Silt<li>Storms</ul><p><a href="/map">See the map</a>.</p><p>No.</p></div>',
        f"{TOLD}\nWhy\nSilt\nStorms\nSee the map.\nNo.",
    ),
    "unclosed_tags": (
        f"<NAV><a href=/>Home</NAV><Article><P><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></div>",
        TOLD,
    ),
    "cut_off": (
        f"<![x]><div>{STORY}<p>&#{'9' * 5000};<img alt='cut",
        f"{TOLD}\n\N{REPLACEMENT CHARACTER}",
    ),
    "tiny_article": (
        f'<div class="ad">{BOILERPLATE_TEXT}</div><article><p>Yes.</p></article><footer>{BOILERPLATE_TEXT}',
        "Yes.",
    ),
    "only_furniture": (
        f"<title>Site</title><nav>{BOILERPLATE_LINKS}</nav><footer>{BOILERPLATE_TEXT}</footer>",
        "",
    ),
    "form_around_the_page": (
        f'<form><div class="menu"><a href="/">Home</a></div><div><h2>Port</h2>{STORY}</div></form>',
        f"Port\n{TOLD}",
    ),
    "only_a_form": (f"<nav>Home</nav><form><h2>Sign up</h2>{STORY}</form>", ""),
    "open_for_comments": (
        f'<article class="post comments-open">{STORY}</article>',
        TOLD,
    ),
    "embedded_comments": (
        f'<div>{STORY}</div><div id="disqus_thread">{f"<p>{BOILERPLATE_TEXT}</p>" * 9}</div>',
        TOLD,
    ),
    "comments_by_heading": (
        f"<div>{STORY}</div><div><h3>9 Comments</h3>{f'<p>{BOILERPLATE_TEXT}</p>' * 9}</div>",
        TOLD,
    ),
    "section_about_comments": (
        f"<div>{STORY}<h2>Comments</h2>{STORY}</div>",
        f"{TOLD}\nComments\n{TOLD}",
    ),
    "comments_as_inner_articles": (
        f"<article>{STORY}<section><article><p>{BOILERPLATE_TEXT}</p></article></section>",
        TOLD,
    ),
    "article_wrapped_in_an_article": (
        f"<article><article>{STORY}</article></article>",
        TOLD,
    ),
    "lead_between_title_and_body": (
        f'<div><h1>Port</h1><div class="lead"><p>{FIRST_PARAGRAPH}</p></div><div class="body">{STORY * 4}</div></div>',
        "\n".join(["Port", FIRST_PARAGRAPH, *[TOLD] * 4]),
    ),
    "text_around_the_parts": (
        f'<div><h2>Port</h2><div class="a">{STORY * 4}</div><h3>Why</h3><div class="a">{STORY}</div><p>End.</p></div>',
        "\n".join(["Port", *[TOLD] * 4, "Why", TOLD, "End."]),
    ),
    "loose_line_of_the_page": (
        f"<body><div>{STORY * 2}</div><p>All rights reserved.</p>",
        f"{TOLD}\n{TOLD}",
    ),
    "hidden_and_inline_adverts": (
        f'<article>{STORY}<div aria-hidden="true">no</div><ins class="adsbygoogle">Buy</ins></article>',
        TOLD,
    ),
    "title_deep_in_a_header": (
        f"<article><header><div><h1>Port</h1><p>2 min read</p></div><nav><h2>Menu</h2></nav></header>{STORY}",
        f"Port\n{TOLD}",
    ),
    "commas_of_other_scripts": (
        "<div><p>一，二，三、四。</p></div><div><p>Call us, today</p></div>",
        "一，二，三、四。",
    ),
    "plain_text": ("\N{BYTE ORDER MARK}No markup, 1 < 2", "No markup, 1 < 2"),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    page, expected = PAGES[name]
    assert main_text(page) == expected


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<blockquote>"])
def test_deeply_nested_pages_are_not_truncated(opening):
    assert (
        main_text("<article>" + f"{opening}word " * 20_000).split() == ["word"] * 20_000
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_produces_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, STORY, ""),
        (3, STORY * 9000, ""),
        (4, "x", ""),
        (4, "x", ""),
    ]
    pages_df = create_documents_df(
        spark, rows, "page_id bigint, html string, text string"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == pages_df.drop("html").columns
    expected = [
        (None, TOLD),
        (1, ""),
        (2, ""),
        (3, "\n".join([TOLD] * 9000)),
        (4, "x"),
        (4, "x"),
    ]
    assert collect_sorted_rows(extracted_df, "page_id", "text") == expected
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []


def test_query_extracts_text_blocks_from_article_elements(spark, supplied_dir):
    def compute_expected_row(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        words_per_block = (
            html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks
        )
        text = "\n".join(" ".join(words) for words in words_per_block if words)
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{supplied_dir}/pages.parquet").to_pylist()
    assert collect_sorted_rows(queries.html_extraction(spark, supplied_dir)) == sorted(
        map(compute_expected_row, pages)
    )
