"""Tests for main-text extraction on synthetic pages with known article text."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapline.llm import html_text, queries
from gapline.llm.html_text import extract_main_text, main_text, surge_and_dive
from gapline.llm.tables import read_table
from gapline.operators.reshape import create_small_dataframe
from tests.llm.corpora import generate_text, sort_rows, with_conflicting_columns

BLOCKS = ["A title", generate_text(1, 70), "Short.", generate_text(2, 90), "The end."]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = " | ".join(f'<a href="/{i}">{generate_text(i, 3)}</a>' for i in range(40))
NOISE = generate_text(3, 300)
HTML_FRAGMENTS = """< > </ <![ <!-- --> <? & &# ; x " ' = / <p> </p> <div> </div> <nav> <a <script>""".split()


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE,
        f"<div>{MENU}</div><div>Site name</div><div>{ARTICLE}</div><div>{generate_text(4, 15)}</div><div>{MENU}</div>",
        f"<div><p>{generate_text(5, 20)}</p></div><div>{ARTICLE}</div>"
        + f"<div><b>Ann</b><p>{generate_text(6, 25)}</p></div>" * 9,
        f"<header>{NOISE}</header><nav>{MENU}</nav>{ARTICLE}<aside>{NOISE}</aside><form>{NOISE}</form><footer>{NOISE}",
        f'<div id="cookieNotice">{NOISE}</div><div class="has-sidebar">{ARTICLE}</div><ol class="comment-list">{NOISE}',
        f'<div>{NOISE}</div><article>{ARTICLE}<section id="comments"><article><p>{NOISE}</article></section></article>',
        f"<main><article><header><h1>{BLOCKS[0]}</h1></header>{ARTICLE.partition('</h1>')[2]}</article></main>",
        ARTICLE.replace(
            "<p>Short.", f'<div class="ad"><div><p>{NOISE}</p></div></div><p>Short.'
        ),
        f'<title>{NOISE}</title><script>x = "</p><p>{NOISE}"</script><!-- <p>{NOISE} -->{ARTICLE}<p hidden>{NOISE}</p>',
        "<ARTICLE>"
        + ARTICLE.replace("</p>", "<br>").replace("<p>", '\n <P title="a > b"><b>')
        + "<a href='cut off",
    ],
    ids="bare plain-divs plain-comments landmarks classes marked own-header inner-advert invisible broken".split(),
)
def test_extracts_full_article_without_boilerplate(page):
    assert main_text(page) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize(
    "page",
    [
        f'<form><div class="nav">{MENU}</div><div>{ARTICLE}</div><footer>{generate_text(4, 15)}</footer></form>',
        f'<div class="page sidebar-left"><article>{ARTICLE}</article><div id="sidebar">{generate_text(4, 30)}</div></div>',
        f'<script>{NOISE}</script><nav>{MENU}</nav><article class="post comments-open">{ARTICLE}</article>',
        f'<form><div class="sticky-footer">{ARTICLE}<div class="ad">{generate_text(4, 15)}</div>',
    ],
    ids="form layout-name state-name nested-and-unclosed".split(),
)
def test_article_wrapper_is_not_treated_as_boilerplate(page):
    assert main_text(page) == "\n\n".join(BLOCKS)


def test_long_boilerplate_is_not_treated_as_article_wrapper():
    header = '<div class="header"><h1>Site name</h1></div>'
    assert (
        main_text(header)
        == main_text(f'{header}<div class="comments"><p>{NOISE}</div>')
        == ""
    )
    assert main_text(f"<aside><h1>More</h1><p>{NOISE}</aside>") == ""
    assert (
        main_text(
            f'<div class="related"><h1>More</h1><p>{NOISE}</div><article>Just this.</article>'
        )
        == "Just this."
    )


def test_searches_layout_tables_and_main_element_but_keeps_data_tables():
    sidebar = f"<p>{generate_text(4, 15)}</p>"
    for page in (
        f"<table><tr><td>{sidebar}<td>{ARTICLE}<td>{sidebar}<tr><td>Imprint</table>",
        f"<div>{NOISE}</div><main><div>{ARTICLE}</div><div>{sidebar}</div></main>",
        f"<main><article>{ARTICLE}</article>{NOISE}</main>",
    ):
        assert main_text(page) == "\n\n".join(BLOCKS)
    data_table_page = (
        f"{ARTICLE}<table><tr><th>a<th>b</tr><tr><td>1<td>2</tr></table><p>So.</p>"
    )
    assert main_text(data_table_page) == "\n\n".join([*BLOCKS, *"ab12", "So."])


def test_decodes_entities_once_and_collapses_whitespace():
    page = '<p> a\t&amp;lt;\n b&#233;&#x1F600;<i>c</i>&nbsp;<a href="/">d</a><br>1 < 2 &lt;p&gt; <ul><li>x<li>y</ul>'
    assert main_text(page) == "a &lt; bé😀c d 1 < 2 <p>\n\nx\n\ny"


def test_embedded_blocks_and_invalid_entities_do_not_split_paragraph():
    assert (
        main_text(
            f"<p>a <noscript><div><p>Turn on scripts</p></div></noscript>b &#{'9' * 5000};"
        )
        == "a b \ufffd"
    )


def test_prefers_article_element_over_longer_notice():
    assert (
        main_text(
            f"<div>{generate_text(1, 12)}</div><article><p>Just this.</p></article>"
        )
        == "Just this."
    )


BODY = ARTICLE.partition("</h1>")[2]
TEASER = f"<article><h2>Read on</h2><p>{generate_text(8, 15)}</p></article>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{ARTICLE}</article>".replace(
            "<p>Short.</p>", '<h2 id="market-share">Short.</h2>'
        ),
        f"<article>{ARTICLE}</section></article>".replace(
            "<p>Short.", '<section id="related-work"><p>Short.'
        ),
        f"<div>{ARTICLE}</div></div>".replace(
            "<p>Short.</p>", '<div id="related-work"><h2>Short.</h2>'
        ),
        f'<article><h1>{BLOCKS[0]}</h1><div class="entry-content ads-enabled">{BODY}</div></article>',
        f"<form><div>{MENU}</div><div><h2>{BLOCKS[0]}</h2>{BODY}</div><div>{generate_text(4, 15)}</div></form>",
        f'<div><h1>Logo</h1></div><div class="content-sidebar-wrap"><h2>{BLOCKS[0]}</h2>{BODY}</div>',
        f'<h1>Logo</h1><div class="content-sidebar-wrap"><div>{ARTICLE}</div><div>{generate_text(4, 30)}</div></div>',
        f"{TEASER}<div>{ARTICLE}</div>{TEASER}",
        f"<div>{MENU}</div>"
        + re.sub(r"<(p|h1)>.*?</\1>", r"<div><div>\g<0></div></div>", ARTICLE)
        + "<div>Imprint",
        f"{ARTICLE}<div><h3>Ann wrote</h3><p>{generate_text(9, 80)}</p></div>",
        f"{ARTICLE}<div>{generate_text(9, 80)}</div>",
        f"<article>{ARTICLE}<h2>2 Comments</h2><div><p>{generate_text(9, 80)}</p></div><p>{NOISE}</article>",
        f'<div><div class="post-header"><h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}</div><div>{BODY.partition("</p>")[2]}</div>',
        f'<div class="header"><div>Logo</div><article>{ARTICLE}</article><div>Imprint</div>',
    ],
    ids="""named-heading named-section plain-section named-body page-form logo logo-and-sidebar teasers wrapped-blocks
    headed-comment bare-comment comments-heading title-box unclosed-header""".split(),
)
def test_handles_misleading_attributes_and_wrappers(page):
    assert main_text(page) == "\n\n".join(BLOCKS)


@pytest.mark.parametrize("n_comments", [0, 2, 6, 200])
@pytest.mark.parametrize(
    "comment",
    ["<div><p>{}</div>", "<div><b>Ann</b><p>{}</div>", '<div class="comment">{}</div>'],
)
def test_extraction_is_independent_of_comment_count(comment, n_comments):
    comments = comment.format(NOISE) * n_comments
    assert main_text(
        f'<div class="content-sidebar-wrap"><article>{ARTICLE}</div>{comments}'
    ) == "\n\n".join(BLOCKS)
    assert main_text(f"<div>{ARTICLE}</div>{comments}") == "\n\n".join(BLOCKS)
    assert main_text(f"<article><h1>A</h1><p>b</article>{comments}") == "A\n\nb"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 40, 300]), min_size=1), st.integers(1, 4))
def test_span_matches_outward_scan_from_peak_window(lengths, window):
    def window_sum(start):
        return sum(lengths[max(start, 0) : max(start + window, 0)])

    left = right = max(range(-window, len(lengths)), key=window_sum)
    while window_sum(left):
        left -= 1
    while window_sum(right):
        right += 1
    assert range(*surge_and_dive(lengths, window)) == range(left + window, right)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_markup(parts):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(parts)).split("\n\n")
    )


def marked_article(page):
    inner_html = page.partition("<article>")[2].partition("</article>")[0]
    blocks = re.split("</?(?:p|h1)>", re.sub("<br?>", "", inner_html))
    return "\n\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_extracts_articles_from_sample_pages(sample):
    pages = read_table(sample.spark, sample.root, "pages").collect()
    expected = [
        (row.page_id, row.url, text := marked_article(row.html), len(text))
        for row in pages
    ]
    assert sort_rows(
        queries.page_texts(sample.spark, sample.root).collect()
    ) == sort_rows(expected)


def test_sample_pages_require_span_detection_but_not_semantic_tags_or_attributes(
    large_sample, monkeypatch
):
    pages = [
        row.html
        for row in read_table(large_sample.spark, large_sample.root, "pages").collect()
    ]
    plain_pages = [
        re.sub(r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert list(map(main_text, plain_pages)) == list(map(marked_article, pages))
    monkeypatch.setattr(
        html_text, "surge_and_dive", lambda lengths, window: (0, len(lengths))
    )
    assert not any(main_text(page) == marked_article(page) for page in pages)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    nested_page = "<div>" * 20_000 + f"<p>{generate_text(7, 50_000)}"
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, f"<nav>{MENU}</nav>", ""),
        *[(3, "x", "x")] * 2,
    ]
    cases.append((4, nested_page, generate_text(7, 50_000)))
    pages = with_conflicting_columns(
        create_small_dataframe(spark, cases, "page_id long, html string").selectExpr(
            "*", "1 AS text"
        )
    )
    assert sort_rows(
        extract_main_text(pages).select("page_id", "html", "text").collect()
    ) == sort_rows(cases)
    assert extract_main_text(pages.limit(0)).collect() == []
