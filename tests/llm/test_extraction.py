"""All pages in this module, including their ads and comments, are synthetic test data."""

import html
import itertools
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.llm import queries
from quartermill.llm.extraction import Smoothness, extract_main_text
from quartermill.llm.extraction.blocks import parse_page
from quartermill.llm.extraction.mincut import find_min_cut
from quartermill.sources.scratch import create_small_dataframe
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    get_scaled_data_dir,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, html string"

TITLE = "A title"
FIRST = f"{generate_text(1, 60)}."
SECOND = f"{generate_text(2, 45)}."
CHATTER = f"{generate_text(3, 30)}."
BODY = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(6))
COMMENTS = (
    f'<article class="comment"><div class="content"><p>{CHATTER}</p></div></article>'
    * 9
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><div role="dialog">{CHATTER}</div>
        <main><article><header><h1>{TITLE}</h1><p>By somebody</p></header>{BODY}<footer>Tags</footer></article>
        <section id="comments">{COMMENTS}</section></main><aside><p>{CHATTER}</p></aside><footer>{CHATTER}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="menu"><ul>{LINKS}</ul></div><div class="post"><h1>{TITLE}</h1>
        <p>{FIRST}</p><div class="ad-slot">{CHATTER}</div><p>Short.</p><form><p>Join us today.</p><input></form>
        <p>{SECOND}</p></div><div class="sidebar"><p>{CHATTER}</p></div></div>""",
    "unmarked": f"""<div><ul>{LINKS}</ul></div><div>We use cookies to count visits.</div>
        <div><h1>{TITLE}</h1>{BODY}</div><div><h3>More</h3><ul>{LINKS}</ul></div><div>© Made up</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>{TITLE}</h1>{BODY}<tr><td>Contact us</table>",
    "breaks": f"""<div><ul>{LINKS}</ul></div>
        <div><h1>{TITLE}</h1>{FIRST}<br><br>Short.<br> <br>{SECOND}</div><div>Top</div>""",
    "wrapped in a form": f"<form><nav><ul>{LINKS}</ul></nav><div><h1>{TITLE}</h1>{BODY}</div></form>",
    "unmarked comments": f"<div><h1>{TITLE}</h1>{BODY}</div><div>{f'<div><h4>Sam</h4><p>{CHATTER}</div>' * 12}</div>",
    "title beside the body": f'<nav>{LINKS}</nav><div><h1>{TITLE}</h1><div class="entry-content">{BODY}</div></div>',
    "wrapper with a misleading name": f'<div class="sidebar-left"><nav>{LINKS}</nav><div><h2>{TITLE}</h2>{BODY}</div>',
    "links in the article": f"<article><h1>{TITLE}</h1>{BODY}<ul>{LINKS}</ul></article>",
}


def extract_page_texts(spark, pages, **options):
    extracted_df = extract_main_text(
        create_small_dataframe(spark, enumerate(pages), PAGE_SCHEMA), **options
    )
    return [text for _, text in sorted(rows_of(extracted_df.drop("html")))]


def test_extracts_article_from_each_layout(spark):
    article = "\n\n".join([TITLE, FIRST, "Short.", SECOND])
    assert dict(
        zip(LAYOUTS, extract_page_texts(spark, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, article)


def test_smoothing_keeps_ambiguous_block_between_content_blocks(spark):
    page = f'<article><p>{FIRST}</p><p><a href="/source">The source</a></p><p>{SECOND}</p></article>'
    assert extract_page_texts(spark, [page]) == [f"{FIRST}\n\nThe source\n\n{SECOND}"]
    assert extract_page_texts(spark, [page], smoothness=Smoothness(0, 0, 0)) == [
        f"{FIRST}\n\n{SECOND}"
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_cost_matches_brute_force(terminals, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(terminal)
            for terminal, label in zip(terminals, labels)
            if (terminal > 0) != label
        )
        return unary_cost + sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )

    assert compute_cost(find_min_cut(terminals, edges)) == min(
        map(compute_cost, itertools.product([False, True], repeat=7))
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>a<b>b</b> \n\t c&nbsp;&amp;lt;&#233;<p>d<br>e", ["ab c &lt;é", "d e"]),
        (
            '<SCRIPT>var a = "</p><p>no";</SCRIPT><style>p{}</style><title>no</title>a<!-- <p>no -->b',
            ["ab"],
        ),
        ("<p title='a > b' class=x>1 < 2 <3</p>", ["1 < 2 <3"]),
        (
            "a<span hidden>no<span>no</span>no</span><button>no</button><svg><text>no</text></svg>b",
            ["ab"],
        ),
        (
            '<div style="display: none"><p>no</div><svg/>a</div></span>b<hr>c',
            ["ab", "c"],
        ),
        ("<b><p>a</b>b</p>c<a href='cut", ["ab", "c"]),
        (f"a&#{'9' * 5_000};<!-- cut", ["a�"]),
    ],
    ids=range(7),
)
def test_parses_malformed_markup_into_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


def test_handles_edge_case_rows(spark):
    paragraphs = [f"Paragraph {number}." for number in range(30_000)]
    rows = [
        (1, None),
        (2, ""),
        (None, "plain"),
        (3, "<nav>menu</nav>"),
        (3, "<nav>menu</nav>"),
    ]
    rows += [
        (4, "<article><p>" + "<p>".join(paragraphs)),
        (5, "<div>" * 30_000 + "deep" + "<a " * 30_000),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), "text", "blocks"
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain"),
        (3, ""),
        (3, ""),
        (4, "\n\n".join(paragraphs)),
        (5, "deep"),
    ]
    assert_rows_equal(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_page_texts_returns_article_for_each_page(spark, data_dir):
    expected = []
    for page in read_parquet_rows(get_scaled_data_dir(data_dir), "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(
        queries.page_texts(spark, get_scaled_data_dir(data_dir)), expected
    )
