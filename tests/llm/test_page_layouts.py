"""Main text extraction on pages with misleading tags and attributes. All pages, ads and comments are synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.llm.extraction import extract_main_text
from quartermill.llm.extraction.blocks import parse_page
from quartermill.llm.extraction.classifier import BlockClassifier
from quartermill.sources.scratch import create_small_dataframe
from tests.compare import rows_of
from tests.llm.corpus import generate_text

FIRST, SECOND, OTHER, LONG = (
    f"{generate_text(seed, num_words)}."
    for seed, num_words in enumerate([60, 45, 30, 200])
)
MENU = (
    "<nav>"
    + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6))
    + "</nav>"
)
OPENING = f"<h1>Title</h1><p>{FIRST}</p>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
COMMENT_THREAD = (
    f'<div><b>Sam</b> 2 days ago<p>{OTHER}</p><a href="#form">Reply</a></div>' * 12
)
TEXT = f"<h1>Title</h1>{BODY}"
ARTICLE = ["Title", FIRST, SECOND]


def make_article_case(markup, *extra_blocks):
    """Return an article with `markup` inserted between its paragraphs, and the expected text blocks."""
    return f"<article>{OPENING}{markup}<p>{SECOND}</p></article>", [
        "Title",
        FIRST,
        *extra_blocks,
        SECOND,
    ]


PAGES = {
    "anchor on a heading": make_article_case(
        '<h2 id="related-work">Related work</h2>', "Related work"
    ),
    "anchor on a section": make_article_case(
        f'<div id="side-effects"><h2>Side effects</h2><p>{OTHER}</div>',
        "Side effects",
        OTHER,
    ),
    "section of comments": make_article_case(
        f'<section id="comments"><h2>Comments</h2><p>{LONG}</section>'
    ),
    "header of a table": make_article_case(
        '<table><tr class="header"><th>key<tr><td>1</table>', "key", "1"
    ),
    "header of a section": make_article_case(
        f"<section><header><h3>Part</h3></header><p>{OTHER}</section>", "Part", OTHER
    ),
    "label of an advert": make_article_case('<div class="x9">Advertisement</div>'),
    "advert named for screen readers": make_article_case(
        f'<div aria-label="Advertisement"><p>{OTHER}</div>'
    ),
    "names in camel case": make_article_case(
        f'<div class="adSlot">{OTHER}</div><div id="userComments"><p>{OTHER}</div>'
    ),
    "generated class name": make_article_case(
        f'<p class="css-1ad3f">{OTHER}</p>', OTHER
    ),
    "heading after comments": make_article_case(
        f"<h2>2 comments</h2><p>{OTHER}<h2>Update</h2>", "Update"
    ),
    "class that tells a state": (
        f'<h1>Site</h1>{MENU}<article class="post comments-open"><h2>Title</h2>{BODY}</article>',
        ARTICLE,
    ),
    "misnamed wrapper and long comments": (
        f'<div class="sidebar-right"><article>{TEXT}</article></div><div id="comments"><p>{LONG}</div>',
        ARTICLE,
    ),
    "comments as inner articles": (
        f"<article>{TEXT}{f'<article><p>{OTHER}</article>' * 2}</article>",
        ARTICLE,
    ),
    "comments under a heading": (
        f"<main><div>{TEXT}</div><div><h3>Comments</h3>{f'<div><b>Sam</b><p>{OTHER}</div>' * 2}</div></main>",
        ARTICLE,
    ),
    "teaser as a sibling": (
        f"<article>{TEXT}</article><article><h3>Other</h3><p>{OTHER}</article>",
        ARTICLE,
    ),
    "header without an article": (
        f"{MENU}<div><header><h1>Title</h1></header>{BODY}</div>",
        ARTICLE,
    ),
    "notice without a container": (
        f"{MENU}{TEXT}<div>© Made up. All rights reserved.</div>",
        ARTICLE,
    ),
    "tiny article": (
        f"{MENU}<article><h1>Title</h1><p>Yes.</article><div><p>{LONG}</div>",
        ["Title", "Yes."],
    ),
    "thread without names": make_article_case(f"<div>{COMMENT_THREAD}</div>"),
    "thread that outweighs the text": (
        f"<div><h2>Title</h2>{BODY}</div><div>{COMMENT_THREAD}</div>",
        ARTICLE,
    ),
    "body as an inner article": (
        f'<article><h1>Title</h1><p class="byline">By Sam<article>{BODY}',
        ARTICLE,
    ),
    "sidebar in the main area": (
        f"<main><div>{TEXT}</div><div><h3>About</h3><p>{OTHER}</div></main>",
        ARTICLE,
    ),
    "menu that is never closed": (
        f"{MENU.removesuffix('</nav>')}<article>{TEXT}</article>",
        ARTICLE,
    ),
    "long notice": (f"<div><p>We use cookies. {FIRST}</div><div>{TEXT}</div>", ARTICLE),
    "linked title": (
        f'<div class="post"><h2><a href="/a">Title</a></h2><div class="entry">{BODY}</div>',
        ARTICLE,
    ),
    "share bar under the title": (
        f'<div><h1>Title</h1><div class="share">Share</div><div class="entry"><h2>Part</h2>{BODY}</div></div>',
        ["Title", "Part", FIRST, SECOND],
    ),
    "advert marked by an attribute": make_article_case(
        f'<div data-ad-slot="1">{OTHER}</div>'
    ),
    "custom elements": make_article_case(f"<app-comments><p>{LONG}</app-comments>"),
    "names in other languages": make_article_case(
        f'<div class="werbung">{OTHER}</div><div id="comentarios"><p>{LONG}</div>'
    ),
    "card in a grid": (
        f'<div><div class="col-8">{TEXT}</div><div class="col-4"><div><p>{OTHER}</div></div>',
        ARTICLE,
    ),
    "unmarked name of the site": (
        f"<div><h1>Site</h1><p>A motto</div>{MENU.replace('nav', 'ul')}<div><h2>Title</h2>{BODY}</div>",
        ARTICLE,
    ),
    "introduction before sections": (
        f'<div>{OPENING}<section id="a"><h2>Part</h2><p>{SECOND}</section><section id="b">{f"<p>{LONG}" * 9}</div>',
        ["Title", FIRST, "Part", SECOND, *[LONG] * 9],
    ),
    "paragraphs in boxes": (
        f"<div><h1>Title</h1><div><p>{FIRST}</div><div><p>{SECOND}</div><div><p>End.</div></div><div>Imprint</div>",
        [*ARTICLE, "End."],
    ),
    "body in two parts": (
        f'<div><h1>Title</h1><div class="a">{BODY}</div><div class="ad">{OTHER}</div><div><p>{LONG}<p>End.</div></div>',
        [*ARTICLE, LONG, "End."],
    ),
}


@pytest.fixture(scope="module")
def texts(spark):
    pages_df = create_small_dataframe(
        spark,
        [(name, html) for name, (html, _) in PAGES.items()],
        "name string, html string",
    )
    return dict(rows_of(extract_main_text(pages_df).drop("html")))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_full_article_without_boilerplate(texts, name):
    assert texts[name].split("\n\n") == PAGES[name][1]


TAGS = st.sampled_from(
    "a article aside div form h1 h2 header li main nav p section td x-y".split()
)
ATTRIBUTES = st.sampled_from(
    ["", " class=post", " class=ad", " id=comments", " id=-", " href=/", " hidden"]
)
WORDS = st.sampled_from([FIRST, "Comments", "Reply", "?", " "])


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.builds("<{}{}>".format, TAGS, ATTRIBUTES) | TAGS.map("</{}>".format) | WORDS,
        min_size=8,
        max_size=40,
    )
)
def test_every_block_in_malformed_html_gets_finite_score(fragments):
    page = parse_page("".join(fragments))
    log_odds = BlockClassifier().log_odds(page)
    assert len(log_odds) == len(page.blocks) and all(map(math.isfinite, log_odds))
