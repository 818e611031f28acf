"""Analyse a page's structure to identify boilerplate and main content elements."""

import re
from collections import Counter

from quartermill.llm.extraction.blocks import HEADINGS, Page

# Tags, and keywords in classes, ids and roles, that commonly identify the regions of a page.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert anzeige banner bio breadcrumb breadcrumbs byline
    comentarios comment commentaires commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog discussion disqus foot footer gdpr header kommentare legal login masthead menu modal nav navbar navigation
    newsletter notice overlay pager pagination paywall popup promo publicidad publicite rail recommended related
    replies reply respond responses search share sharing side sidebar signup social sponsor sponsored subscribe tags
    toc toolbar topbar trending werbung widget""".split()
)
_ARTICLE_TAGS = frozenset(("article", "main"))
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())
_TABLE_TAGS = frozenset("td th thead tr".split())
# Elements that contain a fragment of body text rather than a whole article.
TEXT_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

# Skip classes such as has-sidebar, tag-social or comments-open, which do not describe the element itself,
# and letters mixed with digits in auto-generated names, which carry no meaning.
_NAME_WORD = re.compile(
    r"""(?:has|with|without|no|category|tag)[-_]\S*
      | [a-z]+[-_](?:open|closed|enabled|disabled)\b
      | ([a-z]+)\d*(?![a-z\d])
      | [a-z\d]+""",
    re.VERBOSE,
)
_WORD = re.compile(r"[^\W_]+")
# Short metadata lines above or below each comment in a thread.
_COMMENT_METADATA = re.compile(
    r"^reply$|\b(?:minute|hour|day|week|month|year)s? ago\b|\b(?:says|said|wrote):$",
    re.IGNORECASE,
)
_COMMENT_METADATA_CHARS = 80
# The fraction of a page's text above which an element is treated as a wrapper around the article.
_WRAPPER_RATIO_WITH_TITLE = 0.5
_WRAPPER_RATIO_WITHOUT_TITLE = 0.9
# Score multiplier for the container of the lead paragraph, the first body text after the title.
_LEAD_FACTOR = 5
_LEAD_CHARS = 100
# A sibling under the same title continues the main content if it has at least this fraction of its direct text.
_CONTINUATION_RATIO = 0.5
# An element with the title and at least this fraction of a region's text is the whole article; the rest is excluded.
_WHOLE_ARTICLE_RATIO = 0.75


class Layout:
    """Structural features of a page, stored as lists indexed by element.

    ``articles`` holds the nearest enclosing ``article``, else the nearest article-like element, else 0.
    ``framed`` flags elements whose tags or names mark them as boilerplate, such as menus, adverts or comments.
    ``in_core`` flags the main content: the titled article or, failing that, the region with the most
    non-boilerplate body text.
    """

    def __init__(self, page: Page):
        self._elements = page.elements
        self._blocks = page.blocks
        self._held = [0] * len(page.elements)
        for block in page.blocks:
            self._held[block.element] += len(block.text) - block.linked
        self._held = self._summed_up(self._held)
        self._titles = self._summed_up(
            [element.tag == "h1" for element in page.elements]
        )
        self._words = self._name_words()
        self._marks = self._frame_marks()

        self.own_blocks = Counter(block.element for block in page.blocks)
        self.articles = self._enclosing_articles()
        titled_article = self._titled_article()
        self.framed = self._frame(titled_article)
        core_roots = {titled_article} if titled_article else self._core()
        self.in_core = self._inherited(
            [index in core_roots for index in range(len(page.elements))]
        )
        self.has_article = any(self.articles[index] for index in core_roots)

    def _name_words(self) -> list[frozenset]:
        """Extract the keywords from each element's classes, roles and id.

        An id that belongs to a heading, or repeats its text, is only a link anchor and is ignored.
        """
        leading_headings = {}
        for block in self._blocks:
            index = block.element
            is_heading = self._elements[block.element].tag in HEADINGS
            heading_words = _WORD.findall(block.text.lower()) if is_heading else []
            while index not in leading_headings:
                leading_headings[index], index = (
                    heading_words,
                    self._elements[index].parent,
                )
        keywords = []
        for index, (tag, names, anchor, _) in enumerate(self._elements):
            if anchor and tag not in HEADINGS:
                anchor_words = _WORD.findall(anchor)
                if anchor_words != leading_headings.get(
                    index
                ) or _BOILERPLATE_WORDS.issuperset(anchor_words):
                    names = f"{names} {anchor}"
            is_custom_element = "-" in tag
            keywords.append(
                frozenset(
                    _NAME_WORD.findall(f"{names} {tag}" if is_custom_element else names)
                )
            )
        return keywords

    def _frame_marks(self) -> list[frozenset]:
        """Return each element's boilerplate markers.

        Siblings with the same tag, names and non-zero number of comment metadata lines are marked as comments.
        """
        metadata_counts = [0] * len(self._elements)
        for block in self._blocks:
            metadata_counts[block.element] += len(
                block.text
            ) < _COMMENT_METADATA_CHARS and bool(_COMMENT_METADATA.search(block.text))
        comment_candidates = {
            index: (tag, names, parent, count)
            for index, ((tag, names, _, parent), count) in enumerate(
                zip(self._elements, self._summed_up(metadata_counts))
            )
            if count and tag in ("article", "div", "li") and not self._titles[index]
        }
        markers = [
            words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
            for (tag, *_), words in zip(self._elements, self._words)
        ]
        signature_counts = Counter(comment_candidates.values())
        for index, signature in comment_candidates.items():
            if signature_counts[signature] > 1:
                markers[index] |= {"comment"}
        return markers

    def _enclosing_articles(self) -> list[int]:
        nearest_articles = [0] * len(self._elements)
        for index, (tag, _, _, parent) in enumerate(self._elements):
            parent_article = nearest_articles[parent]
            is_article_like = tag in _ARTICLE_TAGS or (
                tag not in TEXT_TAGS and self._words[index] & _ARTICLE_WORDS
            )
            starts_article = tag == "article" or (
                is_article_like and self._elements[parent_article].tag != "article"
            )
            nearest_articles[index] = index if starts_article else parent_article
        return nearest_articles

    def _titled_article(self) -> int:
        """Return the index of the ``article`` that contains an ``h1`` and has the most text of its own, or 0 if none."""
        in_aside_or_footer = self._inherited(
            [element.tag in ("aside", "footer") for element in self._elements]
        )
        nearest_boilerplate = [0] * len(self._elements)
        for index, element in enumerate(self._elements):
            nearest_boilerplate[index] = (
                index if self._marks[index] else nearest_boilerplate[element.parent]
            )
        article_chars = Counter()
        for text, link_chars, element, _ in self._blocks:
            article = self.articles[element]
            is_titled = (
                self._elements[article].tag == "article"
                and self._titles[article]
                and not in_aside_or_footer[article]
            )
            if (
                is_titled
                and nearest_boilerplate[element] <= article
                and self._elements[element].tag not in HEADINGS
            ):
                article_chars[article] += len(text) - link_chars
        return max(+article_chars, key=article_chars.get, default=0)

    def _frame(self, titled_article: int) -> list[bool]:
        """Flag boilerplate elements, including articles other than the titled one.

        A wrapper around the main article is never boilerplate, regardless of its name.
        """
        elements, h1_counts = self._elements, self._titles
        main_counts = self._summed_up(
            [
                element.tag == "main" or index == titled_article
                for index, element in enumerate(elements)
            ]
        )
        last_paragraphs = {
            element.parent: index
            for index, element in enumerate(elements)
            if element.tag == "p"
        }
        wrapper_threshold = self._held[0] * (
            _WRAPPER_RATIO_WITH_TITLE if h1_counts[0] else _WRAPPER_RATIO_WITHOUT_TITLE
        )
        boilerplate_flags = [False] * len(elements)
        header_flags = [False] * len(elements)
        for index, (tag, _, _, parent) in enumerate(elements):
            markers = self._marks[index]
            if main_counts[index] or not (
                markers or (titled_article and tag == "article")
            ):
                continue
            introduces_text = (
                parent
                and h1_counts[index] == h1_counts[parent]
                and last_paragraphs.get(parent, 0) > index
            )
            if markers == {"header"} and (self.articles[parent] or introduces_text):
                header_flags[index] = tag not in _TABLE_TAGS
                continue
            is_wrapper_candidate = (
                tag == "form" or tag not in _BOILERPLATE_TAGS
            ) and bool(h1_counts[index]) == bool(h1_counts[0])
            boilerplate_flags[index] = not (
                is_wrapper_candidate and self._held[index] > wrapper_threshold
            )
        # Within an article's own header, only the headings count as content.
        flagged_elements = zip(
            elements, self._inherited(boilerplate_flags), self._inherited(header_flags)
        )
        return [
            in_boilerplate or (in_header and element.tag not in HEADINGS)
            for element, in_boilerplate, in_header in flagged_elements
        ]

    def _core(self) -> set[int]:
        """Return the element with the most body text, or its enclosing article, plus siblings that continue it."""
        elements = self._elements
        containers = self._holders()
        direct_chars = Counter()
        lead_containers = set()
        title_containers = set()
        after_title = False
        for text, link_chars, element, _ in self._blocks:
            if self.framed[element]:
                continue
            direct_chars[containers[element]] += len(text) - link_chars
            if elements[element].tag == "h1":
                title_containers.add(containers[element])
                after_title = True
            elif after_title and len(text) - link_chars >= _LEAD_CHARS:
                lead_containers.add(containers[element])
                after_title = False
        scores = [direct_chars[index] for index in range(len(elements))]
        for container in direct_chars.keys() - {0}:
            scores[elements[container].parent] += direct_chars[container] / 2
        for lead_container in lead_containers - {0}:
            scores[lead_container] *= _LEAD_FACTOR
        best = max(range(len(elements)), key=scores.__getitem__)
        article = self.articles[best]
        subtree_chars = self._summed_up(
            [direct_chars[index] for index in range(len(elements))]
        )
        is_whole_article = (
            best in title_containers
            and subtree_chars[best] >= _WHOLE_ARTICLE_RATIO * subtree_chars[article]
        )
        if article and (elements[article].tag == "article" or not is_whole_article):
            best = article
        return self._continuations(
            best, direct_chars, elements[best].parent in title_containers - {0}
        )

    def _continuations(
        self, best: int, direct_chars: Counter, shares_title: bool
    ) -> set[int]:
        """Return ``best``, its siblings with matching markup and, under a shared title, those of comparable length."""
        best_element = self._elements[best]
        siblings = {
            index: element
            for index, element in enumerate(self._elements)
            if index and element.parent == best_element.parent
        }
        core_roots = {best}
        if best_element.names or best_element.tag in ("article", "section"):
            matches = (
                index
                for index, sibling in siblings.items()
                if sibling.tag == best_element.tag
                and sibling.names == best_element.names
            )
            core_roots.update(
                index
                for index in matches
                if best_element.tag == "section"
                or siblings[index].anchor == best_element.anchor
            )
        if shares_title and not self.articles[best]:
            block_counts = self._summed_up(
                [self.own_blocks[index] for index in range(len(self._elements))]
            )
            core_roots.update(
                index
                for index in siblings
                if direct_chars[index] >= _CONTINUATION_RATIO * direct_chars[best] > 0
            )
            core_roots.update(
                index
                for index in siblings
                if siblings[index] == best_element
                and block_counts[index] == block_counts[best] == 1
            )
        return core_roots

    def _holders(self) -> list[int]:
        """Return each element's container: the nearest ancestor-or-self that is not paragraph-like."""
        containers = list(range(len(self._elements)))
        for index, element in enumerate(self._elements):
            is_paragraph_like = (
                self.own_blocks[index] == 1 and self.articles[index] != index
            )
            if element.tag in TEXT_TAGS or is_paragraph_like:
                containers[index] = containers[element.parent]
        return containers

    def _summed_up(self, values: list[int]) -> list[int]:
        """Sum ``values`` over each element's subtree."""
        totals = values.copy()
        for index in range(len(totals) - 1, 0, -1):
            totals[self._elements[index].parent] += totals[index]
        return totals

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Return whether each element or any of its ancestors is flagged."""
        flags = flags.copy()
        for index, element in enumerate(self._elements):
            flags[index] |= flags[element.parent]
        return flags
