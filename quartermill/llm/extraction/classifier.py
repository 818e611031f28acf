"""A linear classifier that scores each block using features of its text and its enclosing elements."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from quartermill.llm.extraction.blocks import HEADINGS, Page
from quartermill.llm.extraction.layout import TEXT_TAGS, Layout

# Common phrases in notices, advert labels, and the headings of comment and related-content sections.
_NOTICE = re.compile(
    r"©|all rights reserved|cookies|privacy policy|newsletter|advertisement|log in|sign up",
    re.I,
)
_ADVERT_LABEL = re.compile(
    r"\W*(?:advertisement|sponsored(?: content| links)?|anzeige|publicité|publicidad)\W*",
    re.I,
)
_BOILERPLATE_HEADING = re.compile(
    r"""(?: (?:\d+\s|readers?'?\s|user\s)?(?:comments?|kommentare?|commentaires?|comentarios?)(?:\s\(?\d+\)?)?
          | \d+\s(?:comments?|responses?|reply|replies|thoughts?)(?:\s(?:on|to)\s["“].*)?
          | (?:leave|add|post|write)\sa\s(?:comment|reply)
          | (?:related|recommended|popular|more)\s(?:articles|posts|stories)
          | you\s(?:may|might)\salso\slike
          | share\sthis(?:\s\w+)?
        )\W*""",
    re.IGNORECASE | re.VERBOSE,
)
_NOTICE_CHARS = 300
_LONG_BLOCK_WORDS = 63


@dataclass(frozen=True)
class BlockClassifier:
    """Feature weights for the log odds that a block is content.

    In the field names, "frame" means boilerplate and "core" means the main content region; see ``Layout``.
    """

    bias: float = -4.0
    in_frame: float = -14.0
    under_frame_heading: float = -12.0
    in_core: float = 5.0
    in_article: float = 1.5
    beside_article: float = -3.0
    link_share: float = -6.0
    length: float = 2.5
    ends_sentence: float = 0.5
    is_title: float = 7.0
    is_notice: float = -2.0
    is_boxed_notice: float = -3.0
    is_advert_label: float = -8.0

    def log_odds(self, page: Page) -> list[float]:
        layout = Layout(page)
        titles, scores = _titles(page, layout), []
        for (text, link_chars, element, _), in_boilerplate_section in zip(
            page.blocks, _flag_boilerplate_sections(page)
        ):
            in_core = layout.in_core[element]
            in_article = bool(layout.articles[element])
            is_notice = (
                not in_article
                and (len(text) < _NOTICE_CHARS or not in_core)
                and bool(_NOTICE.search(text))
            )
            is_standalone = (
                page.elements[element].tag not in TEXT_TAGS
                and layout.own_blocks[element] == 1
            )
            scores.append(
                self.bias
                + self.in_frame * layout.framed[element]
                + self.under_frame_heading * in_boilerplate_section
                + self.in_core * in_core
                + self.in_article * in_article
                + self.beside_article
                * (layout.has_article and not in_core and element not in titles)
                + self.link_share
                * (0 if in_article and element in titles else link_chars / len(text))
                + self.length
                * min(1.0, math.log(2 + text.count(" "), 1 + _LONG_BLOCK_WORDS))
                + self.ends_sentence * (text[-1] in ".!?…。")
                + self.is_title * (element in titles)
                + self.is_notice * is_notice
                + self.is_boxed_notice * (is_notice and is_standalone)
                + self.is_advert_label * bool(_ADVERT_LABEL.fullmatch(text))
            )
        return scores


def _titles(page: Page, layout: Layout) -> set[int]:
    """Return the indices of the ``h1`` elements in the main content, else among its siblings, else on the page.

    In the last case, prefer the heading that opens the main content if the page has no ``h1``, or if
    boilerplate or link-only blocks separate the ``h1`` from the main content.
    """
    h1_indices = {
        index for index, element in enumerate(page.elements) if element.tag == "h1"
    }
    if core_h1s := {index for index in h1_indices if layout.in_core[index]}:
        return core_h1s
    containers = {
        element.parent
        for element, in_core in zip(page.elements, layout.in_core)
        if in_core
    } - {0}
    if sibling_h1s := {
        index for index in h1_indices if page.elements[index].parent in containers
    }:
        return sibling_h1s
    is_separated, heading = not h1_indices, None
    for text, link_chars, element, _ in page.blocks:
        is_separated = element not in h1_indices and (
            is_separated or layout.framed[element] or link_chars == len(text)
        )
        if layout.framed[element]:
            continue
        prev_heading = heading
        heading = element if page.elements[element].tag in HEADINGS else None
        if layout.in_core[element]:
            return (
                {heading or prev_heading}
                if is_separated and (heading or prev_heading)
                else h1_indices
            )
    return h1_indices


def _flag_boilerplate_sections(page: Page) -> Iterator[bool]:
    """Yield whether each block belongs to a comment or related-content section, including its heading.

    A section ends with the heading's parent element, or at a sibling heading of the same or a higher level.
    """
    last_descendant = list(range(len(page.elements)))
    for index in range(len(last_descendant) - 1, 0, -1):
        parent = page.elements[index].parent
        last_descendant[parent] = max(last_descendant[parent], last_descendant[index])
    heading = None
    for block in page.blocks:
        element = page.elements[block.element]
        if heading:
            starts_new_section = (
                element.parent == heading.parent
                and element.tag in HEADINGS
                and element.tag <= heading.tag
            )
            if (
                starts_new_section
                or not heading.parent
                <= block.element
                <= last_descendant[heading.parent]
            ):
                heading = None
        if (
            not heading
            and element.tag in HEADINGS[1:]
            and _BOILERPLATE_HEADING.fullmatch(block.text)
        ):
            heading = element
        yield heading is not None
