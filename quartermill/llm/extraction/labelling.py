"""Jointly label the blocks of a page as content or boilerplate.

A block's log odds are the cost of overriding the classifier's label, and become its terminal capacity.
Consecutive blocks and siblings in the tree are joined by edges that penalise labelling them differently.
The minimum cut is the labelling with the lowest total cost: a short line or single link between paragraphs
is kept, and an isolated sentence between menus is dropped. Pages are independent, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from quartermill.llm.columns import null_to_empty
from quartermill.llm.extraction.blocks import Page, parse_page
from quartermill.llm.extraction.classifier import BlockClassifier
from quartermill.llm.extraction.mincut import find_min_cut

_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "log_odds": pa.float64(), "is_content": pa.bool_()})
)
# Capacities are log odds quantised to integer tenths, which bounds the number of augmenting paths through an edge.
_CAPACITY_SCALE = 10


@dataclass(frozen=True)
class Smoothness:
    """Pairwise penalties, in log odds, for labelling two blocks differently.

    Consecutive blocks cost ``adjacent + proximity / (1 + tree distance)``. The ``siblings`` penalty applies
    between a block and the previous one with the same tag and parent, if they are not consecutive.
    """

    adjacent: float = 0.5
    proximity: float = 3.0
    siblings: float = 1.0

    def edges(self, page: Page) -> Iterator[tuple[int, int, float]]:
        last_block_by_element = {}
        for index, block in enumerate(page.blocks):
            if index:
                yield index - 1, index, self.adjacent + self.proximity / (
                    1 + block.steps
                )
            element = page.elements[block.element]
            if last_block_by_element.get(element, index) < index - 1:
                yield last_block_by_element[element], index, self.siblings
            last_block_by_element[element] = index


def label_blocks(
    html: Column | str,
    classifier: BlockClassifier = BlockClassifier(),
    smoothness: Smoothness = Smoothness(),
) -> Column:
    """Return an array of a page's visible blocks in order, each with ``text``, ``log_odds`` and ``is_content``."""

    def label(pages: pa.Array) -> pa.Array:
        return pa.array(
            (
                _label_page(parse_page(page.as_py()), classifier, smoothness)
                for page in pages
            ),
            _BLOCKS_TYPE,
        )

    return arrow_udf(label, from_arrow_type(_BLOCKS_TYPE))(null_to_empty(html))


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    smoothness: Smoothness = Smoothness(),
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each full ``html`` document, separated by blank lines.

    The text is empty for null or empty HTML and for pages without content. An existing ``text`` column is
    replaced. Rows are processed independently, so nulls in other columns and duplicate rows pass through.
    """
    content_blocks = F.filter(
        label_blocks("html", classifier, smoothness), lambda block: block.is_content
    )
    return pages.withColumn("text", array_join(content_blocks["text"], "\n\n"))


def _label_page(
    page: Page, classifier: BlockClassifier, smoothness: Smoothness
) -> list[tuple[str, float, bool]]:
    log_odds = classifier.log_odds(page)
    edges = (
        (u, v, round(cost * _CAPACITY_SCALE)) for u, v, cost in smoothness.edges(page)
    )
    labels = find_min_cut([round(score * _CAPACITY_SCALE) for score in log_odds], edges)
    return list(zip((block.text for block in page.blocks), log_odds, labels))
