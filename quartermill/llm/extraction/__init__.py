"""Extract the main text of web pages using a minimum cut between content and boilerplate."""

from quartermill.llm.extraction.classifier import BlockClassifier
from quartermill.llm.extraction.labelling import (
    Smoothness,
    extract_main_text,
    label_blocks,
)

__all__ = ["BlockClassifier", "Smoothness", "extract_main_text", "label_blocks"]
