"""Toxicity scoring based on a weighted finite-state grammar of abusive clauses."""

from quartermill.llm.toxicity.model import ToxicityModel
from quartermill.llm.toxicity.training import fit_toxicity

__all__ = ["ToxicityModel", "fit_toxicity"]
