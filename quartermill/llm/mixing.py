"""Sample a corpus to match target token shares across several dimensions at once.

Documents are aggregated into cells, one per combination of dimension values (e.g. source, language and
topic). Iterative proportional fitting (raking) scales the cell weights to each dimension's targets in turn
until they converge. A cell's weight, capped at 1, is the sampling probability of its documents.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    contains,
    count,
    greatest,
    least,
    lit,
    named_struct,
    regexp_count,
    struct,
    try_divide,
    when,
)

from quartermill.llm.columns import null_to_empty, pack_row, deterministic_uniform
from quartermill.operators.skew import skew_join, skew_join_with_size_check
from quartermill.sources.scratch import stage

_log = logging.getLogger(__name__)

_SWEEPS_PER_JOB = 4
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class FixedShares:
    """Explicit target token shares for the values of a column.

    Shares are normalized to sum to 1 over the values present in the data. Use the key ``None`` for null.
    Unlisted values get a share of 0.
    """

    column: Column | str
    shares: Mapping[object, float]

    def __post_init__(self) -> None:
        if not self.shares or min(self.shares.values()) < 0:
            raise ValueError("give at least one share, and no negative one")

    def rate(self, value: Column, observed_share: Column) -> Column:
        """Return the unnormalized sampling rate for a value."""
        share = when(value.isNull(), float(self.shares.get(None, 0)))
        for category, target_share in self.shares.items():
            share = share.when(value == lit(category), float(target_share))
        return share.otherwise(0.0) / observed_share


@dataclass(frozen=True)
class TemperedShares:
    """Temperature sampling: target shares proportional to a power of the observed ones, flattening the distribution.

    The ratio between any two sampling rates is capped at ``max_boost``, so that a rare value with only a
    few documents is not assigned more tokens than it has.
    """

    column: Column | str
    exponent: float = 0.5
    max_boost: float = 4.0

    def rate(self, value: Column, observed_share: Column) -> Column:
        """Return the unnormalized sampling rate for a value."""
        return least(observed_share ** (self.exponent - 1), lit(self.max_boost))


Targets = Mapping[str, FixedShares | TemperedShares]
# Adds a ``margin`` column: the sum of a measure over all cells with the same value in a dimension.
_MarginalFn = Callable[[DataFrame, Column, str], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities for a corpus.

    ``cells`` has the columns ``cell`` (a struct of dimension values), ``n_docs``, ``tokens`` and
    ``probability``. ``gap`` is the maximum relative error against any target in the last sweep.
    """

    targets: Targets
    cells: DataFrame
    gap: float

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``probability`` and ``sampled`` to ``docs``, replacing any existing columns with those names.

        The random value depends only on ``doc_id`` and ``seed``, so rows with equal or null ids get the same
        value. Documents in cells not seen during calibration are never sampled.
        """
        return self._drawn(docs, seed, ("probability", "sampled")).select(
            "row.*", "probability", "sampled"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the rows of ``docs`` that ``draw`` marks as sampled, unchanged."""
        return self._drawn(docs, seed).where("sampled").select("row.*")

    def _drawn(
        self, docs: DataFrame, seed: int, exclude_cols: tuple[str, ...] = ()
    ) -> DataFrame:
        df = pack_row(
            docs,
            exclude_cols,
            cell=_cell_key(self.targets),
            draw=deterministic_uniform("doc_id", seed),
        )
        df = skew_join_with_size_check(
            df, self.cells.select("cell", "probability"), ["cell"]
        ).fillna({"probability": 0.0})
        return df.withColumn("sampled", col("draw") < col("probability"))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null text."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("long")


def keyword_topic(
    text: Column | str,
    keywords: Mapping[str, tuple[str, ...]],
    default: str = "general",
) -> Column:
    """Return the first topic with a case-sensitive keyword match. Intended for corpora without topic labels."""
    matches = (
        when(contains(text, lit(word)), topic)
        for topic, words in keywords.items()
        for word in words
    )
    return coalesce(*matches, lit(default))


def calibrate(
    docs: DataFrame,
    targets: Targets,
    tokens: Column | str,
    keep_share: float = 0.5,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
    task_cells: int = 100_000,
) -> Mixture:
    """Fit sampling probabilities that retain ``keep_share`` of all ``tokens`` and meet every target.

    Sampling is without replacement, so the targets may be infeasible. In that case raking stops when it no
    longer improves, logs a warning and reports the remaining ``gap``. Null is a regular dimension value. Null
    token counts are treated as 0, duplicate rows are each counted, and values with no tokens are never sampled.

    Up to ``task_cells`` cells are raked in a single partition to avoid a shuffle per step. With more cells
    (e.g. one source per web host), they stay distributed and only their marginal sums are exchanged. Both
    strategies perform the same computation.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "give at least one target, and a keep_share above 0 and at most 1"
        )
    token_counts = docs.select(
        _cell_key(targets).alias("cell"), greatest(tokens, lit(0)).alias("tokens")
    )
    cells = stage(
        token_counts.groupBy("cell").agg(
            count("*").alias("n_docs"), F.sum("tokens").alias("tokens")
        ),
        "cells",
    )
    num_cells, total = cells.agg(count("*"), F.sum("tokens")).first()

    fits_single_task = num_cells <= task_cells
    add_marginal = (
        _add_marginal_by_window if fits_single_task else _add_marginal_by_join
    )

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if fits_single_task else df

    cells = _add_token_targets(
        coalesce_if_small(cells), targets, total or 0, keep_share, add_marginal
    )
    cells = cells.withColumn("weight", lit(float(keep_share)))
    max_error = float("inf")
    for completed_sweeps in range(0, max_sweeps, _SWEEPS_PER_JOB):
        for _ in range(min(_SWEEPS_PER_JOB, max_sweeps - completed_sweeps)):
            cells = _run_raking_sweep(cells, targets, add_marginal)
        cells = coalesce_if_small(stage(cells, "raked"))
        previous_error = max_error
        max_error = cells.agg(F.max("gap")).first()[0] or 0.0
        if max_error <= tolerance or max_error > 0.99 * previous_error:
            break
    if max_error > tolerance:
        _log.warning(
            "the corpus cannot meet all mixing targets; one is missed by %.2f%%",
            100 * max_error,
        )
    return Mixture(
        targets,
        cells.select(
            "cell", "n_docs", "tokens", _sampling_probability().alias("probability")
        ),
        max_error,
    )


def _cell_key(targets: Targets) -> Column:
    return named_struct(
        *(arg for name, target in targets.items() for arg in (lit(name), target.column))
    )


def _sampling_probability() -> Column:
    return least("weight", lit(1.0))


def _add_marginal_by_window(
    cells: DataFrame, measure: Column, dimension: str
) -> DataFrame:
    return cells.withColumn(
        "margin", F.sum(measure).over(Window.partitionBy(col("cell")[dimension]))
    )


def _add_marginal_by_join(
    cells: DataFrame, measure: Column, dimension: str
) -> DataFrame:
    """Add ``margin`` with an aggregate and join, so a skewed value's cells are never sent to a single task.

    The join key is wrapped in a struct to make the join null-safe.
    """
    value = struct(col("cell")[dimension].alias("value"))
    keyed_cells = stage(cells.drop("margin"), "raked").withColumn("value", value)
    marginals = stage(
        keyed_cells.groupBy("value").agg(F.sum(measure).alias("margin")), "margins"
    )
    return skew_join(keyed_cells, marginals, ["value"]).drop("value")


def _add_token_targets(
    cells: DataFrame,
    targets: Targets,
    total: float,
    keep_share: float,
    add_marginal: _MarginalFn,
) -> DataFrame:
    """Add ``goals``, an array with the target marginal token count for the cell's value in each dimension."""
    share = try_divide("margin", lit(float(total)))
    for i, (dimension, target) in enumerate(targets.items()):
        rate = when(share > 0, target.rate(col("cell")[dimension], share)).otherwise(
            0.0
        )
        cells = add_marginal(cells, col("tokens"), dimension)
        cells = cells.withColumns(
            {f"rate{i}": rate, f"wanted{i}": col("margin") * rate}
        )
    weighted_totals = cells.agg(
        *(F.sum(col("tokens") * col(f"rate{i}")) for i in range(len(targets)))
    ).first()
    factors = (
        keep_share * total / weighted_total if weighted_total else 0.0
        for weighted_total in weighted_totals
    )
    token_targets = array(
        *(col(f"wanted{i}") * factor for i, factor in enumerate(factors))
    )
    return cells.select("cell", "n_docs", "tokens", token_targets.alias("goals"))


def _run_raking_sweep(
    cells: DataFrame, targets: Targets, add_marginal: _MarginalFn
) -> DataFrame:
    """Rescale weights for each dimension in turn, recording the cell's maximum relative marginal error in ``gap``."""
    cells = cells.withColumn("gap", lit(0.0))
    for i, dimension in enumerate(targets):
        target_tokens = col("goals")[i]
        expected_tokens = col("margin")
        scaled_weight = coalesce(
            col("weight") * try_divide(target_tokens, expected_tokens), lit(0.0)
        )
        error = F.abs(try_divide(expected_tokens, target_tokens) - 1)
        cells = add_marginal(cells, col("tokens") * _sampling_probability(), dimension)
        cells = cells.withColumns(
            {
                "weight": least(scaled_weight, lit(_MAX_WEIGHT)),
                "gap": greatest("gap", error),
            }
        )
    return cells.drop("margin")
