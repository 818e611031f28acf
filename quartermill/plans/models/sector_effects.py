"""Estimate each sector's quarterly fixed effects from series that cover different quarters.

A simple mean per quarter shifts whenever a high or low series enters or leaves the panel. Two-way fixed
effects avoid this by alternating two updates: each series' level is the mean of its values minus the
effects, and each quarter's effect is the mean of its values minus the levels.

Substituting one update into the other gives, per sector, ``effect = (residual + overlap @ effect) / count``.
``residual`` sums a quarter's values minus their series' means, and ``overlap[t, u]`` sums ``1 / length``
over the series that contain both quarters. Both are sums over series, with dimensions bounded by the valid
year range, so the series are scanned once, in parallel, regardless of the number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quartermill.functions.quarters import year_and_period
from quartermill.plans.models.histories import collect_histories, flatten_histories

_PARTIAL_SUMS_SCHEMA = "sector_code string, quarter int, other int, overlap double, residual double, series_count long"


def estimate_quarter_effects(
    quarterly_df: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate ``effect`` per ``sector_code`` and quarter with ``num_iterations`` updates, starting from zero."""

    def solve_effects(sums: pa.Table) -> pa.Table:
        diagonal = sums.filter(pc.field("quarter") == pc.field("other")).sort_by(
            "quarter"
        )
        unique_quarters = diagonal["quarter"].to_numpy()
        row_idx, col_idx = (
            np.searchsorted(unique_quarters, sums[name].to_numpy())
            for name in ("quarter", "other")
        )
        overlap = np.zeros((diagonal.num_rows, diagonal.num_rows))
        overlap[row_idx, col_idx] = overlap[col_idx, row_idx] = sums[
            "overlap"
        ].to_numpy()
        effect = np.zeros(diagonal.num_rows)
        for _ in range(num_iterations):
            effect = (diagonal["residual"].to_numpy() + overlap @ effect) / diagonal[
                "series_count"
            ].to_numpy()
        return diagonal.select(
            ["sector_code", "quarter", "series_count"]
        ).append_column("effect", pa.array(effect))

    return (
        collect_histories(
            quarterly_df.dropna(subset="sector_code"), keep=["sector_code"]
        )
        .sortWithinPartitions("sector_code")
        .mapInArrow(_compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .groupBy("sector_code", "quarter", "other")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("overlap", "residual", "series_count")
            )
        )
        .groupBy("sector_code")
        .applyInArrow(
            solve_effects,
            "sector_code string, quarter int, series_count long, effect double",
        )
        .select(
            "sector_code", *year_and_period(col("quarter")), "series_count", "effect"
        )
    )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the overlap matrix's upper triangle per batch and sector, with the other sums on the diagonal entries."""
    for batch in batches:
        for sector in pc.unique(batch["sector_code"]):
            series_idx, quarters, values = flatten_histories(
                batch.filter(pc.equal(batch["sector_code"], sector))
            )
            unique_quarters, quarter_idx = np.unique(quarters, return_inverse=True)
            lengths = np.bincount(series_idx)
            residuals = values - (np.bincount(series_idx, values) / lengths)[series_idx]
            coverage = np.zeros((len(lengths), len(unique_quarters)))
            coverage[series_idx, quarter_idx] = 1
            overlap = np.triu((coverage.T / lengths) @ coverage)

            row_idx, col_idx = np.nonzero(overlap)
            yield pa.record_batch(
                {
                    "sector_code": pa.repeat(sector, len(row_idx)),
                    "quarter": unique_quarters[row_idx],
                    "other": unique_quarters[col_idx],
                    "overlap": overlap[row_idx, col_idx],
                    "residual": np.where(
                        row_idx == col_idx,
                        np.bincount(quarter_idx, residuals)[row_idx],
                        0,
                    ),
                    "series_count": np.where(
                        row_idx == col_idx, np.bincount(quarter_idx)[row_idx], 0
                    ),
                }
            )
