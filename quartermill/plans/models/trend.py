"""Trend-cycle decomposition using the Hodrick-Prescott filter, which also estimates missing quarters."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, array_size, col

from quartermill.functions.quarters import year_and_period
from quartermill.plans.models.histories import collect_histories, flatten_histories

_SERIES_PER_SOLVE = 2_048


def decompose_trend_cycle(
    quarterly_df: DataFrame, smoothing: float = 1600.0, min_observations: int = 8
) -> DataFrame:
    """Compute ``trend`` and ``cycle`` for every quarter from a series' first observation to its last.

    The trend minimises its squared distance from the observed values plus ``smoothing`` times its squared
    second differences. The default of 1600 is standard for quarterly data.
    """
    return (
        collect_histories(quarterly_df)
        .where(array_size("values") >= max(min_observations, 2))
        .withColumns({"first": array_min("quarters"), "last": array_max("quarters")})
        .mapInArrow(
            partial(_smooth_batches, smoothing),
            "series_id string, quarter long, value double, trend double",
        )
        .withColumn("cycle", col("value") - col("trend"))
        .select(
            "series_id", *year_and_period(col("quarter")), "value", "trend", "cycle"
        )
    )


def _smooth_batches(
    smoothing: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SERIES_PER_SOLVE):
            chunk = batch.slice(start, _SERIES_PER_SOLVE)
            first_quarters = chunk["first"].to_numpy()
            lengths = chunk["last"].to_numpy() - first_quarters + 1
            series_idx, quarters, observed_values = flatten_histories(chunk)
            values = np.full((lengths.max(), chunk.num_rows), np.nan)
            values[quarters - first_quarters[series_idx], series_idx] = observed_values
            trends = _solve_hp_trend(values, lengths, smoothing)

            series_idx, time_idx = np.nonzero(np.arange(len(values)) < lengths[:, None])
            yield pa.record_batch(
                {
                    "series_id": chunk["series_id"].take(series_idx),
                    "quarter": first_quarters[series_idx] + time_idx,
                    "value": pa.array(values[time_idx, series_idx], from_pandas=True),
                    "trend": trends[time_idx, series_idx],
                }
            )


def _solve_hp_trend(
    values: np.ndarray, lengths: np.ndarray, smoothing: float
) -> np.ndarray:
    """Solve for the trend of each column of ``values``, where NaN marks a missing quarter.

    The normal equations are pentadiagonal, so they need one forward elimination pass and one back
    substitution pass, vectorised across series. Rows past a series' end are padded with the identity.
    """
    time_idx = np.arange(len(values) + 2)[:, None]
    means = np.nanmean(values, axis=0)
    centred = np.pad(values - means, ((0, 2), (0, 0)), constant_values=np.nan)

    def compute_penalty(offset: int) -> np.ndarray:
        return smoothing * ((time_idx >= offset) & (time_idx - offset < lengths - 2))

    diagonal = (
        (~np.isnan(centred) | (time_idx >= lengths))
        + compute_penalty(0)
        + 4 * compute_penalty(1)
        + compute_penalty(2)
    )
    off_diag1 = -2 * (compute_penalty(0) + compute_penalty(1))
    off_diag2 = compute_penalty(0)
    trend = np.nan_to_num(centred)
    for t in range(len(values)):
        multiplier1 = off_diag1[t] / diagonal[t]
        multiplier2 = off_diag2[t] / diagonal[t]
        diagonal[t + 1] -= multiplier1 * off_diag1[t]
        off_diag1[t + 1] -= multiplier1 * off_diag2[t]
        diagonal[t + 2] -= multiplier2 * off_diag2[t]
        trend[t + 1] -= multiplier1 * trend[t]
        trend[t + 2] -= multiplier2 * trend[t]
    for t in reversed(range(len(values))):
        trend[t] = (
            trend[t] - off_diag1[t] * trend[t + 1] - off_diag2[t] * trend[t + 2]
        ) / diagonal[t]
    return trend + means
