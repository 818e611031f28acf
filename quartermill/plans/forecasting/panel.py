"""Matrix representation of multiple series for vectorized processing within a task.

Each column holds one series in time order, starting at row 0. NaN marks missing values and pads shorter series.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quartermill.plans.models.histories import flatten_histories


class Panel(NamedTuple):
    quarters: np.ndarray
    values: np.ndarray


def batch_to_panel(batch: pa.RecordBatch) -> Panel:
    """Convert an Arrow batch of ``collect_histories`` rows to a panel."""
    return _build_panel(*flatten_histories(batch), batch.num_rows)


def filter_panel(panel: Panel, mask: np.ndarray) -> Panel:
    """Keep the observations selected by ``mask`` and compact them to the top of each column."""
    mask = (mask & ~np.isnan(panel.quarters)).T
    return _build_panel(
        mask.nonzero()[0], panel.quarters.T[mask], panel.values.T[mask], len(mask)
    )


def shift_points(values: np.ndarray, offset: int) -> np.ndarray:
    """Lag each series by ``offset`` rows (lead if negative), ignoring gaps in time."""
    shifted = np.roll(values, offset, axis=0)
    shifted[slice(offset) if offset >= 0 else slice(offset, None)] = np.nan
    return shifted


def contiguous_lag(panel: Panel, offset: int) -> np.ndarray:
    """Lag each series by ``offset`` quarters (lead if negative), giving NaN if any quarter in the span is missing."""
    return when(
        shift_points(panel.quarters, offset) == panel.quarters - offset,
        shift_points(panel.values, offset),
    )


def when(condition: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.where(condition, values, np.nan)


def fill_nan(values: np.ndarray, fill_value: np.ndarray | float) -> np.ndarray:
    return np.where(np.isnan(values), fill_value, values)


def take_per_series(values: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Select one value per series, at the corresponding index in ``row_indices``."""
    return values[row_indices.astype(int), np.arange(len(row_indices))]


def count(values: np.ndarray) -> np.ndarray:
    return (~np.isnan(values)).sum(axis=0)


def total(values: np.ndarray) -> np.ndarray:
    """Sum each series strictly in time order, so rounding does not depend on the other series in the panel."""
    return fill_nan(values, 0).cumsum(axis=0)[-1]


def mean(values: np.ndarray) -> np.ndarray:
    return total(values) / count(values)


def demean(values: np.ndarray) -> np.ndarray:
    """Subtract each series' mean, giving exactly zero for a constant series."""
    shifted = values - np.fmax.reduce(values)
    return shifted - mean(shifted)


def quantile(values: np.ndarray, probability: float) -> np.ndarray:
    """Compute a linearly interpolated quantile per series, avoiding the per-series loop in ``np.nanquantile``."""
    sorted_values = np.sort(values, axis=0)
    position = (count(values) - 1) * probability
    lower_idx = np.floor(position)
    upper_idx = np.ceil(position)
    lower = take_per_series(sorted_values, lower_idx)
    upper = take_per_series(sorted_values, upper_idx)
    return np.where(
        lower == upper,
        lower,
        (upper_idx - position) * lower + (position - lower_idx) * upper,
    )


def _build_panel(
    series_indices: np.ndarray,
    quarters: np.ndarray,
    values: np.ndarray,
    num_series: int,
) -> Panel:
    lengths = np.bincount(series_indices, minlength=num_series)
    row_indices = (
        np.arange(len(series_indices)) - (lengths.cumsum() - lengths)[series_indices]
    )
    panel = Panel(*np.full((2, lengths.max(), num_series), np.nan))
    (
        panel.quarters[row_indices, series_indices],
        panel.values[row_indices, series_indices],
    ) = (quarters, values)
    return panel
