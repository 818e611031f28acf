"""Series preprocessing: log transform, spike removal, seasonal adjustment and trimming at level shifts.

Each series is one row of ``collect_histories``, and a task processes a few hundred at a time as a ``Panel``.
Each step needs whole-series statistics from the previous one, so window functions would copy every row at every step.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, bool_or, col, log, transform, when

from quartermill.functions.quarters import (
    PERIODS,
    VALID_YEAR_RANGE,
    QUARTERS,
    quarter_number,
)
from quartermill.plans.analytics.movements import series_window
from quartermill.plans.forecasting import panel as P
from quartermill.plans.forecasting.panel import Panel
from quartermill.plans.layers.gold import in_periods, in_year_range
from quartermill.plans.revisions.current import get_current_values
from quartermill.sources.codes import SEASONALLY_ADJUSTED, INDEX_LEVEL

# Minimum number of quarters required for estimation.
MIN_QUARTERS = 8

# Quantile that defines a typical step. It is above the median because one seasonal peak makes half the steps large.
_TYPICAL_QUANTILE = 0.6
# A change above this multiple of the typical step is a spike if it reverts immediately, and a jump otherwise.
_OUTLIER_STEP_MULTIPLIER = 6
# F-statistic above which seasonality is considered significant.
_SEASONALITY_THRESHOLD = 4


def build_forecast_input(usable_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return current values by quarter number for valid years and periods, joined with catalog metadata.

    For a series that has only annual averages, each average is assigned to the fourth quarter.
    """
    is_quarter = in_periods()
    period = when(is_quarter, col("period")).otherwise(QUARTERS[-1])
    return (
        get_current_values(usable_df.where(in_year_range(*VALID_YEAR_RANGE)), PERIODS)
        .withColumn("has_quarters", bool_or(is_quarter).over(series_window()))
        .where(is_quarter | ~col("has_quarters"))
        .join(catalog_df, "series_id", "left")
        .select(
            "series_id",
            "duration_code",
            col("seasonal").eqNullSafe(SEASONALLY_ADJUSTED).alias("is_adjusted"),
            quarter_number(col("year"), period).alias("quarter"),
            "value",
        )
    )


def log_transform_indexes(histories_df: DataFrame) -> DataFrame:
    """Log-transform positive index series to stabilize their multiplicative noise, and add ``is_logged``."""
    is_logged = col("duration_code").eqNullSafe(INDEX_LEVEL) & (array_min("values") > 0)
    values = when(
        col("is_logged"), transform("values", lambda value: log(value))
    ).otherwise(col("values"))
    return histories_df.withColumn("is_logged", is_logged).withColumn("values", values)


def preprocess_panel(
    panel: Panel, is_adjusted: np.ndarray
) -> tuple[Panel, dict[str, np.ndarray]]:
    """Return the preprocessed panel and per-series preprocessing metadata.

    The metadata holds ``is_seasonal``, ``factors``, ``break_quarter`` and ``unusual``, the step threshold for a jump.
    """
    panel, outlier_threshold = _remove_spikes(panel)
    panel, is_seasonal, factors = _remove_seasonality(panel, is_adjusted)
    panel, break_quarter = _trim_before_level_shift(panel)
    return panel, {
        "unusual": outlier_threshold,
        "is_seasonal": is_seasonal,
        "factors": factors,
        "break_quarter": break_quarter,
    }


def _remove_spikes(panel: Panel) -> tuple[Panel, np.ndarray]:
    """Drop outliers that lie far above or far below both of their nearest neighbours."""
    values = panel.values
    abs_diffs = np.abs(values - P.shift_points(values, 1))
    left_diff = values - P.fill_nan(
        P.shift_points(values, 1), P.shift_points(values, -2)
    )
    right_diff = values - P.fill_nan(
        P.shift_points(values, -1), P.shift_points(values, 2)
    )
    outlier_threshold = P.when(
        P.count(abs_diffs) >= MIN_QUARTERS,
        P.quantile(abs_diffs, _TYPICAL_QUANTILE) * _OUTLIER_STEP_MULTIPLIER,
    )
    is_spike = (left_diff * right_diff > 0) & (
        np.minimum(np.abs(left_diff), np.abs(right_diff)) > outlier_threshold
    )
    return P.filter_panel(panel, ~is_spike), outlier_threshold


def _remove_seasonality(
    panel: Panel, is_adjusted: np.ndarray
) -> tuple[Panel, np.ndarray, np.ndarray]:
    """Subtract seasonal factors, unless the series is already adjusted or its seasonality is not significant.

    The factors match those of ``movements.with_seasonal_factors``.
    """
    values, num_seasons = panel.values, len(QUARTERS)
    lags = {offset: P.contiguous_lag(panel, offset) for offset in (2, 1, -1, -2)}
    detrended = values - (lags[2] + 2 * (lags[1] + values + lags[-1]) + lags[-2]) / 8
    season = P.fill_nan(panel.quarters, 0).astype(int) % num_seasons
    seasonal_means = np.array(
        [P.mean(P.when(season == i, detrended)) for i in range(num_seasons)]
    )
    factors = seasonal_means - sum(seasonal_means) / num_seasons

    factor = np.take_along_axis(factors, season, axis=0)
    num_obs = P.count(detrended)
    f_numerator = P.total(P.when(~np.isnan(detrended), factor**2)) * (
        num_obs - num_seasons
    )
    f_denominator = P.total((detrended - factor) ** 2) * (num_seasons - 1)
    is_seasonal = (
        ~is_adjusted
        & (num_obs >= MIN_QUARTERS)
        & (f_numerator > _SEASONALITY_THRESHOLD * f_denominator)
    )
    adjusted_panel = Panel(
        panel.quarters, np.where(is_seasonal, values - factor, values)
    )
    return adjusted_panel, is_seasonal, np.where(is_seasonal, factors, 0).T


def _trim_before_level_shift(panel: Panel) -> tuple[Panel, np.ndarray]:
    """Drop observations before a structural break if a level shift fits the series better than gradual drift."""
    quarters, values = panel
    num_obs = P.count(quarters)
    num_before = np.arange(len(values))[:, None]
    variance = P.mean(P.demean(values) ** 2)
    # Variance explained by splitting the series just before each observation.
    gain = P.when(
        np.minimum(num_before, num_obs - num_before) >= MIN_QUARTERS,
        (P.shift_points(values.cumsum(axis=0), 1) - num_before * P.mean(values)) ** 2
        / (num_before * (num_obs - num_before)),
    )
    best_gain = np.fmax.reduce(gain)
    autocorrelation = 1 - P.mean((values - P.shift_points(values, 1)) ** 2) / (
        2 * variance
    )
    # The information criterion penalizes the break for its extra level and for the breakpoint search.
    has_break = (variance > 0) & (
        (1 - best_gain / variance) * num_obs ** (3 / num_obs) < 1 - autocorrelation**2
    )
    break_quarter = np.fmax.reduce(P.when(has_break & (gain == best_gain), quarters))
    return (
        P.filter_panel(panel, quarters >= P.fill_nan(break_quarter, 0)),
        break_quarter,
    )
