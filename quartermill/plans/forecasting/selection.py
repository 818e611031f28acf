"""Select a model for each series using the Bayesian information criterion (BIC).

All six candidates are special cases of the AR(2) model

    value = constant + first * (value at lag 1) + second * (value at lag 2) + noise,

so one set of moments per series is enough to fit and score them all. Gaps are never imputed: the moments use only
windows of three consecutive quarters. A series with too few such windows falls back to a naive last-value forecast.
The same fallback applies after a recent level shift if the selected model would revert to the old mean. The shift
is then treated as noise, which widens the prediction intervals.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    log,
    nullifzero,
    percentile_approx,
    transform,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermill.functions.columns import named_struct, evaluate_once
from quartermill.operators.skew import skew_join
from quartermill.plans.forecasting import panel as P
from quartermill.plans.forecasting.preparation import (
    MIN_QUARTERS,
    log_transform_indexes,
    preprocess_panel,
)
from quartermill.plans.models.histories import collect_histories
from quartermill.sources.scratch import stage

# Coefficients closer to 1 than this are indistinguishable from a random walk and may make forecasts diverge.
_STABILITY_THRESHOLD = 0.95
# Errors below this are floating-point noise. Clamping them ensures the simplest of several perfect fits is selected.
_ERROR_EPSILON = 1e-12
# The four seasonal factors sum to zero, leaving three free parameters.
_SEASONAL_PARAMETERS = 3
# Minimum number of steps required to estimate the naive model's variance from the series itself.
_MIN_STEPS = 3
# Models whose forecasts revert to the historical mean.
_MEAN_REVERTING_MODELS = ("mean", "mean_reverting", "cycle")

_SERIES_PER_PANEL = 500
_SUMMARY_SCHEMA = """
    is_seasonal boolean, factors array<double>, break_quarter int,
    n bigint, means array<double>, covariances array<array<double>>,
    quarters_used int, step_variance double, jump_quarter int,
    last_quarter int, last_value double, value_before double"""


def fit_models(quarterly_df: DataFrame) -> DataFrame:
    """Fit each series from ``build_forecast_input`` and return its ``model``, last state and one-step ``variance``."""
    return fit_histories(collect_series_histories(quarterly_df))


def collect_series_histories(quarterly_df: DataFrame) -> DataFrame:
    """Group ``build_forecast_input`` into one row per series, with its last observed quarter as forecast ``origin``."""
    return collect_histories(quarterly_df, ["duration_code", "is_adjusted"]).withColumn(
        "origin", array_max("quarters")
    )


def fit_histories(histories_df: DataFrame) -> DataFrame:
    """Fit models to non-empty, possibly truncated ``collect_series_histories`` rows, preserving extra columns."""
    histories_df = log_transform_indexes(histories_df)
    summary = StructType.fromDDL(_SUMMARY_SCHEMA)
    output_schema = StructType(
        [*histories_df.drop("quarters", "values").schema, *summary]
    )
    stats_df = histories_df.mapInArrow(
        partial(_summarize_batches, to_arrow_schema(summary)), output_schema
    )
    best_model = when(
        col("n") >= MIN_QUARTERS,
        array_min(transform(_build_candidate_models(), _score_candidate)),
    )
    has_stale_mean = col("jump_quarter").isNotNull() & col("best.name").isin(
        *_MEAN_REVERTING_MODELS
    )
    models_df = stats_df.select("*", evaluate_once(best=best_model)).withColumns(
        {
            "model": when(
                col("best").isNull() | has_stale_mean, _build_naive_model()
            ).otherwise(col("best")),
            "break_quarter": coalesce("jump_quarter", "break_quarter"),
        }
    )
    models_df = models_df.drop("best", "means", "covariances")
    models_df = stage(
        models_df.withColumn("kind", concat_ws(" ", "duration_code", "is_logged")),
        "models",
    )

    # If a series is too short to estimate its variance, fall back to the median for its ``kind``.
    median_variance_df = models_df.groupBy("kind").agg(
        percentile_approx("model.variance", 0.5).alias("usual_variance")
    )
    return skew_join(models_df, median_variance_df, ["kind"]).withColumn(
        "variance", coalesce("model.variance", "usual_variance")
    )


def _summarize_batches(
    summary: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SERIES_PER_PANEL):
            chunk = batch.slice(start, _SERIES_PER_PANEL)
            # Short or constant series are expected to produce NaN statistics, so suppress the warnings.
            with np.errstate(divide="ignore", invalid="ignore"):
                panel, stats = preprocess_panel(
                    P.batch_to_panel(chunk),
                    chunk["is_adjusted"].to_numpy(zero_copy_only=False),
                )
                stats |= _compute_panel_stats(panel, stats["unusual"])
            chunk = chunk.drop_columns(["quarters", "values"])
            for field in summary:
                chunk = chunk.append_column(
                    field, _to_arrow_array(stats[field.name]).cast(field.type)
                )
            yield chunk


def _compute_panel_stats(
    panel: P.Panel, outlier_threshold: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each series' last state and the moments of lags 0, 1 and 2 over windows without gaps or jumps.

    ``jump_quarter`` marks a level shift that later values confirm but that is too recent to fit as a structural break.
    """
    quarters, values = panel
    diff = values - P.shift_points(values, 1)
    elapsed = quarters - P.shift_points(quarters, 1)
    num_obs = P.count(quarters)
    lags = [values, P.contiguous_lag(panel, 1), P.contiguous_lag(panel, 2)]
    max_abs_diff = np.maximum(np.abs(diff), np.abs(lags[1] - lags[2]))
    is_valid_window = ~np.isnan(lags[2]) & (
        (max_abs_diff <= outlier_threshold) | (outlier_threshold == 0)
    )
    valid_lags = [P.when(is_valid_window, lag) for lag in lags]
    centred_lags = [P.demean(lag) for lag in valid_lags]

    is_recent = np.isnan(P.shift_points(quarters, 1 - MIN_QUARTERS))
    recent_jumps = P.when(
        is_recent & (np.abs(diff) > outlier_threshold * elapsed), diff
    )
    has_level_shift = (
        np.abs(P.total(recent_jumps)) > np.fmax.reduce(np.abs(recent_jumps)) / 2
    )
    return {
        "n": is_valid_window.sum(axis=0),
        "means": np.array([P.mean(lag) for lag in valid_lags]).T,
        "covariances": np.array(
            [[P.mean(a * b) for a in centred_lags] for b in centred_lags]
        ).T,
        "quarters_used": num_obs,
        "step_variance": P.mean(diff * diff / elapsed),
        "jump_quarter": np.fmax.reduce(
            P.when(has_level_shift & ~np.isnan(recent_jumps), quarters)
        ),
        "last_quarter": P.take_per_series(quarters, num_obs - 1),
        "last_value": P.take_per_series(values, num_obs - 1),
        "value_before": P.take_per_series(
            values - P.fill_nan(diff / elapsed, 0), num_obs - 1
        ),
    }


def _to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert to an Arrow array with one element per series, mapping NaN to null and extra axes to nested lists."""
    arrow_array = pa.array(values.ravel(), from_pandas=True)
    for length in reversed(values.shape[1:]):
        arrow_array = pa.ListArray.from_arrays(
            np.arange(0, len(arrow_array) + 1, length), arrow_array
        )
    return arrow_array


def _build_candidate_models() -> Column:
    """Build the stable candidates with their least-squares coefficients. ``size`` counts the estimated parameters."""

    def build_candidate(
        name: str,
        num_params: int,
        phi1: Column | float,
        phi2: Column | float,
        stable: Column | bool,
    ) -> Column:
        model = named_struct(
            name=lit(name), size=lit(num_params), first=lit(phi1), second=lit(phi2)
        )
        return when(lit(stable), model)

    ar1_phi = try_divide(_cov(0, 1), _cov(1, 1))
    diff_variance = _cov(1, 1) - 2 * _cov(1, 2) + _cov(2, 2)
    damping = try_divide(
        _cov(0, 1) - _cov(0, 2) - _cov(1, 1) + _cov(1, 2), diff_variance
    )
    determinant = _cov(1, 1) * _cov(2, 2) - _cov(1, 2) ** 2
    ar2_phi1 = try_divide(
        _cov(0, 1) * _cov(2, 2) - _cov(0, 2) * _cov(1, 2), determinant
    )
    ar2_phi2 = try_divide(
        _cov(0, 2) * _cov(1, 1) - _cov(0, 1) * _cov(1, 2), determinant
    )
    candidates = array(
        build_candidate("random_walk", 0, 1.0, 0.0, stable=True),
        build_candidate("mean", 1, 0.0, 0.0, stable=True),
        build_candidate("drift", 1, 1.0, 0.0, stable=True),
        build_candidate(
            "mean_reverting",
            2,
            ar1_phi,
            0.0,
            stable=F.abs(ar1_phi) < _STABILITY_THRESHOLD,
        ),
        build_candidate(
            "damped_trend",
            2,
            1 + damping,
            -damping,
            stable=F.abs(damping) < _STABILITY_THRESHOLD,
        ),
        build_candidate(
            "cycle",
            3,
            ar2_phi1,
            ar2_phi2,
            stable=(F.abs(ar2_phi1) + ar2_phi2 < _STABILITY_THRESHOLD)
            & (ar2_phi2 > -_STABILITY_THRESHOLD),
        ),
    )
    return array_compact(candidates)


def _score_candidate(candidate: Column) -> Column:
    n, means = col("n"), col("means")
    phi1 = candidate["first"]
    phi2 = candidate["second"]
    num_params = candidate["size"]
    intercept = means[0] - phi1 * means[1] - phi2 * means[2]
    constant = when(num_params > 0, intercept).otherwise(0.0)
    explained = phi1 * (2 * _cov(0, 1) - phi1 * _cov(1, 1)) + phi2 * (
        2 * _cov(0, 2) - phi2 * _cov(2, 2)
    )
    raw_mse = (
        _cov(0, 0)
        - explained
        + 2 * phi1 * phi2 * _cov(1, 2)
        + (intercept - constant) ** 2
    )
    mse = greatest(raw_mse, lit(_ERROR_EPSILON))
    # In-sample error understates forecast error, so correct the variance for every estimated parameter.
    total_params = num_params + when(
        col("is_seasonal"), _SEASONAL_PARAMETERS
    ).otherwise(0)
    return named_struct(
        criterion=n * log(mse) + num_params * log(n),
        name=candidate["name"],
        constant=constant,
        first=phi1,
        second=phi2,
        variance=mse * (n + total_params) / (n - total_params),
    )


def _build_naive_model() -> Column:
    return named_struct(
        criterion=lit(0.0),
        name=lit("last_value"),
        constant=lit(0.0),
        first=lit(1.0),
        second=lit(0.0),
        variance=when(col("quarters_used") > _MIN_STEPS, nullifzero("step_variance")),
    )


def _cov(lag_a: int, lag_b: int) -> Column:
    return col("covariances")[lag_a][lag_b]
