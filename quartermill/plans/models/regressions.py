"""Regressions fitted from per-group sufficient statistics, which Spark aggregates in one pass."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    expr,
    lit,
    log,
    regr_slope,
    struct,
    year,
)

from quartermill.functions.moments import moment_aggregates
from quartermill.functions.quarters import ANNUAL_MEAN, VALID_YEAR_RANGE
from quartermill.plans.analytics.movements import contiguous_lag
from quartermill.plans.layers.gold import in_year_range
from quartermill.plans.revisions.current import KEY, PUBLICATION_ORDER

_RISK_FEATURES = ["preliminary", "recent", "annual"]
_NEWTON_STEPS = 200


def forecast_population(population_df: DataFrame) -> DataFrame:
    """Forecast each area's population for the year after its latest, assuming a constant growth rate."""
    log_population = log("population")
    fits = (
        population_df.where((col("population") > 0) & in_year_range(*VALID_YEAR_RANGE))
        .groupBy("area_code")
        .agg(
            count("*").cast("int").alias("year_count"),
            regr_slope(log_population, "year").alias("slope"),
            avg(log_population).alias("mean_size"),
            avg("year").alias("mean_year"),
            (F.max("year") + 1).alias("forecast_year"),
        )
    )
    return fits.where(col("year_count") >= 3).select(
        "area_code",
        "year_count",
        expm1("slope").alias("growth_rate"),
        "forecast_year",
        expr("exp(mean_size + slope * (forecast_year - mean_year))").alias("forecast"),
    )


def fit_next_quarter_models(
    quarterly_df: DataFrame,
    catalog: DataFrame,
    last_training_year: int = 2022,
    lags: int = 4,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression on lagged quarterly values per ``duration_code``, and evaluate on later years."""
    lag_features = {f"x{lag}": contiguous_lag(lag) for lag in range(1, lags + 1)}
    weight_cols = [f"w{lag}" for lag in range(1, lags + 1)]

    def fit(moments_pdf: pd.DataFrame) -> pd.DataFrame:
        moments_by_split = {row.is_test: row for row in moments_pdf.itertuples()}
        train = moments_by_split.get(False)
        test = moments_by_split.get(True)
        if train is None:
            return pd.DataFrame()
        scatter_matrix = train.n * np.stack(train.covariances)
        weights = np.linalg.lstsq(
            scatter_matrix[1:, 1:] + l2_penalty * np.eye(lags), scatter_matrix[1:, 0]
        )[0]
        residual_coefs = np.append(1, -weights)
        model = {
            "duration_code": train.duration_code,
            "train_count": train.n,
            "test_count": 0,
            "test_rmse": None,
        }
        model |= {
            "intercept": residual_coefs @ train.means,
            **dict(zip(weight_cols, weights)),
        }
        if test is not None:
            variance = residual_coefs @ np.stack(test.covariances) @ residual_coefs
            bias = residual_coefs @ test.means - model["intercept"]
            model |= {
                "test_count": test.n,
                "test_rmse": np.sqrt(max(variance, 0) + bias**2),
            }
        return pd.DataFrame([model])

    examples = quarterly_df.withColumns(lag_features).dropna(subset=list(lag_features))
    moments_df = (
        examples.join(
            catalog.select("series_id", "duration_code").dropna(), "series_id"
        )
        .groupBy("duration_code", (col("year") > last_training_year).alias("is_test"))
        .agg(*moment_aggregates(["value", *lag_features]))
    )
    double_fields = (
        f"{name} double" for name in ("intercept", *weight_cols, "test_rmse")
    )
    schema = ", ".join(
        ["duration_code string", "train_count long", "test_count long", *double_fields]
    )
    return moments_df.groupBy("duration_code").applyInPandas(fit, schema)


def fit_revision_risk_model(
    valid_df: DataFrame, l2_penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression predicting from an observation's first publication whether it is ever revised.

    The three features are binary, so the examples aggregate to counts for at most eight combinations.
    The result is empty unless both classes are present.
    """
    first_release = F.min(
        struct(
            *PUBLICATION_ORDER, col("footnote_codes").contains("P").alias("preliminary")
        )
    )
    examples = valid_df.groupBy(*KEY).agg(
        coalesce(first_release["preliminary"], lit(False)).alias("preliminary"),
        (col("year") >= year(first_release["published_at"]) - 1).alias("recent"),
        (col("period") == ANNUAL_MEAN).alias("annual"),
        (F.min("value") < F.max("value")).alias("revised"),
    )
    counts_df = examples.groupBy(*_RISK_FEATURES).agg(
        count("*").alias("examples"), count_if("revised").alias("revised")
    )

    def fit(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        total = counts_pdf["examples"].sum()
        if not 0 < counts_pdf["revised"].sum() < total:
            return pd.DataFrame()
        design = np.column_stack(
            [np.ones(len(counts_pdf)), counts_pdf[_RISK_FEATURES].to_numpy(float)]
        )
        sample_fractions, positive_fractions = (
            counts_pdf[["examples", "revised"]].to_numpy().T / total
        )
        weights = _fit_logistic_regression(
            design, sample_fractions, positive_fractions, l2_penalty
        )
        return pd.DataFrame(
            {
                "term": ["intercept", *_RISK_FEATURES],
                "weight": weights,
                "example_count": total,
            }
        )

    return counts_df.groupBy().applyInPandas(
        fit, "term string, weight double, example_count long"
    )


def _fit_logistic_regression(
    design: np.ndarray,
    sample_fractions: np.ndarray,
    positive_fractions: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit the weights using a damped Newton's method. The first column, the intercept, is not penalised."""
    ridge = 2 * l2_penalty * np.diag(np.arange(design.shape[1]) > 0)
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (sample_fractions * probabilities - positive_fractions)
            + ridge @ weights
        )
        hessian = (
            design.T * sample_fractions * probabilities * (1 - probabilities)
        ) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-10:
            break
    return weights
