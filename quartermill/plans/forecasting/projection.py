"""Generate forecasts from fitted models and backtest them on held-out quarters."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    exp,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sqrt,
    when,
    zip_with,
)

from quartermill.functions.columns import named_struct, evaluate_once
from quartermill.functions.quarters import year_and_period, year_of
from quartermill.plans.analytics.movements import seasonal_factor_at
from quartermill.plans.forecasting.selection import (
    fit_histories,
    collect_series_histories,
)


def project_forecasts(
    models_df: DataFrame,
    max_horizon: int = 4,
    confidence_levels: Sequence[int] = (80, 95),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Forecast the quarters after each series' origin, with a prediction interval per confidence level (in percent)."""
    target_quarter = col("origin") + col("horizon")
    zero = lit(0.0)
    initial_state = named_struct(
        now=col("last_value"),
        past=col("value_before"),
        shock=lit(1.0),
        past_shock=zero,
        shocks=zero,
        squared_shocks=zero,
    )
    final_state = aggregate(
        sequence(col("last_quarter") + 1, target_quarter), initial_state, _advance_state
    )
    horizons_df = models_df.withColumn(
        "horizon", explode(lit(list(range(1, max_horizon + 1))))
    ).select("*", evaluate_once(end=final_state))

    forecast = col("end.now") + seasonal_factor_at(target_quarter)
    # Future shocks add in quadrature, whereas the estimation error in the constant repeats at every step.
    variance_multiplier = col("end.squared_shocks") + col("end.shocks") ** 2 / col(
        "quarters_used"
    )
    std_error = sqrt(col("variance") * variance_multiplier)
    dof = greatest(col("quarters_used") - 1, lit(2))
    forecast_columns = {"forecast": forecast}
    for level in confidence_levels:
        margin = _student_t_quantile(0.5 + level / 200, dof) * std_error
        forecast_columns |= {
            f"lower_{level}": forecast - margin,
            f"upper_{level}": forecast + margin,
        }
    return horizons_df.select(
        "series_id",
        *year_and_period(target_quarter),
        "horizon",
        *(
            when(col("is_logged"), exp(value)).otherwise(value).alias(name)
            for name, value in forecast_columns.items()
        ),
        col("model.name").alias("model"),
        "is_seasonal",
        year_of(col("break_quarter")).alias("break_year"),
        "quarters_used",
        *keep,
    )


def backtest(
    quarterly_df: DataFrame, max_horizon: int = 4, origins: int = 4
) -> DataFrame:
    """Run a rolling-origin backtest and report error and interval coverage by duration code and horizon.

    Shocks are correlated across series, so a single origin would mostly measure how unusual that year was.
    ``naive_error`` is the baseline to beat: the mean absolute error of carrying the last value forward.
    """
    origin = col("origin")
    train_size = col("known")
    array_columns = ("quarters", "values")
    holdout_arrays = (
        F.slice(name, train_size + 1, array_size(name) - train_size)
        for name in array_columns
    )
    holdout_points = zip_with(
        *holdout_arrays,
        lambda quarter, value: named_struct(ahead=quarter - origin, value=value),
    )
    folds_df = (
        collect_series_histories(quarterly_df)
        .withColumn(
            "hidden",
            explode(lit([max_horizon * (fold + 1) for fold in range(origins)])),
        )
        # Forecast and holdout horizons both count from the cutoff, even if the quarters just before it are missing.
        .withColumn("origin", origin - col("hidden"))
        .select(
            "*",
            evaluate_once(
                known=array_size(
                    F.filter("quarters", lambda quarter: quarter <= origin)
                )
            ),
        )
        .where(train_size > 0)
        .withColumn(
            "future",
            F.filter(holdout_points, lambda point: point["ahead"] <= max_horizon),
        )
        .withColumn("naive", get("values", train_size - 1))
        .withColumns({name: F.slice(name, 1, train_size) for name in array_columns})
    )
    return (
        project_forecasts(
            fit_histories(folds_df),
            max_horizon,
            keep=["duration_code", "naive", "future"],
        )
        .select("*", inline("future"))
        .where(col("ahead") == col("horizon"))
        .groupBy("duration_code", "horizon")
        .agg(
            count("*").alias("forecast_count"),
            expr("avg(abs(value - forecast))").alias("mean_error"),
            expr("avg(abs(value - naive))").alias("naive_error"),
            expr("avg(int(value BETWEEN lower_80 AND upper_80))").alias("coverage_80"),
            expr("avg(int(value BETWEEN lower_95 AND upper_95))").alias("coverage_95"),
        )
    )


def _advance_state(state: Column, _: Column) -> Column:
    """Advance the forecast state by one quarter. ``shock`` is the impulse response after the steps so far."""
    model = col("model")
    return named_struct(
        now=model["constant"]
        + model["first"] * state["now"]
        + model["second"] * state["past"],
        past=state["now"],
        shock=model["first"] * state["shock"] + model["second"] * state["past_shock"],
        past_shock=state["shock"],
        shocks=state["shocks"] + state["shock"],
        squared_shocks=state["squared_shocks"] + state["shock"] ** 2,
    )


def _student_t_quantile(probability: float, dof: Column) -> Column:
    """Approximate the Student's t quantile by Cornish-Fisher expansion, giving wider intervals for short series."""
    z = NormalDist().inv_cdf(probability)
    return (
        z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof * dof)
    )
