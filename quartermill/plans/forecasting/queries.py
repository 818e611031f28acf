"""Forecasting queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.plans.forecasting.preparation import build_forecast_input
from quartermill.plans.forecasting.projection import backtest, project_forecasts
from quartermill.plans.forecasting.selection import fit_models
from quartermill.plans.revisions.queries import usable_rows
from quartermill.sources.inputs import read_input


def series_auto_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next four quarters with prediction intervals, using the best model for each series."""
    return project_forecasts(fit_models(_read_forecast_input(spark, data_dir)))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error and interval coverage of the forecasts on each series' last four years."""
    return backtest(_read_forecast_input(spark, data_dir))


def _read_forecast_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_forecast_input(
        usable_rows(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )
