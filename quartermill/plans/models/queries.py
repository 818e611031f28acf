"""Entry points that run the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.plans.analytics.sectors import select_growth_values
from quartermill.plans.layers.gold import DEFAULT_PARAMS
from quartermill.plans.models import (
    clipping,
    regressions,
    sector_effects,
    shapes,
    trend,
)
from quartermill.plans.revisions.current import to_calendar_quarters
from quartermill.plans.revisions.queries import (
    read_current_quarters,
    read_current_values,
    read_latest_population,
    usable_rows,
)
from quartermill.sources.inputs import read_input


def clipped_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each series after iteratively removing outliers."""
    return clipping.compute_clipped_stats(read_current_values(spark, data_dir))


def series_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into a smooth trend and a cycle, and estimate its missing quarters."""
    return trend.decompose_trend_cycle(read_current_quarters(spark, data_dir))


def sector_quarter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sector's common growth per quarter from series that cover different time ranges."""
    growth_df = select_growth_values(
        usable_rows(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )
    return sector_effects.estimate_quarter_effects(to_calendar_quarters(growth_df))


def population_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's population one year ahead, since the population API lags the series data."""
    return regressions.forecast_population(read_latest_population(spark, data_dir))


def next_quarter_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per series type that predicts a quarter from the previous four, and evaluate on later years."""
    catalog = read_input(spark, data_dir, "series_catalog")
    return regressions.fit_next_quarter_models(
        read_current_quarters(spark, data_dir), catalog
    )


def series_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by shape over the reporting range."""
    return shapes.cluster_shapes(
        read_current_quarters(spark, data_dir),
        DEFAULT_PARAMS.first_year,
        DEFAULT_PARAMS.last_year,
    )


def revision_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability that a newly published value is later revised."""
    return regressions.fit_revision_risk_model(usable_rows(spark, data_dir))
