"""Quarterly growth by sector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    stddev_samp,
    when,
)

from quartermill.plans.analytics.population import with_population_as_of
from quartermill.plans.revisions.current import get_current_values_for_series
from quartermill.sources.codes import QUARTERLY_GROWTH


def select_growth_values(usable_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the current values of the quarterly growth series, with their sector and area."""
    growth_series_df = catalog_df.where(col("duration_code") == QUARTERLY_GROWTH)
    return get_current_values_for_series(
        usable_df, growth_series_df.select("series_id", "sector_code", "area_code")
    )


def with_sector_labels(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add the ``sector_label`` for each ``sector_code``, or null if the source does not list the code."""
    labels_df = (
        codes_df.where(col("kind") == "sector")
        .select("code", "label")
        .toDF("sector_code", "sector_label")
    )
    return df.join(labels_df, "sector_code", "left")


def summarize_growth(
    usable_df: DataFrame, catalog_df: DataFrame, codes_df: DataFrame
) -> DataFrame:
    """Roll up the mean and standard deviation of current growth values by sector and year, by sector, and overall."""
    # Unlike a null check, `grouping` distinguishes subtotal rows from series with a null sector.
    is_grand_total = grouping("sector_code") == 1
    is_subtotal = grouping("year") == 1
    level = (
        when(is_grand_total, "all").when(is_subtotal, "sector").otherwise("sector_year")
    )
    aggregations = {
        "series_count": count_distinct("series_id"),
        "value_count": count("*"),
        "mean_value": avg("value"),
        "stddev_value": stddev_samp("value"),
    }
    rollup_df = (
        select_growth_values(usable_df, catalog_df)
        .rollup("sector_code", "year")
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in aggregations.items())
        )
    )
    return with_sector_labels(rollup_df, codes_df).select(
        "level", "sector_code", "year", "sector_label", *aggregations
    )


def weighted_growth(
    usable_df: DataFrame, catalog_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Compute growth per sector and quarter as the population-weighted average of the area means.

    Population data lags behind the series, so each area's latest value as of that year is used.
    """
    group_cols = ["sector_code", "year", "period"]
    area_growth_df = (
        select_growth_values(usable_df, catalog_df)
        .dropna()
        .groupBy(*group_cols, "area_code")
        .agg(avg("value").alias("growth"))
    )
    weight = col("population").cast("double")
    return (
        with_population_as_of(area_growth_df, "year", population_df)
        .where(weight > 0)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("area_count"),
            avg("growth").alias("mean_growth"),
            (F.sum(col("growth") * weight) / F.sum(weight)).alias("weighted_growth"),
        )
    )
