"""Entry points that run the analytics queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quartermill.plans.analytics import (
    indexes,
    movements,
    population,
    rankings,
    sectors,
)
from quartermill.plans.layers.gold import DEFAULT_PARAMS
from quartermill.plans.layers.queries import clean_series
from quartermill.plans.revisions.current import (
    get_current_values_for_series,
    to_calendar_quarters,
)
from quartermill.plans.revisions.queries import (
    read_current_quarters,
    read_latest_population,
    usable_rows,
)
from quartermill.sources.codes import NOT_SEASONALLY_ADJUSTED
from quartermill.sources.inputs import read_input


def ranked_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all years of every series by their sum of quarterly values."""
    return rankings.ranked_years(clean_series(spark, data_dir))


def top_series_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series per year, measure and duration."""
    return rankings.rank_top_series(
        usable_rows(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )


def range_stats_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's population statistics over the default year range, using the latest values."""
    return population.range_stats_by_area(
        read_latest_population(spark, data_dir),
        DEFAULT_PARAMS.first_year,
        DEFAULT_PARAMS.last_year,
    )


def rolling_population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly growth and the six-year rolling mean and standard deviation of each area's population."""
    return population.rolling_stats(read_latest_population(spark, data_dir))


def all_series_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to its area's population for the same year."""
    value = col("value").alias("productivity_value")
    series_df = clean_series(spark, data_dir).select(
        "series_id", "year", "period", value
    )
    return population.with_area_population(
        series_df, *read_catalog_and_population(spark, data_dir)
    )


def best_year_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' best complete year, its margin, and its area's population as of that year."""
    catalog_df, population_df = read_catalog_and_population(spark, data_dir)
    best_years_df = rankings.find_best_complete_years(usable_rows(spark, data_dir))
    with_area_df = best_years_df.join(
        catalog_df.select("series_id", "area_code"), "series_id", "left"
    )
    return population.with_population_as_of(
        with_area_df, "best_year", population_df
    ).drop("area_code")


def series_population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' first-quarter values with its area's population."""
    return population.correlate_with_population(
        usable_rows(spark, data_dir), *read_catalog_and_population(spark, data_dir)
    )


def series_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' quarter-over-quarter change, year-over-year change and four-quarter moving sum."""
    return movements.changes(read_current_quarters(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing quarters that make a series' yearly totals incomplete."""
    return movements.find_gaps(to_calendar_quarters(usable_rows(spark, data_dir)))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonally adjust the series that the source has not already adjusted."""
    unadjusted_df = read_input(spark, data_dir, "series_catalog").where(
        col("seasonal") == NOT_SEASONALLY_ADJUSTED
    )
    current_df = get_current_values_for_series(
        usable_rows(spark, data_dir), unadjusted_df.select("series_id")
    )
    return movements.adjust_for_seasonality(to_calendar_quarters(current_df))


def sector_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of quarterly growth by sector and year, with subtotals and a grand total."""
    lookup_dfs = read_input(spark, data_dir, "series_catalog"), read_input(
        spark, data_dir, "source_codes"
    )
    return sectors.summarize_growth(usable_rows(spark, data_dir), *lookup_dfs)


def rebased_indexes(
    spark: SparkSession, data_dir: str, base_year: int = 2015
) -> DataFrame:
    """Rebase index and quarterly growth series to a common base year so that they are comparable."""
    return indexes.rebase_series(
        read_current_quarters(spark, data_dir),
        read_input(spark, data_dir, "series_catalog"),
        base_year,
    )


def population_weighted_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth per sector and quarter, weighting areas by population rather than by series count."""
    return sectors.weighted_growth(
        usable_rows(spark, data_dir), *read_catalog_and_population(spark, data_dir)
    )


def interpolated_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each area's population for missing years, assuming a constant growth rate between known values."""
    return population.interpolate_population(read_latest_population(spark, data_dir))


def read_catalog_and_population(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the catalog, which maps series to areas, and the latest population values."""
    return read_input(spark, data_dir, "series_catalog"), read_latest_population(
        spark, data_dir
    )
