"""Exploratory queries that select, aggregate and rank rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from quartermill.functions.numbers import is_finite
from quartermill.operators.relational import add_row_number, top_per_group
from quartermill.operators.rules import expect_or_drop
from quartermill.plans.analytics.sectors import with_sector_labels
from quartermill.plans.layers import bronze, gold, silver
from quartermill.plans.layers.bronze import SERIES_COLUMNS
from quartermill.plans.layers.gold import DEFAULT_PARAMS
from quartermill.plans.layers.queries import clean_population, clean_series
from quartermill.plans.revisions.queries import read_latest_population
from quartermill.sources.inputs import read_input


def flat_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw population records and give the columns descriptive names."""
    column_mapping = {
        "area_code": "area_code",
        "country.id": "country_id",
        "country.value": "country_name",
        "indicator.id": "indicator_id",
        "date": "year_text",
        "value": "population",
    }
    return (
        read_input(spark, data_dir, "population_rows")
        .select(*column_mapping)
        .toDF(*column_mapping.values())
    )


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``is_finite`` flag to the cleaned rows, since a single NaN would determine a series' best year."""
    return (
        clean_series(spark, data_dir)
        .select(*SERIES_COLUMNS)
        .withColumn("is_finite", is_finite(col("value")))
    )


def population_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned population records in the default year range used for the statistics."""
    population_df = clean_population(spark, data_dir).where(
        gold.in_year_range(DEFAULT_PARAMS.first_year, DEFAULT_PARAMS.last_year)
    )
    return population_df.select("area_code", "year", "population")


def quarterly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned quarterly rows used for yearly totals, excluding annual averages and unknown periods."""
    return (
        clean_series(spark, data_dir).where(gold.in_periods()).select(*SERIES_COLUMNS)
    )


def headline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned first-quarter rows of the headline series."""
    return gold.filter_series_period(
        clean_series(spark, data_dir), DEFAULT_PARAMS.series_id, DEFAULT_PARAMS.period
    ).select(*SERIES_COLUMNS)


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a series ID, year and period."""
    return expect_or_drop(
        read_input(spark, data_dir, "series_rows"), bronze.SERIES_RULES
    ).select(*SERIES_COLUMNS)


def plausible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows that pass the four drop rules and have a year in the valid range."""
    typed_df = silver.typed_series(read_input(spark, data_dir, "series_rows"))
    return expect_or_drop(typed_df, silver.QUARANTINE_RULES).select(*SERIES_COLUMNS)


def labelled_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog series with its sector label, which is null if the sector is missing or unknown."""
    catalog_df = read_input(spark, data_dir, "series_catalog")
    codes_df = read_input(spark, data_dir, "source_codes")
    return with_sector_labels(catalog_df, codes_df).select(
        "series_id", "sector_code", "sector_label"
    )


def mean_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean over all cleaned population records."""
    return (
        clean_population(spark, data_dir)
        .agg(*gold.population_moments())
        .select("mean_population")
    )


def population_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation over all cleaned population records."""
    return (
        clean_population(spark, data_dir)
        .agg(*gold.population_moments())
        .select("stddev_population")
    )


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quarterly values by series and year."""
    return gold.compute_yearly_totals(clean_series(spark, data_dir))


def ranked_population_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the years within each area by descending population."""
    return add_row_number(
        read_latest_population(spark, data_dir),
        ["area_code"],
        [desc("population"), "year"],
        "year_rank",
    )


def largest_area_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most populous area for each year."""
    population_df = read_latest_population(spark, data_dir)
    return top_per_group(
        population_df, ["year"], [desc("population"), "area_code"]
    ).drop("place")


def population_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest population records sorted by year and area."""
    return read_latest_population(spark, data_dir).orderBy("year", "area_code")
