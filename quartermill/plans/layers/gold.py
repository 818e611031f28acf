"""Gold layer: compute and store the three standard reports from cleaned data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, desc, spark_partition_id, stddev_samp

from quartermill.functions.numbers import round_float_noise
from quartermill.functions.quarters import QUARTERS
from quartermill.operators.relational import top_per_group
from quartermill.operators.skew import skew_join
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Table, Warehouse

ANSWER = {"quality": "gold", "implementation": "pyspark"}

RANGE_STATS = Table(
    "gold_range_stats",
    "Mean and standard deviation of population in a range of years",
    ANSWER,
)
BEST_YEAR = Table(
    "gold_best_year",
    "Each series' year with the largest sum of quarterly values",
    ANSWER,
)
SERIES_POPULATION = Table(
    "gold_series_population", "One series and period beside the population", ANSWER
)


@dataclass(frozen=True)
class ReportParams:
    """Parameters for the three gold tables. The defaults produce the standard reports."""

    first_year: int = 2013
    last_year: int = 2018
    periods: Sequence[str] = QUARTERS
    series_id: str = "PRS900000002"
    period: str = "Q01"
    area_code: str | None = "XX"


DEFAULT_PARAMS = ReportParams()


def in_year_range(first_year: int, last_year: int) -> Column:
    """Check whether ``year`` is within the inclusive range."""
    return col("year").between(first_year, last_year)


def in_periods(periods: Sequence[str] = QUARTERS) -> Column:
    """Check whether ``period`` is in ``periods``. The default matches quarters and excludes the annual average."""
    return col("period").isin(list(periods))


def filter_series_period(series: DataFrame, series_id: str, period: str) -> DataFrame:
    """Filter to a single series and period."""
    return series.where((col("series_id") == series_id) & (col("period") == period))


def population_moments(population: Column | str = "population") -> list[Column]:
    """Return aggregate expressions for the mean and sample standard deviation."""
    return [
        avg(population).alias("mean_population"),
        stddev_samp(population).alias("stddev_population"),
    ]


def compute_range_stats(
    population: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the mean and sample standard deviation over the year range; each is null with too few records."""
    return population.where(in_year_range(first_year, last_year)).agg(
        *population_moments()
    )


def compute_yearly_totals(
    series: DataFrame, periods: Sequence[str] = QUARTERS, *extra_aggs: Column
) -> DataFrame:
    """Compute ``total_value`` and any ``extra_aggs`` per series and year over the given periods."""
    total = round_float_noise(F.sum("value")).alias("total_value")
    return (
        series.where(in_periods(periods))
        .groupBy("series_id", "year")
        .agg(total, *extra_aggs)
    )


def best_year_ordering() -> list[Column]:
    """Return the sort order for ranking years: total descending (NaN first), with ties broken by earliest year."""
    return [desc("total_value"), asc("year")]


def leading_years(totals: DataFrame, keys: Sequence[str] = ("series_id",)) -> DataFrame:
    """Return ``best_year`` and its ``total_value`` for each key in the yearly totals."""
    top_years = top_per_group(totals, keys, best_year_ordering())
    return top_years.select(*keys, col("year").alias("best_year"), "total_value")


def compute_best_years(
    series: DataFrame, periods: Sequence[str] = QUARTERS
) -> DataFrame:
    """Return each series' year with the highest total. Duplicate rows and incomplete years are included."""
    return leading_years(compute_yearly_totals(series, periods))


def join_series_population(
    series: DataFrame,
    population: DataFrame,
    series_id: str,
    period: str,
    area_code: str | None,
) -> DataFrame:
    """Left join the values of one series and period to the population records on year.

    Years without a population record are kept. ``area_code=None`` disables the area filter, for sources
    that cover a single area.
    """
    values = filter_series_period(series, series_id, period).select(
        "year", col("value").alias("productivity_value")
    )
    return skew_join(
        values,
        materialize_area_records(population, area_code).drop("area_code"),
        ["year"],
    )


def materialize_area_records(population: DataFrame, area_code: str | None) -> DataFrame:
    """Materialize one area's records. Otherwise Spark uses the full table's size estimate and won't broadcast them."""
    records = population.select("area_code", "year", "population")
    return (
        records
        if area_code is None
        else stage(records.where(col("area_code") == area_code), "area")
    )


def sort_by_year(df: DataFrame) -> DataFrame:
    """Sort the series-population report by year for display, since stored tables are unordered."""
    # The extra sort keys spread a skewed year across tasks, even if all its rows are identical.
    return df.orderBy("year", "productivity_value", "population", spark_partition_id())


def store_range_stats(
    warehouse: Warehouse, population: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    return warehouse.replace(
        RANGE_STATS,
        compute_range_stats(population, params.first_year, params.last_year),
    )


def store_best_years(
    warehouse: Warehouse, series: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    return warehouse.replace(BEST_YEAR, compute_best_years(series, params.periods))


def store_series_population(
    warehouse: Warehouse,
    series: DataFrame,
    population: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
) -> DataFrame:
    joined = join_series_population(
        series, population, params.series_id, params.period, params.area_code
    )
    return warehouse.replace(SERIES_POPULATION, joined)


def refresh_best_years(
    warehouse: Warehouse, series: DataFrame, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Rebuild ``BEST_YEAR`` and return the new results joined to the previous ones."""
    previous = warehouse.read(BEST_YEAR).toDF(
        "series_id", "previous_year", "previous_total"
    )
    return store_best_years(warehouse, series, params).join(
        previous, "series_id", "left"
    )
