"""Population statistics by area, and joins that enrich series with their area's population.

``population_df`` has one ``population`` per ``area_code`` and ``year``, as returned by ``get_latest_population``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    lead,
    lit,
    map_from_entries,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from quartermill.functions.quarters import VALID_YEAR_RANGE
from quartermill.operators.asof import as_of_join
from quartermill.operators.skew import (
    fits_broadcast_by_estimate,
    fits_broadcast_by_measurement,
    skew_join,
)
from quartermill.plans.layers.gold import in_year_range, population_moments
from quartermill.plans.revisions.current import get_current_values

_YEARS_PER_MAP = 300


def range_stats_by_area(
    population_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute population statistics per area over a year range, including areas with no data in the range."""
    population_in_range = when(in_year_range(first_year, last_year), col("population"))
    year_count = count(population_in_range).cast("int").alias("year_count")
    return population_df.groupBy("area_code").agg(
        year_count, *population_moments(population_in_range)
    )


def rolling_stats(population_df: DataFrame, window_years: int = 6) -> DataFrame:
    """Compute year-over-year growth and the rolling mean and standard deviation.

    Windows are measured in calendar years and are not extended to make up for missing years.
    """
    area_window = Window.partitionBy("area_code").orderBy(col("year").cast("bigint"))
    rolling_window = area_window.rangeBetween(1 - window_years, 0)
    prev_year_window = area_window.rangeBetween(-1, -1)
    return population_df.select(
        "area_code",
        "year",
        "population",
        (
            try_divide("population", F.max("population").over(prev_year_window)) - 1
        ).alias("growth"),
        count("*").over(rolling_window).cast("int").alias("year_count"),
        avg("population").over(rolling_window).alias("mean_population"),
        stddev_samp("population").over(rolling_window).alias("stddev_population"),
    )


def interpolate_population(population_df: DataFrame) -> DataFrame:
    """Geometrically interpolate missing years between an area's positive values, flagged by ``is_estimate``."""
    year = col("year")
    population = col("population")
    area_window = Window.partitionBy("area_code").orderBy("year")
    observed_df = population_df.where(
        (population > 0) & in_year_range(*VALID_YEAR_RANGE)
    ).withColumns(
        {
            "span": lead(year).over(area_window) - year,
            "ratio": lead(population).over(area_window) / population,
        }
    )
    is_estimate = col("elapsed") > 0
    estimate = F.round(population * F.pow("ratio", col("elapsed") / col("span"))).cast(
        "bigint"
    )
    return observed_df.withColumn(
        "elapsed", explode(sequence(lit(0), zeroifnull(col("span") - 1)))
    ).select(
        "area_code",
        (year + col("elapsed")).alias("year"),
        when(is_estimate, estimate).otherwise(population).alias("population"),
        is_estimate.alias("is_estimate"),
    )


def with_area_population(
    series_df: DataFrame, catalog_df: DataFrame, population_df: DataFrame
) -> DataFrame:
    """Add ``area_code`` and its ``population`` for the row's year, without dropping or duplicating rows.

    If the catalog or population table is too large to broadcast, two joins would shuffle the rows twice.
    To avoid that, the catalog is first joined to a year-to-population map per area, provided that no area
    has more than ``_YEARS_PER_MAP`` years.
    """
    areas_df = catalog_df.select("series_id", "area_code")
    by_area = population_df.groupBy("area_code")
    # Measure the population table: Spark estimates from compressed file sizes and would broadcast millions of rows.
    can_broadcast = fits_broadcast_by_estimate(
        areas_df
    ) and fits_broadcast_by_measurement(population_df)
    if (
        can_broadcast
        or not by_area.count().where(col("count") > _YEARS_PER_MAP).isEmpty()
    ):
        joined_df = skew_join(
            skew_join(series_df, areas_df, ["series_id"]),
            population_df,
            ["area_code", "year"],
        )
    else:
        year_maps_df = by_area.agg(
            map_from_entries(collect_list(struct("year", "population"))).alias(
                "populations"
            )
        )
        joined_df = skew_join(
            series_df, skew_join(areas_df, year_maps_df, ["area_code"]), ["series_id"]
        )
        joined_df = joined_df.withColumn(
            "population", try_element_at("populations", "year")
        )
    return joined_df.select(*series_df.columns, "area_code", "population")


def with_population_as_of(
    df: DataFrame, year_col: str, population_df: DataFrame
) -> DataFrame:
    """Add the latest ``population_year`` and ``population`` for each row's ``area_code`` as of ``year_col``."""
    history_df = population_df.select(
        "area_code", "year", col("year").alias("population_year"), "population"
    )
    joined_df = as_of_join(
        df, history_df.withColumnRenamed("year", year_col), ["area_code"], year_col
    )
    return joined_df.select(*df.columns, "population_year", "population")


def correlate_with_population(
    usable_df: DataFrame,
    catalog_df: DataFrame,
    population_df: DataFrame,
    period: str = "Q01",
) -> DataFrame:
    """Compute the Pearson correlation of each series' current values in ``period`` with its area's population.

    Series with fewer than three pairs are dropped. The correlation is null if either variable is constant.
    """
    pairs_df = with_area_population(
        get_current_values(usable_df, [period]), catalog_df, population_df
    ).dropna(subset="population")
    both_vary = (F.min("value") < F.max("value")) & (
        F.min("population") < F.max("population")
    )
    correlation = try_divide(
        covar_pop("value", "population"), stddev_pop("value") * stddev_pop("population")
    )
    correlations_df = pairs_df.groupBy("series_id", "area_code").agg(
        count("*").alias("pair_count"),
        when(both_vary, correlation).alias("correlation"),
    )
    return correlations_df.where(col("pair_count") >= 3)
