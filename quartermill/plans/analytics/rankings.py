"""Rankings of years within a series, and of series within a year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, count, desc, min_by, when

from quartermill.functions.numbers import round_float_noise
from quartermill.functions.quarters import QUARTERS
from quartermill.operators.relational import add_row_number, top_per_group
from quartermill.plans.layers.gold import best_year_ordering, compute_yearly_totals
from quartermill.plans.revisions.current import pivot_current_values


def ranked_years(clean_df: DataFrame) -> DataFrame:
    """Rank each series' years by total, best first, with each year's row count and distinct quarter count."""
    quarter_count = sum(
        bool_or(col("period") == period).cast("int") for period in QUARTERS
    )
    totals_df = compute_yearly_totals(
        clean_df,
        QUARTERS,
        count("*").alias("row_count"),
        quarter_count.alias("quarter_count"),
    )
    return add_row_number(totals_df, ["series_id"], best_year_ordering(), "year_rank")


def sum_complete_years(usable_df: DataFrame) -> DataFrame:
    """Compute totals for the years that have a current value for all four quarters."""
    total = round_float_noise(sum(map(col, QUARTERS)))
    return (
        pivot_current_values(usable_df)
        .dropna()
        .select("series_id", "year", total.alias("total_value"))
    )


def rank_top_series(
    usable_df: DataFrame, catalog_df: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` series by complete-year total for each measure, duration and year."""
    group_cols = ["measure_code", "duration_code", "year"]
    series_types_df = catalog_df.select(
        "series_id", "measure_code", "duration_code"
    ).dropna()
    order_by = [desc("total_value"), asc("series_id")]
    top_series_df = top_per_group(
        sum_complete_years(usable_df).join(series_types_df, "series_id"),
        group_cols,
        order_by,
        n,
    )
    return top_series_df.select(*group_cols, "place", "series_id", "total_value")


def find_best_complete_years(usable_df: DataFrame) -> DataFrame:
    """Return each series' best complete year and its ``margin`` over the second-best year."""
    top_two_df = top_per_group(
        sum_complete_years(usable_df), ["series_id"], best_year_ordering(), 2
    )
    margin = when(
        count("*") == 2, round_float_noise(F.max("total_value") - F.min("total_value"))
    )
    return top_two_df.groupBy("series_id").agg(
        min_by("year", "place").alias("best_year"),
        F.max("total_value").alias("total_value"),
        margin.alias("margin"),
    )
