"""Rebase series to a common scale so that their trends can be compared."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    log1p,
    row_number,
    try_divide,
    when,
)

from quartermill.functions.quarters import QUARTERS
from quartermill.plans.analytics.movements import ordered_series_window
from quartermill.sources.codes import INDEX_LEVEL, QUARTERLY_GROWTH


def rebase_series(
    quarterly_df: DataFrame, catalog_df: DataFrame, base_year: int
) -> DataFrame:
    """Rebase index and quarterly growth series to an ``index_value`` that averages 100 in the base year.

    Growth rates are chained into a level. A missing quarter breaks the chain, so only the contiguous run
    containing the base year is kept. A series needs all four quarters of the base year. Values that imply
    a non-positive level are treated as missing.
    """
    duration_code = col("duration_code")
    value = col("value")
    is_growth = duration_code == QUARTERLY_GROWTH
    series_types_df = catalog_df.where(
        duration_code.isin(QUARTERLY_GROWTH, INDEX_LEVEL)
    ).select("series_id", "duration_code")

    chain_window = Window.partitionBy("series_id", "chain")
    chained_level = exp(F.sum(log1p(value / 100)).over(chain_window.orderBy("quarter")))
    base_level = when(col("year") == base_year, col("level"))
    base_mean = when(
        count(base_level).over(chain_window) == len(QUARTERS),
        avg(base_level).over(chain_window),
    )
    return (
        quarterly_df.join(series_types_df, "series_id")
        .where(value > when(is_growth, -100).otherwise(0))
        .withColumn(
            "chain",
            when(
                is_growth, col("quarter") - row_number().over(ordered_series_window())
            ),
        )
        .withColumn("level", when(is_growth, chained_level).otherwise(value))
        .withColumn("index_value", try_divide(100 * col("level"), base_mean))
        .dropna(subset="index_value")
        .select("series_id", "duration_code", "year", "period", "index_value")
    )
