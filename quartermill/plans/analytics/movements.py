"""Period-over-period changes, gap detection and seasonal adjustment for quarterly series.

``quarterly_df`` has one ``value`` per ``series_id`` and ``quarter``, as returned by ``to_calendar_quarters``
for current values. A series therefore has at most 804 rows, however many times it was delivered, and fits
in a single window partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, get, lag, lead, lit, pmod, when

from quartermill.functions.numbers import round_float_noise
from quartermill.functions.quarters import QUARTERS, period_of, year_of


def series_window() -> WindowSpec:
    return Window.partitionBy("series_id")


def ordered_series_window() -> WindowSpec:
    return series_window().orderBy("quarter")


def contiguous_lag(offset: int) -> Column:
    """Return the value ``offset`` quarters earlier (later if negative), or null if the range has a gap."""
    is_contiguous = (
        lag("quarter", offset).over(ordered_series_window()) == col("quarter") - offset
    )
    return when(is_contiguous, lag("value", offset).over(ordered_series_window()))


def changes(quarterly_df: DataFrame) -> DataFrame:
    """Compute the quarter-over-quarter change, year-over-year change and four-quarter moving sum."""
    value = col("value")
    prev_year_value = F.max(value).over(ordered_series_window().rangeBetween(-4, -4))
    return quarterly_df.select(
        "series_id",
        "year",
        "period",
        "value",
        round_float_noise(value - contiguous_lag(1)).alias("quarter_change"),
        round_float_noise(value - prev_year_value).alias("year_change"),
        round_float_noise(
            value + contiguous_lag(1) + contiguous_lag(2) + contiguous_lag(3)
        ).alias("moving_sum"),
    )


def find_gaps(df: DataFrame) -> DataFrame:
    """Find the ranges of missing quarters within each series. ``df`` may contain duplicate quarters."""
    observed_df = (
        df.select("series_id", "quarter")
        .distinct()
        .withColumn("next", lead("quarter").over(ordered_series_window()))
    )
    gap_start = col("quarter") + 1
    gap_end = col("next") - 1
    return observed_df.where(gap_start <= gap_end).select(
        "series_id",
        year_of(gap_start).alias("from_year"),
        period_of(gap_start).alias("from_period"),
        year_of(gap_end).alias("to_year"),
        period_of(gap_end).alias("to_period"),
        (gap_end - gap_start + 1).alias("quarter_count"),
    )


def with_seasonal_factors(quarterly_df: DataFrame) -> DataFrame:
    """Add each series' four additive seasonal ``factors`` and each row's detrended value (``swing``).

    Uses classical decomposition, with a centred one-year moving average as the trend. The factors are the
    mean detrended values of the four periods, normalised to sum to zero. All are null if any period has
    no detrended value.
    """
    value = col("value")
    trend = (
        contiguous_lag(2)
        + 2 * (contiguous_lag(1) + value + contiguous_lag(-1))
        + contiguous_lag(-2)
    ) / 8
    season = pmod("quarter", lit(len(QUARTERS)))
    season_indices = range(len(QUARTERS))
    seasonal_means = [
        avg(when(season == i, col("swing"))).over(series_window())
        for i in season_indices
    ]
    raw_factors = [col("factors")[i] for i in season_indices]
    return (
        quarterly_df.withColumn("swing", value - trend)
        .withColumn("factors", array(*seasonal_means))
        .withColumn(
            "factors",
            array(
                *(
                    factor - sum(raw_factors) / len(raw_factors)
                    for factor in raw_factors
                )
            ),
        )
    )


def seasonal_factor_at(quarter: Column) -> Column:
    """Return the element of ``factors`` for the given quarter number."""
    return get("factors", pmod(quarter, lit(len(QUARTERS))))


def adjust_for_seasonality(quarterly_df: DataFrame) -> DataFrame:
    """Subtract the seasonal ``factor`` from each value, dropping series too short to estimate all factors."""
    df = (
        with_seasonal_factors(quarterly_df)
        .withColumn("factor", seasonal_factor_at(col("quarter")))
        .dropna(subset="factor")
    )
    adjusted = col("value") - col("factor")
    return df.select(
        "series_id", "year", "period", "value", "factor", adjusted.alias("adjusted")
    )
