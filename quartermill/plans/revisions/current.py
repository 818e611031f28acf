"""Resolve the current value of each observation.

The source republishes an observation whenever it is revised or restated. The current value is
the latest by publication order, regardless of arrival time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from quartermill.functions.columns import named_struct
from quartermill.functions.numbers import is_finite
from quartermill.functions.quarters import VALID_YEAR_RANGE, QUARTERS, quarter_number
from quartermill.operators.skew import fits_broadcast_by_estimate
from quartermill.plans.layers import gold, silver
from quartermill.sources.batches import MergedTable
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Table, Warehouse

KEY = ("series_id", "year", "period")
PUBLICATION_ORDER = ("published_at", "delivery_id", "line_no")

CURRENT = MergedTable.of(
    Table(
        "current_series", "The last published row of every observation", silver.CLEAN
    ),
    KEY,
    PUBLICATION_ORDER,
)
BEST_YEAR = MergedTable.of(
    Table(
        "current_best_year", "Each series' best year by its current values", gold.ANSWER
    ),
    keys=["series_id"],
    shown="best_year IS NOT NULL",
)


def usable_rows(raw: DataFrame) -> DataFrame:
    """Clean the raw rows and keep those with a finite value, which are safe to use in calculations."""
    return silver.clean_series(raw).where(is_finite(col("value")))


def last_published_value(condition: Column | None = None) -> Column:
    """Return an aggregate for the latest published ``value``, optionally limited to rows matching ``condition``."""
    publication = struct(*PUBLICATION_ORDER, "value")
    return F.max(publication if condition is None else when(condition, publication))[
        "value"
    ]


def pivot_current_values(
    usable_df: DataFrame, periods: Sequence[str] = QUARTERS
) -> DataFrame:
    """Pivot current values to one row per ``series_id`` and ``year``, with a column named after each period."""
    period_columns = (
        last_published_value(col("period") == period).alias(period)
        for period in periods
    )
    return (
        usable_df.where(gold.in_periods(periods))
        .groupBy("series_id", "year")
        .agg(*period_columns)
    )


def get_current_values(
    usable_df: DataFrame, periods: Sequence[str] = QUARTERS
) -> DataFrame:
    """Return ``series_id``, ``year``, ``period`` and the current ``value`` of each observation in the given periods.

    A year's periods are shuffled as a single row, which is much cheaper than one row per period.
    """
    period_values = array(
        *(named_struct(period=lit(period), value=col(period)) for period in periods)
    )
    return (
        pivot_current_values(usable_df, periods)
        .select("series_id", "year", inline(period_values))
        .dropna(subset="value")
    )


def get_current_values_for_series(
    usable_df: DataFrame, series_df: DataFrame
) -> DataFrame:
    """Return current quarterly values for the series in ``series_df``, along with its other columns.

    If ``series_df`` is small enough to broadcast, a semi join filters out other series before the shuffle.
    Otherwise it is joined only after aggregation, when the data is no longer skewed by series.
    """
    if fits_broadcast_by_estimate(series_df):
        usable_df = usable_df.join(series_df, "series_id", "left_semi")
    return get_current_values(usable_df).join(series_df, "series_id")


def to_calendar_quarters(values_df: DataFrame) -> DataFrame:
    """Filter to quarterly rows within the valid year range and add their ``quarter`` number."""
    quarters_df = values_df.where(
        gold.in_periods() & gold.in_year_range(*VALID_YEAR_RANGE)
    )
    return quarters_df.withColumn("quarter", quarter_number(col("year"), col("period")))


def merge_deliveries(warehouse: Warehouse, usable_df: DataFrame) -> DataFrame:
    """Upsert a batch into ``CURRENT`` and return its rows as stored. Batches may be out of order or replayed."""
    return CURRENT.merge(
        warehouse, usable_df.select(*KEY, "value", "footnote_codes", *PUBLICATION_ORDER)
    )


def update_best_years(
    warehouse: Warehouse, usable_df: DataFrame, batch_no: int
) -> None:
    """Merge a batch into ``CURRENT``, and recompute ``BEST_YEAR`` for the series in the batch only."""
    is_first_batch = not warehouse.exists(CURRENT)
    affected_series_df = (
        merge_deliveries(warehouse, usable_df).select("series_id").distinct()
    )
    # The first batch affects every stored series, so no lookup is needed. The IDs are read once and need no staging.
    affected_series_df = (
        affected_series_df if is_first_batch else stage(affected_series_df, "touched")
    )
    batches_df = affected_series_df.withColumn("last_batch", lit(batch_no))
    if warehouse.exists(BEST_YEAR):
        batches_df = batches_df.unionByName(
            BEST_YEAR.rows_of(warehouse, affected_series_df).select(*batches_df.columns)
        )
    last_batches_df = batches_df.groupBy("series_id").agg(
        F.max("last_batch").alias("last_batch")
    )
    values_df = CURRENT.rows_of(
        warehouse,
        None if is_first_batch else affected_series_df,
        grouped_by=("series_id", "year"),
    )
    # Series without quarterly values are stored with a null year so that their last batch is still tracked.
    BEST_YEAR.merge(
        warehouse,
        gold.compute_best_years(values_df).join(last_batches_df, "series_id", "right"),
    )
