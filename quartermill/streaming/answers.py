"""Streaming jobs that incrementally update the gold report tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from quartermill.plans.layers import gold, silver
from quartermill.plans.layers.gold import DEFAULT_PARAMS, ReportParams
from quartermill.sources.batches import BatchedTable, MergedTable
from quartermill.sources.scratch import create_small_dataframe, stage
from quartermill.sources.warehouse import Table, Warehouse
from quartermill.streaming.runner import start

LATEST_POPULATION = MergedTable.of(
    Table(
        "streamed_population",
        "The latest population per area and year in the range",
        silver.CLEAN,
    ),
    keys=["area_code", "year"],
    order=["fetched_at", "population"],
)
SUMS = BatchedTable(
    "streamed_population_sums",
    "What each batch added to the sums behind the range statistics",
)
RANGE_STATS = Table(
    "streamed_range_stats", "Population statistics over the latest figures", gold.ANSWER
)
TOTALS = MergedTable.of(
    Table(
        "streamed_yearly_totals",
        "The sum of quarterly values per series and year",
        gold.ANSWER,
    ),
    keys=["series_id", "year"],
)
BEST_YEAR = MergedTable.of(
    Table(
        "streamed_best_year", "Each series' best year over all rows so far", gold.ANSWER
    ),
    keys=["series_id"],
)


def start_range_stats(
    warehouse: Warehouse,
    raw: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``RANGE_STATS`` from the latest population per area and year, ignoring stale late arrivals.

    Each micro-batch updates exact integer sums by subtracting its areas' previous values and adding the current ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        areas_df = stage(
            LATEST_POPULATION.merge(warehouse, batch_df, batch_id)
            .select("area_code")
            .distinct(),
            "areas",
        )
        previous_df = LATEST_POPULATION.rows_of(
            warehouse, areas_df, before=batch_id
        ).withColumn("sign", lit(-1))
        current_df = LATEST_POPULATION.rows_of(warehouse, areas_df).withColumn(
            "sign", lit(1)
        )
        sum_columns = SUMS.add(
            warehouse, previous_df.union(current_df).agg(*_power_sums()), batch_id
        ).columns
        stats = _compute_stats_from_sums(
            *(
                int(total or 0)
                for total in SUMS.read(warehouse).agg(*map(F.sum, sum_columns)).first()
            )
        )
        schema_ddl = (
            "figure_count bigint, mean_population double, stddev_population double"
        )
        warehouse.replace(
            RANGE_STATS, create_small_dataframe(warehouse.spark, [stats], schema_ddl)
        )

    in_range_df = silver.clean_population(raw).where(
        gold.in_year_range(params.first_year, params.last_year)
    )
    population_df = in_range_df.select(
        "area_code", "year", "fetched_at", "population"
    ).dropna(subset="area_code")
    return start(warehouse, RANGE_STATS, population_df, process_batch, every=every)


def start_best_years(
    warehouse: Warehouse,
    raw: DataFrame,
    params: ReportParams = DEFAULT_PARAMS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``BEST_YEAR`` so it matches the batch result over all rows received so far.

    Spark's state store adds each row to its yearly total exactly once. Totals can also decrease, so any
    series with a changed total is re-ranked across all of its years.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_series_df = stage(
            TOTALS.merge(warehouse, batch_df, batch_id).select("series_id").distinct(),
            "touched",
        )
        BEST_YEAR.merge(
            warehouse,
            gold.leading_years(TOTALS.rows_of(warehouse, affected_series_df)),
            batch_id,
        )

    running_totals_df = gold.compute_yearly_totals(
        silver.clean_series(raw), params.periods
    )
    return start(
        warehouse, BEST_YEAR, running_totals_df, process_batch, "update", every
    )


def _power_sums() -> list[Column]:
    """Build signed power sums of population. Squares use the high and low 32 bits to avoid decimal overflow."""
    population = col("population")
    high = shiftright(population, 32).cast("decimal(10, 0)")
    low = population.bitwiseAND(2**32 - 1).cast("decimal(10, 0)")
    terms = {
        "count": 1,
        "total": population,
        "high_high": high * high,
        "high_low": high * low,
        "low_low": low * low,
    }
    return [
        F.sum(col("sign").cast("decimal(10, 0)") * term).alias(name)
        for name, term in terms.items()
    ]


def _compute_stats_from_sums(
    count: int, total: int, high_high: int, high_low: int, low_low: int
) -> tuple:
    sum_of_squares = (high_high << 64) + (high_low << 33) + low_low
    stddev = (
        math.sqrt((count * sum_of_squares - total**2) / (count * (count - 1)))
        if count > 1
        else None
    )
    return count, total / count if count else None, stddev
