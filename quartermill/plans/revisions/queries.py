"""Revision tracking jobs that run on a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quartermill.functions.times import spans
from quartermill.plans.layers import silver
from quartermill.plans.layers.queries import clean_population
from quartermill.plans.revisions import current, history, population
from quartermill.sources.inputs import read_in_small_tasks, read_input
from quartermill.sources.warehouse import Warehouse

YEARLY_LOAD_CUTOFFS = ("2024-01-01", "2025-01-01")
AUDIT_DATES = ("2024-01-01", "2025-01-01", "2026-01-01")


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean rows with finite values from all deliveries, in partitions small enough to aggregate."""
    return current.usable_rows(read_in_small_tasks(spark, data_dir, "series_rows"))


def read_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest published value of each quarterly observation."""
    return current.get_current_values(usable_rows(spark, data_dir))


def read_current_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current quarterly values within the valid year range."""
    return current.to_calendar_quarters(read_current_values(spark, data_dir))


def read_latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest fetched population for each area and year."""
    return population.get_latest_population(clean_population(spark, data_dir))


def merge_revisions(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = YEARLY_LOAD_CUTOFFS
) -> DataFrame:
    """Maintain a table of current values by upserting deliveries in batches, in arrival order."""
    warehouse = Warehouse.scratch(spark)
    usable_df = usable_rows(spark, data_dir)
    for batch_filter in spans("arrived_at", cutoffs):
        current.merge_deliveries(warehouse, usable_df.where(batch_filter))
    columns = (*current.KEY, "value", "footnote_codes", "delivery_id", "published_at")
    return warehouse.read(current.CURRENT).select(*columns)


def incremental_best_year(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = YEARLY_LOAD_CUTOFFS
) -> DataFrame:
    """Update the best years incrementally, recomputing only the series affected by each batch."""
    warehouse = Warehouse.scratch(spark)
    usable_df = usable_rows(spark, data_dir)
    for batch_no, batch_filter in enumerate(spans("arrived_at", cutoffs), start=1):
        current.update_best_years(warehouse, usable_df.where(batch_filter), batch_no)
    return warehouse.read(current.BEST_YEAR)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each observation with its validity interval."""
    return Warehouse.scratch(spark).replace(
        history.HISTORY, history.build_version_history(usable_rows(spark, data_dir))
    )


def best_year_as_of(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[str] = AUDIT_DATES
) -> DataFrame:
    """Reproduce each series' best year as of the given dates."""
    return history.compute_best_years_as_of(usable_rows(spark, data_dir), as_of_dates)


def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency, size and direction of revisions to initial estimates."""
    return history.revision_bias(
        usable_rows(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )


def years_won_by_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series whose best year ranks first only because totals include superseded and duplicate rows."""
    return history.years_won_by_repeats(
        silver.clean_series(read_in_small_tasks(spark, data_dir, "series_rows"))
    )


def merge_population_responses(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = ("2025-07-01",)
) -> DataFrame:
    """Upsert all population API pages, including refetched ones, into one table in batches."""
    warehouse = Warehouse.scratch(spark)
    responses_df = read_input(spark, data_dir, "api_responses")
    for batch_filter in spans("fetched_at", cutoffs):
        population.merge_responses(warehouse, responses_df.where(batch_filter))
    return warehouse.read(population.CURRENT)
