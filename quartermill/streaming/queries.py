"""Streaming jobs that process all available data in a directory of input tables, then stop."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.plans.analytics.queries import read_catalog_and_population
from quartermill.session import tune_task_size
from quartermill.sources.inputs import restore_landing, stream_input
from quartermill.sources.warehouse import Warehouse
from quartermill.streaming import answers, loads, monitors


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each series file into the bronze table as it arrives in the landing folder."""
    warehouse = Warehouse.scratch(spark)
    landing = restore_landing(spark, data_dir)
    loads.start_file_load(warehouse, landing).awaitTermination()
    return loads.get_file_states(warehouse, landing)


def stream_silver_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream of raw series rows and deduplicate redelivered lines."""
    tune_task_size(spark)
    warehouse = Warehouse.scratch(spark)
    loads.start_cleaning(
        warehouse, stream_input(spark, data_dir, "series_rows")
    ).awaitTermination()
    return loads.CLEAN_ROWS.read(warehouse)


def stream_series_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming first-quarter observation with its area's population."""
    warehouse = Warehouse.scratch(spark)
    raw_df = stream_input(spark, data_dir, "series_rows")
    loads.start_enrichment(
        warehouse, raw_df, *read_catalog_and_population(spark, data_dir)
    ).awaitTermination()
    return loads.ENRICHED.read(warehouse).drop("area_code")


def stream_range_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the population range statistics as new and revised records arrive."""
    warehouse = Warehouse.scratch(spark)
    answers.start_range_stats(
        warehouse, stream_input(spark, data_dir, "population_rows")
    ).awaitTermination()
    return warehouse.read(answers.RANGE_STATS)


def stream_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the best year of each series as observations arrive."""
    warehouse = Warehouse.scratch(spark)
    answers.start_best_years(
        warehouse, stream_input(spark, data_dir, "series_rows")
    ).awaitTermination()
    return warehouse.read(answers.BEST_YEAR)


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track observations whose value has changed since it was first published."""
    tune_task_size(spark)
    warehouse = Warehouse.scratch(spark)
    monitors.start_revision_alerts(
        warehouse, stream_input(spark, data_dir, "series_rows")
    ).awaitTermination()
    return warehouse.read(monitors.ALERTS)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows, rule violations and late arrivals per publication day."""
    warehouse = Warehouse.scratch(spark)
    monitors.start_daily_quality(
        warehouse, stream_input(spark, data_dir, "series_rows")
    ).awaitTermination()
    return warehouse.read(monitors.DAILY_QUALITY)


def stream_api_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor API responses and log only those that change a document."""
    warehouse = Warehouse.scratch(spark)
    monitors.start_change_log(
        warehouse, stream_input(spark, data_dir, "api_responses")
    ).awaitTermination()
    return warehouse.read(monitors.CHANGE_LOG)
