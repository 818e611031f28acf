"""Table maintenance jobs that run on a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, dayofmonth

from quartermill.functions.times import before, spans
from quartermill.plans.ingest.files import build_manifest
from quartermill.plans.layers import silver
from quartermill.plans.quality.files import data_files
from quartermill.plans.upkeep import (
    audit_trail,
    clustering,
    evolution,
    reloading,
    tiers,
)
from quartermill.sources.inputs import read_in_small_tasks, read_input, restore_landing
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Warehouse

# Day-of-month ranges used to batch rows into loads by arrival date.
LOAD_DAY_RANGES = ((1, 10), (11, 20), (21, 31))


def replace_recent_years(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2023,
    initial_load_cutoff: str = "2025-01-01",
) -> DataFrame:
    """Reload the recent years of a previously loaded table, leaving older years untouched."""
    warehouse = Warehouse.scratch(spark)
    clean_df = _read_clean_series(spark, data_dir)
    tiers.load(warehouse, clean_df.where(before("arrived_at", initial_load_cutoff)))
    return tiers.summarize_by_year(tiers.reload_from(warehouse, clean_df, first_year))


def archive_cold_years(
    spark: SparkSession, data_dir: str, first_hot_year: int = 2021
) -> DataFrame:
    """Move older years from the clean table to an archive table, and summarize both."""
    warehouse = Warehouse.scratch(spark)
    tiers.load(warehouse, _read_clean_series(spark, data_dir))
    tiers.archive_before(warehouse, first_hot_year)
    hot_df = warehouse.read(tiers.HOT)
    cold_df = warehouse.read(tiers.COLD)
    return tiers.summarize_tier(hot_df, "hot").unionByName(
        tiers.summarize_tier(cold_df, "cold")
    )


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw rows to the audit trail in several loads, then compact its small files."""
    warehouse = Warehouse.scratch(spark)
    raw_df = read_input(spark, data_dir, "series_rows")
    for first_day, last_day in LOAD_DAY_RANGES:
        batch_df = raw_df.where(dayofmonth("arrived_at").between(first_day, last_day))
        audit_trail.append(warehouse, batch_df, f"days {first_day} to {last_day}")
    counts_before_df = audit_trail.compact(warehouse)
    summary_df = audit_trail.summarize_by_month(warehouse).join(
        counts_before_df, "arrival_month"
    )
    return summary_df.withColumn("files_after", col("file_count")).drop("file_count")


def evolve_bronze_schema(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[str] = ("2025-01-01",)
) -> DataFrame:
    """Load series files with evolving schemas into one table, and report each column's coverage."""
    warehouse = Warehouse.scratch(spark)
    landing = restore_landing(spark, data_dir)
    manifest_df = build_manifest(
        data_files(read_input(spark, data_dir, "landed_files")), "landed_at"
    )
    for load_no, batch_filter in enumerate(spans("landed_at", cutoffs), start=1):
        evolution.append_files(
            warehouse, landing, manifest_df.where(batch_filter), f"load {load_no}"
        )
    return evolution.compute_column_coverage(warehouse)


def reload_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed series files, then replace rows only for the files that changed at the source."""
    warehouse = Warehouse.scratch(spark)
    reloading.load_changed_files(
        warehouse, data_files(read_input(spark, data_dir, "landed_files"))
    )
    counts_before_df = (
        warehouse.read(reloading.RAW)
        .groupBy("file_name")
        .agg(count("*").alias("rows_before"))
    )
    counts_before_df = stage(counts_before_df, "before")
    actions_df = reloading.load_changed_files(
        warehouse, data_files(read_input(spark, data_dir, "remote_files"))
    )
    summary_df = (
        reloading.compute_file_totals(warehouse)
        .join(actions_df, "file_name", "left")
        .join(counts_before_df, "file_name", "left")
    )
    summary_df = summary_df.fillna(
        {"action": "kept", "rows_before": 0}
    ).withColumnRenamed("raw_rows", "rows_after")
    return summary_df.select(
        "file_name", "action", "rows_before", "rows_after", "clean_rows", "value_sum"
    )


def cluster_silver(
    spark: SparkSession,
    data_dir: str,
    order: Sequence[str] = ("series_id", "year"),
    files: int = 32,
) -> DataFrame:
    """Cluster the silver table by series and year into similarly sized files, and report each file's key range."""
    warehouse = Warehouse.scratch(spark)
    silver.store_series(warehouse, read_input(spark, data_dir, "series_rows"))
    return clustering.get_file_key_ranges(
        clustering.cluster(warehouse, silver.SERIES, order, files), order
    )


def _read_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean rows in small partitions, since each task sorts its rows before a write partitioned by year."""
    return silver.clean_series(read_in_small_tasks(spark, data_dir, "series_rows"))
