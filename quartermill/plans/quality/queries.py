"""Data quality monitoring jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quartermill.plans.layers.gold import DEFAULT_PARAMS
from quartermill.plans.layers.queries import clean_series
from quartermill.plans.layers.silver import get_rejected_rows
from quartermill.plans.quality import (
    deliveries,
    distributions,
    files,
    observations,
    repairs,
    responses,
)
from quartermill.plans.revisions.queries import read_current_values, usable_rows
from quartermill.sources.inputs import read_in_small_tasks, read_input
from quartermill.sources.warehouse import Warehouse


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed series file's header against the expected columns."""
    return files.header_drift(
        files.data_files(read_input(spark, data_dir, "landed_files"))
    )


def file_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which observations a download would add, remove or revise in each landed file."""
    remote_df = read_input(spark, data_dir, "remote_files")
    landed_df = read_input(spark, data_dir, "landed_files")
    return files.diff_file_versions(
        files.data_files(remote_df), files.data_files(landed_df)
    )


def dead_letter_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failed responses to the dead-letter table, each with its failure reason and the next successful call."""
    failed_df = responses.get_dead_letters(read_input(spark, data_dir, "api_responses"))
    stored_df = Warehouse.scratch(spark).replace(responses.DEAD_LETTERS, failed_df)
    return stored_df.select("response_id", "name", "reason", "recovered_by")


def api_page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all pages and records reported by the API have been fetched for each area."""
    return responses.check_page_completeness(
        read_input(spark, data_dir, "api_responses")
    )


def delivery_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each delivery against the fail and drop rules."""
    return deliveries.compute_quality_alerts(read_input(spark, data_dir, "series_rows"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source files that have stopped arriving or arrive late."""
    return deliveries.compute_freshness(read_input(spark, data_dir, "series_rows"))


def delivery_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries with far fewer lines than earlier deliveries of the same file."""
    return deliveries.detect_volume_drops(read_input(spark, data_dir, "series_rows"))


def frequent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series that are delivered so often that they dominate loads and sums."""
    return deliveries.find_dominant_series(read_input(spark, data_dir, "series_rows"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of raw lines from every source file."""
    return deliveries.sample_lines(read_in_small_tasks(spark, data_dir, "series_rows"))


def recoverable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected rows whose malformed year or value can be repaired unambiguously."""
    return repairs.recover_quarantined_rows(
        get_rejected_rows(read_input(spark, data_dir, "series_rows"))
    ).drop("broken_rules")


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned series, period, footnote and area codes."""
    table_names = ("series_rows", "series_catalog", "population_rows", "source_codes")
    return observations.find_orphan_codes(
        *(read_input(spark, data_dir, name) for name in table_names)
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys, which inflate yearly sums."""
    return observations.repeated_keys(usable_rows(spark, data_dir))


def annual_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each published annual average against the mean of its four quarters."""
    return observations.compare_annual_averages(usable_rows(spark, data_dir))


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in the value distribution for each series type."""
    return distributions.compute_yearly_drift(
        read_current_values(spark, data_dir),
        read_input(spark, data_dir, "series_catalog"),
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per series type and year, for use in setting range checks."""
    return distributions.estimate_percentiles(
        usable_rows(spark, data_dir), read_input(spark, data_dir, "series_catalog")
    )


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series counts per year, for the reporting range and overall."""
    return distributions.estimate_series_counts(
        clean_series(spark, data_dir),
        DEFAULT_PARAMS.first_year,
        DEFAULT_PARAMS.last_year,
    )
