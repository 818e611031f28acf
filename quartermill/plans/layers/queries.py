"""Bronze, silver and gold jobs that run against a directory of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quartermill.functions.files import DATA_FILE_GLOB, API_DOCUMENT_GLOB, matches
from quartermill.functions.times import before
from quartermill.operators.relational import union_all
from quartermill.operators.rules import Rules, RuleViolation, expect_or_drop
from quartermill.plans.ingest.files import sync_files
from quartermill.plans.layers import bronze, gold, metrics, refresh, silver, statements
from quartermill.plans.layers.gold import DEFAULT_PARAMS, ReportParams
from quartermill.plans.layers.publishing import publish_or_fail
from quartermill.session import run_concurrently
from quartermill.sources import delimited, documents
from quartermill.sources.inputs import read_input, restore_landing
from quartermill.sources.landing import LandingFolder
from quartermill.sources.scratch import create_small_dataframe, stage
from quartermill.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned series rows from all deliveries without writing them."""
    return silver.clean_series(read_input(spark, data_dir, "series_rows"))


def clean_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned population records from all fetches without writing them."""
    return silver.clean_population(read_input(spark, data_dir, "population_rows"))


def bronze_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed series files as is, rejecting any file with missing required fields."""
    stored = bronze.load_series(
        Warehouse.scratch(spark), restore_landing(spark, data_dir)
    )
    return stored.select("file_name", *bronze.SERIES_COLUMNS)


def bronze_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed population records, rejecting documents that are malformed or missing required fields."""
    stored = bronze.load_population(
        Warehouse.scratch(spark), restore_landing(spark, data_dir)
    )
    return stored.select("file_name", *bronze.POPULATION_COLUMNS)


def silver_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the raw series rows, and store those that pass the drop rules."""
    return silver.store_series(
        Warehouse.scratch(spark), read_input(spark, data_dir, "series_rows")
    )


def silver_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw population records, and store those that pass the drop rules."""
    return silver.store_population(
        Warehouse.scratch(spark), read_input(spark, data_dir, "population_rows")
    )


def quarantine_series_rows(
    spark: SparkSession, data_dir: str, rules: Rules = silver.QUARANTINE_RULES
) -> DataFrame:
    """Quarantine invalid rows with their source file, line and violated rules."""
    raw = read_input(spark, data_dir, "series_rows")
    return silver.store_with_quarantine(Warehouse.scratch(spark), raw, rules).drop(
        "footnote_codes"
    )


def gold_range_stats(
    spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Store the mean and sample standard deviation of population over the reporting years."""
    return gold.store_range_stats(
        Warehouse.scratch(spark), clean_population(spark, data_dir), params
    )


def gold_best_year(
    spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Store each series' year with the largest sum of quarterly values."""
    return gold.store_best_years(
        Warehouse.scratch(spark), clean_series(spark, data_dir), params
    )


def gold_series_population(
    spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Join the selected series and period to population, store the result and return it sorted by year."""
    cleaned = clean_series(spark, data_dir), clean_population(spark, data_dir)
    return gold.sort_by_year(
        gold.store_series_population(Warehouse.scratch(spark), *cleaned, params)
    )


def sql_range_stats(
    spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute population statistics over the year range using Spark SQL."""
    return _run_statement(spark, data_dir, statements.RANGE_STATS, params)


def sql_best_year(
    spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute each series' best year using Spark SQL."""
    return _run_statement(spark, data_dir, statements.BEST_YEAR, params)


def sql_series_population(
    spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Join the selected series to population using Spark SQL."""
    return _run_statement(spark, data_dir, statements.SERIES_POPULATION, params)


def refresh_all(
    spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_PARAMS
) -> DataFrame:
    """Rebuild all seven tables from the landed files and return their row counts."""
    warehouse = Warehouse.scratch(spark)
    return refresh.refresh(
        spark,
        restore_landing(spark, data_dir).path,
        warehouse.schema,
        warehouse.root,
        params,
    )


def refresh_or_abort(
    spark: SparkSession, data_dir: str, first_run: str = "2025-10-01"
) -> DataFrame:
    """Run strict refreshes on earlier valid files, all files, then all valid files, and report which runs abort."""
    warehouse = Warehouse.scratch(spark)
    files = read_input(spark, data_dir, "landed_files")
    lines = delimited.parse_lines(files.where(matches(col("name"), DATA_FILE_GLOB)))
    records = documents.read_records(
        files.where(matches(col("name"), API_DOCUMENT_GLOB))
    )
    reports = bronze.validate_series_files(lines), bronze.validate_documents(records)
    states = stage(
        union_all(report.select("file_name", "state") for report in reports), "states"
    )
    valid_files = bronze.exclude_rejected_files(
        files.withColumn("file_name", col("name")), states
    )
    batches = [valid_files.where(before("landed_at", first_run)), files, valid_files]
    outcomes = [
        row
        for run_no, batch in enumerate(batches, 1)
        for row in _run_strict_refresh(warehouse, run_no, batch)
    ]
    schema = "run_no int, table_name string, outcome string, row_count bigint, unsound_files bigint"
    return create_small_dataframe(spark, outcomes, schema)


def sync_then_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job: sync the listed files, then rebuild the series tables from the landing folder."""
    landing = restore_landing(spark, data_dir)
    sync_files(
        landing,
        read_input(spark, data_dir, "listing_pages"),
        read_input(spark, data_dir, "remote_files"),
    )
    return refresh.RefreshRun(Warehouse.scratch(spark), landing).series()


def refresh_materialized(
    spark: SparkSession, data_dir: str, first_run: str = "2025-01-01"
) -> DataFrame:
    """Store the best years as of an earlier run, recompute them from all rows, and return both for comparison."""
    warehouse = Warehouse.scratch(spark)
    series = clean_series(spark, data_dir)
    gold.store_best_years(warehouse, series.where(before("arrived_at", first_run)))
    return gold.refresh_best_years(warehouse, series)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the loaded rows, and count tables and rows per layer."""
    raw = read_input(spark, data_dir, "series_rows"), read_input(
        spark, data_dir, "population_rows"
    )
    return refresh.summarize_by_layer(
        refresh.rebuild_from_raw(Warehouse.scratch(spark), *raw)
    )


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each of the two fail rules and six drop rules."""
    series = metrics.compute_series_metrics(read_input(spark, data_dir, "series_rows"))
    return series.unionByName(
        metrics.compute_population_metrics(
            read_input(spark, data_dir, "population_rows")
        )
    )


def expect_or_fail(
    spark: SparkSession, data_dir: str, first_run: str = "2025-07-01"
) -> DataFrame:
    """Update each bronze table with its earlier valid rows, then with all rows, and report which updates abort."""
    warehouse = Warehouse.scratch(spark)

    def update_twice(
        table: Table, source: str, timestamp_col: str, rules: Rules
    ) -> DataFrame:
        df = read_input(spark, data_dir, source)
        valid_df = expect_or_drop(df.where(before(timestamp_col, first_run)), rules)
        return _try_publish(warehouse, table, 1, valid_df, rules).unionByName(
            _try_publish(warehouse, table, 2, df, rules)
        )

    outcomes = run_concurrently(
        spark,
        lambda: update_twice(
            bronze.SERIES, "series_rows", "arrived_at", bronze.SERIES_RULES
        ),
        lambda: update_twice(
            bronze.POPULATION, "population_rows", "fetched_at", bronze.POPULATION_RULES
        ),
    )
    return union_all(outcomes)


def _run_strict_refresh(
    warehouse: Warehouse, run_no: int, files: DataFrame
) -> list[tuple]:
    try:
        refresh.RefreshRun(
            warehouse, LandingFolder.restore(files), strict=True
        ).everything()
        outcome, rejected_counts = "published", {}
    except refresh.RefreshAbortedError as error:
        log.warning("run %d: %s", run_no, error)
        outcome, rejected_counts = "aborted", error.unsound_files
    counts = {
        table.name: warehouse.read(table).count() if warehouse.exists(table) else 0
        for table in refresh.TABLES
    }
    return [
        (run_no, name, outcome, count, rejected_counts.get(name, 0))
        for name, count in counts.items()
    ]


def _try_publish(
    warehouse: Warehouse, table: Table, update_no: int, df: DataFrame, rules: Rules
) -> DataFrame:
    try:
        publish_or_fail(warehouse, table, df, rules)
        outcome = "published"
    except RuleViolation as violation:
        log.warning("update %d of %s aborted: %s", update_no, table.name, violation)
        outcome = "aborted"
    return warehouse.read(table).agg(
        lit(table.name).alias("table_name"),
        lit(update_no).alias("update_no"),
        lit(outcome).alias("outcome"),
        F.count("*").alias("rows_after"),
    )


def _run_statement(
    spark: SparkSession, data_dir: str, statement: str, params: ReportParams
) -> DataFrame:
    clean_series(spark, data_dir).createOrReplaceTempView(statements.SERIES_VIEW)
    clean_population(spark, data_dir).createOrReplaceTempView(
        statements.POPULATION_VIEW
    )
    return statements.run(spark, statement, params)
