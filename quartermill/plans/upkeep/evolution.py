"""Schema evolution for a raw table, adding columns as they appear in source files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from quartermill.plans.layers import bronze
from quartermill.sources import delimited
from quartermill.sources.landing import LandingFolder
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

ROWS = Table(
    "evolving_series",
    "Raw series rows with every column that any file has had",
    bronze.TABLE_PROPERTIES,
)
FILES = Table(
    "evolving_series_files",
    "The header and outcome of every file offered to evolving_series",
)


def append_files(
    warehouse: Warehouse, landing: LandingFolder, manifest_df: DataFrame, load_id: str
) -> list[str]:
    """Append the valid files from a manifest that includes ``landed_at``, and return the new column names.

    Existing rows are not rewritten and read as null in the new columns. A retry overwrites the earlier attempt.
    """
    manifest_df = stage(manifest_df, "arrivals")
    load = bronze.prepare_series_load(
        delimited.read_manifest_lines(landing, manifest_df)
    )
    landing_times_df = manifest_df.select(col("name").alias("file_name"), "landed_at")
    existing_columns = (
        set(warehouse.read(ROWS).columns) if warehouse.exists(ROWS) else set()
    )
    warehouse.append(ROWS, load.rows, load_id)
    warehouse.append(
        FILES, load.report.join(landing_times_df, "file_name", "left"), load_id
    )

    new_columns = [
        name
        for name in bronze.column_names(load.report)
        if bronze.to_column_name(name) not in existing_columns
    ]
    if new_columns:
        log.log(
            logging.WARNING if existing_columns else logging.INFO,
            "%s has new columns: %s",
            ROWS.name,
            new_columns,
        )
    return new_columns


def compute_column_coverage(warehouse: Warehouse) -> DataFrame:
    """Return the file count, non-null row count and earliest landing time for each header column."""
    report_df = warehouse.read(FILES)
    header_columns_df = report_df.where(col("state") == "loaded").select(
        explode("header").alias("column_name"), "landed_at"
    )
    file_counts_df = header_columns_df.groupBy("column_name").agg(
        count("*").alias("file_count"), F.min("landed_at").alias("first_landed_at")
    )

    count_exprs = [
        struct(
            lit(name).alias("column_name"),
            count(bronze.to_column_name(name)).alias("filled"),
        )
        for name in bronze.column_names(report_df)
    ]
    non_null_counts_df = (
        warehouse.read(ROWS)
        .agg(array(*count_exprs).alias("counts"))
        .select(inline("counts"))
    )
    return file_counts_df.join(non_null_counts_df, "column_name").select(
        "column_name", "file_count", "filled", "first_landed_at"
    )
