"""Inspect the landing folder and the warehouse without applying validation rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from quartermill.functions.files import DATA_FILE_GLOB, API_DOCUMENT_GLOB
from quartermill.functions.text import strip
from quartermill.plans.layers import bronze
from quartermill.sources import delimited, documents
from quartermill.sources.inputs import read_input, restore_landing
from quartermill.sources.warehouse import Table, Warehouse

CATALOG = Table(
    "series_catalog", "The source's list of series", bronze.TABLE_PROPERTIES
)


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data lines of all landed series files, including files that bronze would reject."""
    lines_df = delimited.read_lines(
        restore_landing(spark, data_dir), DATA_FILE_GLOB
    ).where(delimited.is_data_line())
    return bronze.with_series_columns(lines_df).select(
        "file_name", *bronze.SERIES_COLUMNS
    )


def scan_json_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all landed documents, including rejected ones, as JSON strings (null for non-objects)."""
    records_df = documents.read_records(
        restore_landing(spark, data_dir).files(API_DOCUMENT_GLOB)
    )
    return records_df.dropna(subset="record_no").select(
        "file_name", "record_no", "record"
    )


def scan_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name and size of each file in the landing folder without opening it."""
    return restore_landing(spark, data_dir).manifest()


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw column name in the landed series files to its normalized name."""
    files_df = restore_landing(spark, data_dir).files(DATA_FILE_GLOB)
    headers_df = files_df.select(
        explode(delimited.parse_raw_header(col("content"))).alias("written")
    )
    return headers_df.groupBy("written").agg(
        strip(col("written")).alias("column_name"), count("*").alias("uses")
    )


def sink_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw population records to a table and return its catalog metadata and row count."""
    warehouse = Warehouse.scratch(spark)
    table_df = warehouse.replace(
        bronze.POPULATION, read_input(spark, data_dir, "population_rows")
    )
    metadata = {
        "table_name": bronze.POPULATION.name,
        "comment": warehouse.comment(bronze.POPULATION),
    }
    metadata |= {
        key: warehouse.properties(bronze.POPULATION)[key]
        for key in bronze.TABLE_PROPERTIES
    }
    return table_df.agg(
        *(lit(value).alias(name) for name, value in metadata.items()),
        count("*").alias("row_count")
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the series catalog to a table and read it back by name, as a downstream job would."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(CATALOG, read_input(spark, data_dir, "series_catalog"))
    return spark.read.table(warehouse.name_of(CATALOG))
