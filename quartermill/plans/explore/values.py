"""Profile raw input values and show how the cleaning functions parse them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, trim

from quartermill.functions import files, numbers
from quartermill.functions.columns import let
from quartermill.functions.jsontext import normal_form
from quartermill.functions.links import decode_entities, hrefs
from quartermill.plans.ingest.files import extract_file_links
from quartermill.plans.ingest.queries import read_landing_manifest
from quartermill.sources import documents
from quartermill.sources.inputs import read_input


def trimmed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw series ID with its trimmed value."""
    value_counts_df = _count_raw_values(
        read_input(spark, data_dir, "series_rows"), "series_id"
    )
    return value_counts_df.withColumn("series_id", trim("written"))


def parsed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw year with its parsed integer, or null if parsing fails."""
    value_counts_df = _count_raw_values(
        read_input(spark, data_dir, "series_rows"), "year"
    )
    return value_counts_df.withColumn("year", numbers.to_int(col("written")))


def parsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw series value with its parsed double, or null if parsing fails."""
    value_counts_df = _count_raw_values(
        read_input(spark, data_dir, "series_rows"), "value"
    )
    return value_counts_df.withColumn("value", numbers.to_double(col("written")))


def parsed_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw population from the API with its parsed long, or null if parsing fails."""
    responses_df = documents.filter_valid_responses(
        read_input(spark, data_dir, "api_responses")
    )
    records_df = responses_df.select(explode("records").alias("record"))
    value_counts_df = _count_raw_values(
        records_df.select(documents.main_fields(col("record"))["value"].alias("value")),
        "value",
    )
    return value_counts_df.withColumn("population", numbers.to_long(col("written")))


def link_basenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link and its basename from the listing pages, whether or not it points to a source file."""
    pages_df = read_input(spark, data_dir, "listing_pages").dropna(subset="html")
    links_df = pages_df.select(
        "url", explode(decode_entities(hrefs(col("html")))).alias("href")
    )
    return links_df.withColumn("name", files.basename(col("href")))


def server_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed files whose names start with the file server's prefix."""
    return read_landing_manifest(spark, data_dir).where(
        col("name").startswith(files.LISTED_PREFIX)
    )


def transfer_list(
    spark: SparkSession, data_dir: str, landing_path: str = "landing"
) -> DataFrame:
    """Return the source URL and landing path of each listed file, for use by a copy tool."""
    links_df = extract_file_links(read_input(spark, data_dir, "listing_pages"))
    target_path = files.join_path(lit(landing_path), col("name"))
    return links_df.select("file_url", target_path.alias("landing_path")).distinct()


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each API response, using 0 if it has no record array."""
    record_count = coalesce(
        let(normal_form(col("body")), documents.record_count), lit(0)
    )
    return read_input(spark, data_dir, "api_responses").select(
        "response_id", record_count.alias("record_count")
    )


def files_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the landed file count and total bytes for each of the two sources."""
    grouped_by_source = read_landing_manifest(spark, data_dir).groupBy(
        files.source_label(col("name")).alias("source")
    )
    return grouped_by_source.agg(
        count("*").alias("file_count"), F.sum("size").alias("total_bytes")
    )


def file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each landed file in bytes, KB and MB."""
    size_columns = {
        "size_kb": files.bytes_to_unit(col("size"), files.KB),
        "size_mb": files.bytes_to_unit(col("size"), files.MB),
    }
    return read_landing_manifest(spark, data_dir).withColumns(size_columns)


def _count_raw_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("written")).agg(count("*").alias("row_count"))
