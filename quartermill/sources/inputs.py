"""Input table schemas and readers. Each table is a file or folder named ``<name>.parquet`` in the data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from quartermill.functions.files import MB
from quartermill.operators.skew import estimate_size_bytes
from quartermill.session import is_task_sizing_enabled, tune_task_size
from quartermill.sources.landing import LandingFolder
from quartermill.sources.scratch import stage

SCHEMAS = {
    # Lines of delivered data files, split into fields but not cleaned.
    "series_rows": """
        series_id string, year string, period string, value string, footnote_codes string,
        file_name string, delivery_id bigint, line_no int,
        published_at timestamp_ntz, arrived_at timestamp_ntz""",
    # The source's series catalog, one row per series.
    "series_catalog": """
        series_id string, area_code string, sector_code string, measure_code string,
        duration_code string, seasonal string, title string""",
    # Population API records, parsed but not cleaned. `date` holds a year.
    "population_rows": """
        area_code string, date string, value bigint,
        country struct<id: string, value: string>, indicator struct<id: string, value: string>,
        obs_status string, fetched_at timestamp_ntz""",
    # The file server's directory listings. `html` is null if the fetch failed.
    "listing_pages": "url string, html string, fetched_at timestamp_ntz",
    # File server responses. `size` is null if the size request failed; `content` is null if the download failed.
    "remote_files": "name string, size bigint, content binary, modified_at timestamp_ntz",
    # A snapshot of the landing folder.
    "landed_files": "name string, content binary, landed_at timestamp_ntz",
    # One row per population API call. `name` is the destination file in the landing folder.
    "api_responses": """
        response_id bigint, name string, area_code string, page int,
        fetched_at timestamp_ntz, status int, body string""",
    # The source's code lists.
    "source_codes": "kind string, code string, label string",
}

# Deduplication key for series_rows: rows that match on these columns are duplicates of one delivered line.
LINE_KEY = ("delivery_id", "line_no")

# HTML pages and response bodies compress well but are expensive to parse. Tables with too few splits
# to use all cores are repartitioned by these keys; larger tables are never shuffled.
_REPARTITION_KEYS = {"listing_pages": "url", "api_responses": "response_id"}
_MIN_SPLIT_BYTES = 4 * MB

_MAX_TASK_ROWS = 2_000_000
# After ``tune_task_size``, a task reads at most 16 files regardless of the compression ratio.
_ROWS_PER_FILE = _MAX_TASK_ROWS // 16


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    if (
        name in _REPARTITION_KEYS
        and estimate_size_bytes(df) < num_cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(num_cores, _REPARTITION_KEYS[name])
    return df


def read_in_small_tasks(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``read_input``, but limit rows per task for jobs that sort or hash in memory; see ``tune_task_size``.

    Parquet row groups are not splittable, and a typical 128 MB row group holds tens of millions of series rows.
    Such tables are first staged as small files, which requires neither a sort nor a shuffle.
    """
    df = read_input(spark, data_dir, name)
    if not is_task_sizing_enabled(spark):
        return df
    # Set the final split size before counting the rows per task.
    tune_task_size(spark, estimate_size_bytes(df))
    row_count, max_partition_rows = _count_rows(df)
    tune_task_size(spark, row_count=row_count)
    return (
        stage(df, name, rows_per_file=_ROWS_PER_FILE)
        if max_partition_rows > _MAX_TASK_ROWS
        else df
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob so that a single file also matches; a plain path would have to be a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def restore_landing(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Restore the landing snapshot to a scratch folder that a job can modify."""
    return LandingFolder.restore(read_input(spark, data_dir, "landed_files"))


def _count_rows(df: DataFrame) -> tuple[int, int]:
    """Return the total and maximum per-partition row counts. Reads only Parquet footers, not column data."""
    total_rows, max_rows = (
        df.select()
        .groupBy(spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    return total_rows or 0, max_rows or 0
