"""Append-only streaming jobs for bronze file ingestion, silver cleaning and population enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from quartermill.functions.files import DATA_FILE_GLOB
from quartermill.operators.relational import upsert
from quartermill.plans.analytics.population import with_area_population
from quartermill.plans.layers import bronze, gold, silver
from quartermill.sources import delimited
from quartermill.sources.batches import BatchedTable
from quartermill.sources.inputs import LINE_KEY
from quartermill.sources.landing import LandingFolder
from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Warehouse
from quartermill.streaming.runner import materialize_batch, start

RAW_ROWS = BatchedTable(
    "streamed_bronze_series",
    "Lines of series files, loaded as the files land",
    bronze.TABLE_PROPERTIES,
)
RAW_FILES = BatchedTable(
    "streamed_series_files", "Which streamed files were loaded or refused"
)
CLEAN_ROWS = BatchedTable(
    "streamed_silver_series",
    "Clean series rows, each delivered line once",
    silver.CLEAN,
)
ENRICHED = BatchedTable(
    "streamed_series_population",
    "Observations with their area's population",
    gold.ANSWER,
)


def start_file_load(
    warehouse: Warehouse,
    landing: LandingFolder,
    pattern: str = DATA_FILE_GLOB,
    every: str | None = None,
) -> StreamingQuery:
    """Load each series file into ``RAW_ROWS`` once, on arrival. Rejected files do not stop the stream."""

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        series_load = bronze.prepare_series_load(
            delimited.read_manifest_lines(
                landing, materialize_batch(files_df.distinct())
            )
        )
        RAW_FILES.add(warehouse, series_load.report, batch_id)
        RAW_ROWS.add(warehouse, series_load.rows, batch_id)

    # By default, Spark would run one listing task per new file and pack only 32 files into each scan partition.
    listing_parallelism = 4 * warehouse.spark.sparkContext.defaultParallelism
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }
    return start(
        warehouse,
        RAW_ROWS,
        landing.stream(pattern),
        process_batch,
        every=every,
        settings=small_file_conf,
    )


def get_file_states(
    warehouse: Warehouse, landing: LandingFolder, pattern: str = DATA_FILE_GLOB
) -> DataFrame:
    """Return ``file_name``, ``state`` and ``row_count`` for each file processed by ``start_file_load``.

    Spark's file source skips empty files. They have no rows to load, so they are reported as loaded.
    """
    columns = ["file_name", "state", "row_count"]
    empty_files_df = (
        landing.manifest(pattern)
        .where(col("size") == 0)
        .select("name", lit("loaded"), "size")
        .toDF(*columns)
    )
    if not warehouse.exists(RAW_FILES):
        return empty_files_df
    return upsert(
        empty_files_df, RAW_FILES.read(warehouse).select(*columns), ["file_name"]
    )


def start_cleaning(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append cleaned rows to ``CLEAN_ROWS``, dropping duplicate lines regardless of how late they arrive.

    Tracking every line in the state store would duplicate the table. Instead, each micro-batch is anti-joined
    against existing rows from the same deliveries. Parquet statistics skip files outside its ``delivery_id`` range.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.distinct()
        if warehouse.exists(CLEAN_ROWS):
            deliveries_df = stage(
                batch_df.select("delivery_id").distinct(), "deliveries"
            )
            in_range = col("delivery_id").between(
                *deliveries_df.agg(F.min("delivery_id"), F.max("delivery_id")).first()
            )
            existing_df = CLEAN_ROWS.read(warehouse, before=batch_id).where(in_range)
            deduped_df = deduped_df.join(
                existing_df.join(deliveries_df, "delivery_id", "left_semi"),
                list(LINE_KEY),
                "left_anti",
            )
        CLEAN_ROWS.add(warehouse, deduped_df, batch_id)

    clean_df = silver.clean_series(raw).select(*LINE_KEY, *bronze.SERIES_COLUMNS)
    return start(warehouse, CLEAN_ROWS, clean_df, process_batch, every=every)


def start_enrichment(
    warehouse: Warehouse,
    raw: DataFrame,
    catalog: DataFrame,
    figures: DataFrame,
    period: str = "Q01",
    every: str | None = None,
) -> StreamingQuery:
    """Enrich cleaned rows for ``period`` with population by area and year, and append them to ``ENRICHED``."""
    figures = stage(figures, "figures")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ENRICHED.add(
            warehouse, with_area_population(batch_df, catalog, figures), batch_id
        )

    series_df = silver.clean_series(raw).where(col("period") == period)
    series_df = series_df.select(
        "delivery_id", "series_id", "year", col("value").alias("productivity_value")
    )
    return start(warehouse, ENRICHED, series_df, process_batch, every=every)
