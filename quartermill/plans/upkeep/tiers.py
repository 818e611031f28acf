"""Hot and cold tiers of clean rows, partitioned by year so recent years can be reloaded and old ones archived."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from quartermill.plans.layers import silver
from quartermill.plans.layers.bronze import SERIES_COLUMNS
from quartermill.sources.inputs import LINE_KEY
from quartermill.sources.warehouse import Table, Warehouse

HOT = Table(
    "series_by_year",
    "Clean series rows that everyday queries read",
    silver.CLEAN,
    partition_by="year",
)
COLD = Table(
    "series_archive",
    "Clean series rows of archived years",
    silver.CLEAN,
    partition_by="year",
)


def load(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    """Overwrite all of ``HOT`` with the clean rows."""
    return warehouse.replace(HOT, _rebalance_by_year(clean_df))


def reload_from(
    warehouse: Warehouse, clean_df: DataFrame, first_year: int
) -> DataFrame:
    """Overwrite all partitions from ``first_year`` onward. Earlier years are neither read nor written."""
    recent_years = [
        year for year in warehouse.partitions(HOT) if int(year) >= first_year
    ]
    return warehouse.replace_partitions(
        HOT,
        _rebalance_by_year(clean_df.where(col("year") >= first_year)),
        clear=recent_years,
    )


def archive_before(
    warehouse: Warehouse, first_hot_year: int, archive: Warehouse | None = None
) -> None:
    """Move years before ``first_hot_year`` from ``HOT`` to ``COLD``, optionally in a warehouse on cheaper storage.

    Rows are deleted from the hot table only after they are written to the cold table. They are upserted on
    ``LINE_KEY``, so retries are idempotent and previously archived rows are preserved.
    """
    old_years = [
        year for year in warehouse.partitions(HOT) if int(year) < first_hot_year
    ]
    hot_df = warehouse.read(HOT)
    (archive or warehouse).upsert(
        COLD, hot_df.where(col("year") < first_hot_year), LINE_KEY
    )
    warehouse.replace_partitions(HOT, hot_df.limit(0), clear=old_years)


def summarize_by_year(df: DataFrame) -> DataFrame:
    """Return the row count, distinct series count and latest arrival time for each year."""
    return df.groupBy("year").agg(
        count("*").alias("row_count"),
        count_distinct("series_id").alias("series_count"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def summarize_tier(df: DataFrame, tier: str) -> DataFrame:
    """Return a single row with the tier's row count, distinct series count and year range."""
    return df.agg(
        lit(tier).alias("tier"),
        count("*").alias("row_count"),
        count_distinct("series_id").alias("series_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def _rebalance_by_year(clean_df: DataFrame) -> DataFrame:
    # Rebalancing coalesces a small year into one file and splits a large year across many tasks.
    return clean_df.select(*SERIES_COLUMNS, *LINE_KEY, "arrived_at").hint(
        "rebalance", "year"
    )
