"""Inventory reports built from a file manifest with ``name`` and ``size`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from quartermill.functions.files import KB, MB, bytes_to_unit, source_label
from quartermill.operators.ordered import OrderedGroups


def build_inventory(manifest_df: DataFrame) -> DataFrame:
    """List the files with their size and source, sorted by name and numbered from 1."""
    ordered_files = OrderedGroups.of_large(
        manifest_df.withColumn("folder", lit(0)), ["folder"], ["name"]
    )
    numbered_df = ordered_files.with_position("file_no").rows()
    size_kb = bytes_to_unit(col("size"), KB)
    source = source_label(col("name"))
    return numbered_df.select(
        "file_no", "name", "size", size_kb.alias("size_kb"), source.alias("source")
    ).orderBy("name")


def summarize_manifest(manifest_df: DataFrame) -> DataFrame:
    """Return a single row with the file count and total size."""
    total_bytes = coalesce(F.sum("size"), lit(0))
    return manifest_df.agg(
        count("*").alias("file_count"),
        total_bytes.alias("total_bytes"),
        bytes_to_unit(total_bytes, MB).alias("total_mb"),
    )
