"""Cluster a table by key so that key lookups can skip most of its files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, xxhash64

from quartermill.sources.warehouse import Table, Warehouse


def cluster(
    warehouse: Warehouse, table: Table, cluster_columns: Sequence[str], max_files: int
) -> DataFrame:
    """Rewrite an unpartitioned table as at most ``max_files`` sorted files, each covering a contiguous key range.

    Range boundaries are sampled quantiles, so row counts are roughly equal, but a key is never split across files.
    Extend ``cluster_columns`` if one key is too large for a file. The table is swapped once all files are written.
    """
    partitioned_df = warehouse.read(table).repartitionByRange(
        max_files, *cluster_columns
    )
    return warehouse.replace(
        table, partitioned_df.sortWithinPartitions(*cluster_columns)
    )


def get_file_key_ranges(
    clustered_df: DataFrame, cluster_columns: Sequence[str]
) -> DataFrame:
    """Return the first key, last key and ``row_count`` of each file in a clustered table, numbered in key order."""
    key = struct(*cluster_columns)
    # Min and max on structs require a sort, so shrink its input: one row per key, with the long file path hashed.
    key_counts_df = clustered_df.groupBy(
        xxhash64("_metadata.file_path").alias("_file"), *cluster_columns
    ).agg(count("*").alias("_rows"))
    file_stats_df = key_counts_df.groupBy("_file").agg(
        F.min(key).alias("first"),
        F.max(key).alias("last"),
        F.sum("_rows").alias("row_count"),
    )
    key_bounds = (
        col(bound)[name].alias(f"{bound}_{name}")
        for bound in ("first", "last")
        for name in cluster_columns
    )
    return file_stats_df.select(
        row_number().over(Window.orderBy("first")).alias("file_no"),
        *key_bounds,
        "row_count",
    )
