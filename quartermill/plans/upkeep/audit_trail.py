"""Audit trail of raw rows partitioned by arrival month, with compaction of the small files from frequent loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    length,
    pmod,
    trunc,
    xxhash64,
    zeroifnull,
)

from quartermill.functions.files import MB
from quartermill.plans.layers import bronze
from quartermill.sources.scratch import create_small_dataframe
from quartermill.sources.warehouse import Table, Warehouse

AUDIT_TRAIL = Table(
    "series_audit_trail",
    "Every raw series row as it arrived",
    bronze.TABLE_PROPERTIES,
    "arrival_month",
)


def append(warehouse: Warehouse, raw_df: DataFrame, load_id: str) -> DataFrame:
    """Append a load without shuffling, keeping invalid and duplicate rows. A retry overwrites the earlier attempt."""
    month = trunc(col("arrived_at").cast("date"), "month")
    return warehouse.append(
        AUDIT_TRAIL, raw_df.withColumn("arrival_month", month), load_id
    )


def compact(warehouse: Warehouse, target_file_bytes: int = 128 * MB) -> DataFrame:
    """Rewrite the monthly partitions that would fit in fewer files of about ``target_file_bytes``.

    A partition switches to its new files once they are fully written. Returns ``files_before`` per month.
    """
    audit_df = warehouse.read(AUDIT_TRAIL)
    files_df = audit_df.select(
        "arrival_month", _file_id(), "_metadata.file_size"
    ).distinct()
    file_counts = (
        files_df.groupBy("arrival_month")
        .agg(count("*"), ceil(F.sum("file_size") / target_file_bytes))
        .collect()
    )
    plan_df = create_small_dataframe(
        warehouse.spark,
        file_counts,
        "arrival_month date, files_before bigint, files_wanted bigint",
    )

    compaction_targets = {
        month: target_count
        for month, current_count, target_count in file_counts
        if target_count < current_count
    }
    if compaction_targets:
        # Assign each input file whole to one of its month's output files, spreading large months across tasks.
        compacted_df = (
            audit_df.where(col("arrival_month").isin(list(compaction_targets)))
            .select("*", _file_id())
            .join(plan_df, "arrival_month")
            .select(
                *audit_df.columns, pmod("file_id", "files_wanted").alias("new_file")
            )
            .repartition(sum(compaction_targets.values()), "arrival_month", "new_file")
        )
        warehouse.replace_partitions(AUDIT_TRAIL, compacted_df.drop("new_file"))
    return plan_df.drop("files_wanted")


def summarize_by_month(warehouse: Warehouse) -> DataFrame:
    """Return control totals and the data file count per month, to verify that no rows were altered."""
    subtotals_df = (
        warehouse.read(AUDIT_TRAIL)
        .groupBy("arrival_month", "delivery_id", _file_id())
        .agg(
            count("*").alias("row_count"),
            F.sum(zeroifnull(length("value"))).alias("value_chars"),
        )
    )
    return subtotals_df.groupBy("arrival_month").agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("delivery_id").alias("delivery_count"),
        F.sum("value_chars").alias("value_chars"),
        count_distinct("file_id").alias("file_count"),
    )


def _file_id() -> Column:
    return xxhash64("_metadata.file_name").alias("file_id")
