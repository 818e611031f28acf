"""Data quality checks on series deliveries. They run on raw rows so that malformed rows are counted too."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    expr,
    lit,
    shiftright,
    spark_partition_id,
    trim,
    when,
    xxhash64,
)

from quartermill.functions.times import whole_hours
from quartermill.operators.ordered import OrderedGroups
from quartermill.operators.relational import top_per_group
from quartermill.operators.rules import any_rule_violated
from quartermill.plans.layers import bronze, silver
from quartermill.sources.inputs import LINE_KEY


def with_rule_outcomes(raw: DataFrame) -> DataFrame:
    """Return typed rows with the flags ``lacks_key`` (missing raw key) and ``is_dropped`` (fails a silver rule)."""
    typed_df = silver.typed_series(
        raw.withColumn("lacks_key", any_rule_violated(bronze.SERIES_RULES))
    )
    return typed_df.withColumn("is_dropped", any_rule_violated(silver.SERIES_RULES))


def compute_quality_alerts(raw: DataFrame, warn_percent: int = 5) -> DataFrame:
    """Assign each delivery a ``verdict``: fail on a missing key, warn if too many rows would be dropped, else pass."""
    counts = (
        with_rule_outcomes(raw)
        .groupBy("delivery_id")
        .agg(
            count("*").alias("row_count"),
            count_if("lacks_key").alias("key_violations"),
            count_if("is_dropped").alias("dropped"),
        )
    )
    exceeds_threshold = col("dropped") * 100 > col("row_count") * warn_percent
    verdict = (
        when(col("key_violations") > 0, "fail")
        .when(exceeds_threshold, "warn")
        .otherwise("pass")
    )
    return counts.withColumn("verdict", verdict)


def compute_freshness(
    raw: DataFrame, stale_hours: int = 120 * 24, now: Column | None = None
) -> DataFrame:
    """Compute each file's idle time and maximum arrival delay. ``now`` defaults to the latest arrival overall."""
    if now is None:
        now = raw.agg(F.max("arrived_at")).scalar()
    file_stats = raw.groupBy("file_name").agg(
        count_distinct("delivery_id").alias("delivery_count"),
        F.max("published_at").alias("last_published_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.max(col("arrived_at") - col("published_at")).alias("worst_delay"),
    )
    hour_cols = {
        "idle_hours": whole_hours(now - col("last_arrived_at")),
        "worst_delay_hours": whole_hours(col("worst_delay")),
    }
    return (
        file_stats.withColumns(hour_cols)
        .drop("worst_delay")
        .withColumn("stale", col("idle_hours") > stale_hours)
    )


def count_delivery_lines(raw: DataFrame) -> DataFrame:
    """Return the distinct line count and publication time for each delivery of each file."""
    # Line numbers are dense, so pack them into 64-bit bitmaps to reduce shuffle size.
    bitmaps = raw.groupBy("file_name", "delivery_id", shiftright("line_no", 6)).agg(
        bit_or(expr("shiftleft(1L, line_no & 63)")).alias("lines"),
        F.min("published_at").alias("published_at"),
    )
    return bitmaps.groupBy("file_name", "delivery_id").agg(
        F.sum(bit_count("lines")).alias("line_count"),
        F.min("published_at").alias("published_at"),
    )


def detect_volume_drops(raw: DataFrame, lookback: int = 4) -> DataFrame:
    """Flag deliveries with less than half the minimum line count of the file's previous ``lookback`` deliveries.

    The baseline requires at least two prior deliveries, because the first one is a full historical load.
    """
    deliveries = OrderedGroups.of_large(
        count_delivery_lines(raw), ["file_name"], ["published_at", "delivery_id"]
    )
    baseline = when(array_size("earlier") >= 2, array_min("earlier"))
    is_sudden_drop = coalesce(col("line_count") * 2 < baseline, lit(False))
    return (
        deliveries.with_recent(lookback, earlier=col("line_count"))
        .rows()
        .select(
            "file_name",
            "delivery_id",
            "line_count",
            baseline.alias("baseline"),
            is_sudden_drop.alias("sudden_drop"),
        )
    )


def find_dominant_series(raw: DataFrame, share_threshold: float = 0.0035) -> DataFrame:
    """Return the series that account for more than ``share_threshold`` of all rows with a non-null id.

    The counts are exact. A sketch would save nothing here: each task already shuffles one count per series.
    """
    non_null_df = raw.where(col("series_id").isNotNull())
    counts = non_null_df.groupBy(trim("series_id").alias("series_id")).agg(
        count("*").alias("row_estimate")
    )
    counts_with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("row_estimate")).scalar()
    )
    return counts_with_total.where(
        col("row_estimate") > col("total_rows") * share_threshold
    )


def sample_lines(raw: DataFrame, lines_per_file: int = 20, seed: int = 0) -> DataFrame:
    """Return a deterministic random sample of each file's distinct lines by taking the smallest hashes."""
    lines = raw.select(*LINE_KEY, "file_name", "series_id", "year", "period", "value")
    sort_keys = [xxhash64(lit(seed), *LINE_KEY), *LINE_KEY]
    # Take the smallest hashes within each partition first, so only those candidates need deduplicating.
    partition_window = Window.partitionBy("file_name", "task").orderBy(*sort_keys)
    ranked_df = lines.withColumn("task", spark_partition_id()).withColumn(
        "place", dense_rank().over(partition_window)
    )
    candidates = (
        ranked_df.where(col("place") <= lines_per_file)
        .select(*lines.columns)
        .distinct()
    )
    return top_per_group(candidates, ["file_name"], sort_keys, lines_per_file).drop(
        "place"
    )
