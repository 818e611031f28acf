"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Keys with more rows than this threshold are split across tasks. The setting does not affect results.
HOT_KEY_ROWS_SETTING = "spark.quartermill.heavyKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_BROADCAST_BYTES = 32 * 2**20


def find_hot_keys(rows: DataFrame, keys: Sequence[str], limit: int) -> list[int]:
    """Return hashes of up to ``limit`` of the most frequent keys above the threshold, estimated from a sample."""
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
    )
    hot_keys_df = counts_df.where(col("count") > threshold * fraction).orderBy(
        desc("count")
    )
    return [row.key for row in hot_keys_df.take(limit)]


def is_hot_key(keys: Sequence[str], hot_key_hashes: Sequence[int]) -> Column:
    """Check whether a row's key hash is among those returned by ``find_hot_keys``."""
    return xxhash64(*keys).isin(list(hot_key_hashes))


def split_by_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key group fits in one task and those with hot keys."""
    is_hot = is_hot_key(
        keys, find_hot_keys(rows, keys, 2 * get_initial_partitions(rows.sparkSession))
    )
    return rows.where(~is_hot), rows.where(is_hot)


def skew_join(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left, inner, semi or anti equi-join that tolerates skew on any ``fact_df`` key, including null.

    A dimension within the session's broadcast threshold is broadcast, so the fact table is not shuffled.
    A larger one uses a shuffle join with the hot keys salted: their fact rows are spread across all
    tasks and only their dimension rows are replicated. Adaptive query execution handles any remaining skew.
    Join keys must have the same types on both sides.
    """
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    # Any key outside the top 2 * num_partitions has less than half the rows of an average partition.
    hot_key_hashes = (
        []
        if fits_broadcast_by_estimate(dim_df)
        else find_hot_keys(fact_df, keys, 2 * num_partitions)
    )
    if not hot_key_hashes:
        return fact_df.join(dim_df, list(keys), how)
    is_hot = is_hot_key(keys, hot_key_hashes)
    # Salting by partition id also spreads exact duplicates and, unlike a random salt, is stable across retries.
    salt = when(is_hot, pmod(spark_partition_id(), lit(num_partitions))).otherwise(0)
    exploded_salt = explode(
        sequence(lit(0), when(is_hot, num_partitions - 1).otherwise(0))
    )
    salted_df = fact_df.withColumn("_salt", salt)
    return salted_df.join(
        dim_df.withColumn("_salt", exploded_salt), [*keys, "_salt"], how
    ).drop("_salt")


def skew_join_with_size_check(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join ``dim_df`` if its measured size allows, otherwise fall back to ``skew_join``.

    Measuring takes an extra scan, so the dimension should be cheap to read twice.
    """
    if fits_broadcast_by_measurement(dim_df):
        return fact_df.join(broadcast(dim_df), list(keys), how)
    return skew_join(fact_df, dim_df, keys, how)


def fits_broadcast_by_measurement(rows: DataFrame) -> bool:
    """Check whether broadcast joins are enabled and the measured size of ``rows`` is at most 32 MB."""
    if _get_broadcast_threshold(rows.sparkSession) < 0:
        return False
    fixed_width_types = {"boolean", "int", "bigint", "double"}
    string_sizes = (
        octet_length(rows[name].cast("string"))
        for name, dtype in rows.dtypes
        if dtype not in fixed_width_types
    )
    row_bytes = sum(
        (coalesce(size, lit(0)) for size in string_sizes),
        lit(8 + 8 * len(rows.columns)),
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= _BROADCAST_BYTES


def fits_broadcast_by_estimate(rows: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``rows`` is within its auto-broadcast join threshold."""
    return estimate_size_bytes(rows) <= _get_broadcast_threshold(rows.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_initial_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, which ``tune_task_size`` increases with input size."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes, without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
