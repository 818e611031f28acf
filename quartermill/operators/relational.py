"""Ranking, deduplicating and upserting rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank: str
) -> DataFrame:
    """Add a 1-based row number per group. Only for groups of bounded size; otherwise use ``OrderedGroups``."""
    return df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with the row number in the column named by ``rank``.

    Safe for groups of any size: Spark applies the limit within each task before the shuffle.
    """
    return add_row_number(df, keys, order_by, rank).where(col(rank) <= n)


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate to the last row per key in ascending ``order_by``. Each task shuffles only one row per key."""
    return top_per_group(
        df, keys, [desc(name) for name in order_by], rank="_place"
    ).drop("_place")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing all existing rows for each matching key."""
    return target_df.join(
        updates_df.select(*keys).distinct(), list(keys), "left_anti"
    ).unionByName(updates_df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
