"""As-of join: match each row to the latest history record at or before the row's time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from quartermill.operators.skew import skew_join
from quartermill.sources.scratch import stage


def as_of_join(
    df: DataFrame, history: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add the value columns of ``history`` as of each row's time, or nulls if no record applies.

    ``history`` must have one row per key and time. Intended for coarse-grained times such as years. Only the
    distinct keys and times of ``df`` are unioned with the history, so a key may have any number of rows and
    the join never fans out.
    """
    df = stage(df, "as-of")
    join_keys = [*keys, time_col]
    values = struct(*(name for name in history.columns if name not in join_keys))
    timeline = history.select(*join_keys, values.alias("_entry")).unionByName(
        df.select(*join_keys).distinct(), allowMissingColumns=True
    )
    is_lookup_row = col("_entry").isNull()
    window = Window.partitionBy(*keys).orderBy(time_col, is_lookup_row)
    forward_filled = timeline.withColumn(
        "_known", last("_entry", ignorenulls=True).over(window)
    ).where(is_lookup_row)
    return skew_join(df, forward_filled.select(*join_keys, "_known.*"), join_keys)
