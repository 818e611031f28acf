"""Column expressions shared by the corpus operators."""

from collections.abc import Collection, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the letters A-Z. Pure ASCII input uses Spark's much faster ``lower``."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def array_constant(json_items: Iterable[str], item_type: DataType) -> Column:
    """Build a constant array from JSON values in one JVM call, where ``lit`` would need one per item."""
    return from_json(lit(f"[{','.join(json_items)}]"), ArrayType(item_type))


def pack_row(
    df: DataFrame, exclude: Collection[str] = (), **columns: Column
) -> DataFrame:
    """Pack the input columns not in ``exclude`` into a ``row`` struct and select ``columns`` alongside it.

    Operators can then use temporary columns without name collisions and restore the input with ``row.*``.
    """
    row_fields = (
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in exclude
    )
    return df.select(
        struct(*row_fields).alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )
