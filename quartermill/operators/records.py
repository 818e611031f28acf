"""Parse JSON records into typed columns, using a schema inferred from all records."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_sort,
    col,
    collect_set,
    from_json,
    get,
    inline,
    lit,
    pandas_udf,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quartermill.functions.columns import evaluate_once, sanitize_column_name
from quartermill.functions.jsontext import shape_of

# Array element types are not inferred: elements are kept as strings.
_COLUMN_TYPES = {
    "array": ArrayType(StringType()),
    "boolean": BooleanType(),
    "long": LongType(),
    "double": DoubleType(),
}
_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    bool: "boolean",
    int: "long",
    float: "double",
    str: "string",
}


def count_field_types(records_df: DataFrame) -> DataFrame:
    """Count the occurrences of each type per field in a ``record`` column of normalised JSON objects.

    Returns ``path`` (the field's key path), ``kind`` (its type, null for a JSON null) and ``records``
    (the count). Records are grouped by shape first, so Python only traverses the few distinct shapes.
    """

    @pandas_udf("array<struct<path: array<string>, kind: string>>")
    def extract_fields(shapes: pd.Series) -> pd.Series:
        return shapes.map(lambda shape: list(_walk_fields(json.loads(shape), [])))

    shape_counts_df = records_df.groupBy(shape_of(col("record")).alias("shape")).count()
    fields_df = shape_counts_df.select(inline(extract_fields("shape")), "count")
    return fields_df.groupBy("path", "kind").agg(F.sum("count").alias("records"))


def infer_types(type_counts_df: DataFrame, field: Column) -> DataFrame:
    """Return the ``inferred_type`` and non-null count (``filled``) per ``field`` of ``count_field_types`` output.

    A mix of longs and doubles widens to double. Any other mix, or an all-null field, falls back to string.
    """
    types = array_sort(collect_set("kind"))
    inferred_type = when(array_size(types) == 1, get(types, 0)).when(
        types == lit(["double", "long"]), "double"
    )
    return type_counts_df.groupBy(field.alias("field")).agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        F.sum(when(col("kind").isNotNull(), col("records")).otherwise(0)).alias(
            "filled"
        ),
    )


def infer_record_schema(
    type_counts_df: DataFrame, omit: Collection[str] = ()
) -> StructType:
    """Build a schema from ``count_field_types`` output, excluding the top-level fields in ``omit``."""
    fields = infer_types(type_counts_df, col("path")).collect()
    children = defaultdict(list)
    for row in sorted(fields):
        children[tuple(row.field[:-1])].append((tuple(row.field), row.inferred_type))

    def build_struct(path: tuple[str, ...]) -> StructType:
        return StructType(
            [
                StructField(child[-1], resolve_type(child, type_name))
                for child, type_name in children[path]
            ]
        )

    def resolve_type(path: tuple[str, ...], type_name: str) -> DataType:
        # Parquet cannot store a struct without fields, so an always-empty struct falls back to string.
        return (
            build_struct(path)
            if type_name == "struct" and children[path]
            else _COLUMN_TYPES.get(type_name, StringType())
        )

    return StructType([field for field in build_struct(()) if field.name not in omit])


def expand_records(
    records_df: DataFrame, schema: StructType, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` followed by one column per field of ``record``, named by ``sanitize_column_name``."""
    if not schema.fields:
        return records_df.select(*keep_cols)
    parsed = from_json("record", schema).cast(_sanitize_field_names(schema, keep_cols))
    return records_df.select(*keep_cols, evaluate_once(_parsed=parsed)).select(
        *keep_cols, "_parsed.*"
    )


def _sanitize_field_names(dtype: DataType, reserved: Collection[str] = ()) -> DataType:
    if not isinstance(dtype, StructType):
        return dtype
    return StructType(
        [
            StructField(
                sanitize_column_name(f.name, reserved),
                _sanitize_field_names(f.dataType),
            )
            for f in dtype
        ]
    )


def _walk_fields(obj: dict, path: list[str]) -> Iterator[dict]:
    for key, value in obj.items():
        type_name = _TYPE_NAMES.get(type(value))
        if type_name == "long" and not -(2**63) <= value < 2**63:
            type_name = "double"
        yield {"path": [*path, key], "kind": type_name}
        if type_name == "struct":
            yield from _walk_fields(value, [*path, key])
