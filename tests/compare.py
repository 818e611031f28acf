"""Helpers for comparing a DataFrame with a DuckDB result or a list of expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    actual_rows = sorted(rows_of(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            _close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), (left, right)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    actual = df.toArrow()
    expected = query_duckdb(data_dir, sql)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_rows_equal(actual, rows_of(expected))


def _close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so floating-point error cannot reorder rows that have a key."""
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    floats = [(i, value) for i, value in enumerate(row) if isinstance(value, float)]
    return exact_values, [
        (i, math.isnan(value), 0 if math.isnan(value) else round(value, 7))
        for i, value in floats
    ]
