"""Builders for small input tables. All content, including the malformed parts, is synthetic test data."""

import itertools
import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermill.plans.revisions.current import usable_rows
from quartermill.sources.inputs import SCHEMAS
from quartermill.sources.scratch import stage

HEADER = "series_id   \tyear\tperiod\t   value\tfootnote_codes"

_counter = itertools.count(2)


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def row(
    series_id,
    year,
    period,
    value,
    published="2024-01-01",
    arrived=None,
    delivery=1,
    **fields,
) -> dict:
    """Build a raw series row. Each row gets a unique ``line_no`` unless one is given."""
    string_fields = {
        "series_id": series_id,
        "year": year,
        "period": period,
        "value": value,
    }
    return {
        **{
            name: None if raw_value is None else str(raw_value)
            for name, raw_value in string_fields.items()
        },
        "file_name": "pr.data.made-up",
        "delivery_id": delivery,
        "line_no": next(_counter),
        "published_at": parse_timestamp(published),
        "arrived_at": parse_timestamp(arrived or published),
        **fields,
    }


def make_population_record(area_code, date, value, fetched="2025-01-01") -> dict:
    return {
        "area_code": area_code,
        "date": date,
        "value": value,
        "fetched_at": parse_timestamp(fetched),
    }


def response(
    response_id,
    body,
    fetched="2025-01-01",
    name="population.json",
    status=200,
    **fields,
) -> dict:
    metadata = {
        "response_id": response_id,
        "name": name,
        "area_code": "XX",
        "page": 1,
        "fetched_at": parse_timestamp(fetched),
    }
    return {**metadata, "status": status, "body": body, **fields}


def document(*records: tuple, **metadata) -> str:
    return json.dumps(
        [
            metadata,
            [
                {"area_code": "XX", "date": date, "value": value}
                for date, value in records
            ],
        ]
    )


def make_data_file(*lines: str, header: str = HEADER, end: str = "\n") -> bytes:
    return "".join(line + end for line in (header, *lines)).encode("latin-1")


def page(url: str, *names: str) -> dict:
    return {
        "url": url,
        "html": "".join(f'<a href="/d/{name}">x</a>' for name in names),
        "fetched_at": parse_timestamp("2025-01-01"),
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def label(quarter: int) -> tuple[int, str]:
    return quarter // 4, f"Q0{quarter % 4 + 1}"


def make_usable_df(
    spark: SparkSession,
    panel: dict[str, dict[int, float]],
    extra_rows: Iterable[dict] = (),
) -> DataFrame:
    """Build a DataFrame of usable rows from ``{series_id: {quarter index: value}}`` and any extra raw rows."""
    rows = [
        row(name, *label(quarter), value)
        for name, series in panel.items()
        for quarter, value in series.items()
    ]
    return stage(usable_rows(table(spark, "series_rows", [*rows, *extra_rows])), "test")


def write_part_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Add a Parquet part file to an input table's directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), table_dir / f"part-{next(_counter)}.parquet"
    )


def put(folder: Path, files: dict[str, bytes | str]) -> None:
    for name, content in files.items():
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def contents(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


def failing(df: DataFrame, condition: str) -> DataFrame:
    """Return ``df`` with a task failure injected on any row that matches ``condition``."""
    return df.where(
        when(expr(condition), raise_error("made-up crash").isNull()).otherwise(True)
    )
