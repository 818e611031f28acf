"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import re
import tempfile
from collections.abc import Iterable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quartermill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/quartermill-{label}-{uuid4().hex}"


def stage(df: DataFrame, label: str, rows_per_file: int | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the scratch folder and read it back.

    This truncates the lineage, makes the result resilient to executor loss, and gives Spark size
    statistics for choosing between a broadcast and a shuffle.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows, using Arrow to avoid a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)
