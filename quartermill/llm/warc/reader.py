"""Reading an archive's files, as its manifest lists them, with all lengths and digests checked."""

import io
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from quartermill.functions.files import MB
from quartermill.llm.warc.records import parse_records
from quartermill.llm.warc.writer import read_manifest
from quartermill.operators.skew import skew_join
from quartermill.sources.filesystem import get_arrow_filesystem, qualify_path

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "uri": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_BATCH_BYTES = 4 * MB
_BATCH_ROWS = 4096


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's response and revisit records, streaming each file within a single task.

    A revisit has a null ``payload``, and its ``original_id`` is the response's ``record_id``. ``payload_digest``
    is an unprefixed base32 SHA-1. Files not in the manifest are ignored; a missing or corrupt file fails the read.
    """
    files = read_manifest(spark, folder).select("file", "records")
    read_partition = partial(_read_files, qualify_path(spark, folder))
    return files.repartition(max(1, files.count())).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response.

    Adds ``refers_to``, the original's page id, which is null for responses.
    ``records`` is scanned several times, so select only the required columns and materialize it first.
    """
    responses = records.where(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = skew_join(
        records.where(col("record_type") == "revisit").drop(*columns),
        originals,
        ["original_id"],
    )
    return responses.unionByName(revisits, allowMissingColumns=True)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, root = get_arrow_filesystem(folder)
    rows, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for row in _read_file(arrow_fs, root, entry["file"], entry["records"]):
            rows.append(row)
            buffered_bytes += len(row["payload"] or b"")
            if buffered_bytes > _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(
    arrow_fs: fs.FileSystem, root: str, name: str, expected_count: int
) -> Iterator[dict]:
    record_count = 0
    try:
        with arrow_fs.open_input_stream(f"{root}/{name}", compression="gzip") as stream:
            for headers, payload in parse_records(io.BufferedReader(stream, MB)):
                if headers["WARC-Type"] == "warcinfo":
                    continue
                record_count += 1
                yield {
                    "page_id": (
                        int(headers["WARC-Page-ID"])
                        if "WARC-Page-ID" in headers
                        else None
                    ),
                    "uri": headers["WARC-Target-URI"],
                    "record_type": headers["WARC-Type"],
                    "record_id": headers["WARC-Record-ID"],
                    "original_id": headers.get("WARC-Refers-To"),
                    "payload_digest": headers["WARC-Payload-Digest"].removeprefix(
                        "sha1:"
                    ),
                    "payload": payload,
                    "file": name,
                }
    except (OSError, ValueError) as error:
        raise OSError(f"cannot read {name}: {error}") from error
    if record_count != expected_count:
        raise OSError(
            f"{name} has {record_count} pages, but the manifest lists {expected_count}"
        )
