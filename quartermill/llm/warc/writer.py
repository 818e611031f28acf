"""A deterministic, sharded WARC writer.

Pages are range-partitioned by URL into shards of equal byte size and sorted. A task writes each shard as a
sequence of files, one gzip member per record, rolling over to a new file before exceeding the size limit.
Files are written under a temporary name and renamed on completion. Task retries are idempotent because they
write the same bytes under the same names. The archive is committed once its manifest is written.
"""

import gzip
import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from quartermill.functions.files import MB
from quartermill.llm.columns import null_to_empty
from quartermill.llm.sharding import plan_ranges
from quartermill.llm.warc.records import Capture, response_or_revisit, warcinfo
from quartermill.operators.skew import skew_join
from quartermill.sources import filesystem
from quartermill.sources.filesystem import get_arrow_filesystem
from quartermill.sources.scratch import stage

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "shard": pa.int32(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_uri": pa.string(),
        "last_uri": pa.string(),
    }
)
_CAPTURE_COLUMNS = list(Capture._fields)
_HEADER_BYTES = 512
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding and file settings for an archive. The same pages and layout produce identical files on any cluster.

    There is one shard per ``shard_bytes`` of pages, with a minimum of ``min_shards``. Files are capped at
    ``file_bytes`` after compression, unless a single page exceeds that. Identical payloads of at least
    ``revisit_bytes`` are deduplicated.
    """

    prefix: str = "pages"
    min_shards: int = 16
    shard_bytes: int = 1024 * MB
    file_bytes: int = 100 * MB
    revisit_bytes: int = 0
    compression_level: int = 4


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to an archive in ``folder`` and return its manifest.

    Among pages with identical payloads, the one with the largest (id, URL) becomes the response and the rest
    become revisits. Null HTML is treated as empty, a null or empty URL becomes ``about:blank``, null ids rank
    lowest, and rows identical in all three columns are deduplicated. A naive ``captured_at`` is treated as UTC.
    An interrupted write can be retried; a committed archive is never overwritten.
    """
    spark = pages.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    if _find_committed_manifest(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")

    payload = null_to_empty("html").cast("binary")
    pages = pages.select("url", col("page_id").cast("long"), payload.alias("payload"))
    pages = pages.withColumn("payload_sha256", sha2("payload", 256))
    index = stage(
        pages.select(*_CAPTURE_COLUMNS, length("payload").alias("size")), "captures"
    )
    n_shards = max(
        layout.min_shards,
        math.ceil((index.agg(F.sum("size")).first()[0] or 0) / layout.shard_bytes),
    )
    plan = plan_ranges(
        index,
        n_shards,
        col("size") + _HEADER_BYTES,
        col("url"),
        col("page_id"),
        tolerance=0.2,
    )

    # Each revisit marker row sorts directly before its page, which avoids shuffling the payloads for a join.
    rows = pages.unionByName(
        _find_revisits(index, layout.revisit_bytes), allowMissingColumns=True
    )
    rows = rows.withColumn("shard", plan.shard).repartitionById(n_shards, "shard")
    rows = rows.sortWithinPartitions(
        "shard", *_CAPTURE_COLUMNS, col("original").isNull()
    )

    filesystem.make_folder(spark, folder)
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    write_partition = partial(
        _write_shards, folder, layout, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    )
    rows.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA)).write.json(
        f"{folder}/manifests/{uuid4().hex}"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a committed archive: name, shard, record count, size, SHA-256 and URI range."""
    manifest_path = _find_committed_manifest(spark, folder)
    if not manifest_path:
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(manifest_path)


def _find_committed_manifest(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the manifest with a ``_SUCCESS`` marker, or None. Each attempt writes its own manifest."""
    attempts = (
        f"{folder}/manifests/{name}"
        for name in filesystem.list_subfolders(spark, f"{folder}/manifests")
    )
    return next(
        (
            attempt
            for attempt in attempts
            if filesystem.exists(spark, f"{attempt}/_SUCCESS")
        ),
        None,
    )


def _find_revisits(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the captures to write as revisits, each with the ``original`` whose payload it duplicates."""
    sort_key = struct("page_id", "url")
    payloads = index.where(col("size") >= min_bytes).groupBy("payload_sha256")
    payloads = payloads.agg(
        F.max(sort_key).alias("original"), F.count("*").alias("copies")
    )
    originals = stage(payloads.where(col("copies") > 1).drop("copies"), "originals")
    return skew_join(index.drop("size"), originals, ["payload_sha256"], "inner").where(
        sort_key != col("original")
    )


def _write_shards(
    folder: str, layout: ArchiveLayout, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(offset, _BATCH_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_ROWS)
    )
    for shard, rows in groupby(
        (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
    ):
        files = _write_rolling_files(
            folder,
            layout,
            date,
            shard,
            _iter_gzip_members(rows, date, layout.compression_level),
        )
        yield pa.RecordBatch.from_pylist(list(files), _MANIFEST_SCHEMA)


def _iter_gzip_members(
    rows: Iterator[dict], date: str, level: int
) -> Iterator[tuple[str, bytes]]:
    """Yield the URI and compressed record of each distinct capture."""
    for key, group in groupby(rows, itemgetter(*_CAPTURE_COLUMNS)):
        page, original = Capture(*key), None
        for row in group:
            if row["original"] is None:
                yield page.uri, _compress(
                    response_or_revisit(page, row["payload"], date, original), level
                )
                break
            original = page._replace(**row["original"])


def _write_rolling_files(
    folder: str,
    layout: ArchiveLayout,
    date: str,
    shard: int,
    members: Iterator[tuple[str, bytes]],
) -> Iterator[dict]:
    """Write a shard's gzip members to size-limited files and yield a manifest row for each file."""
    arrow_fs, root = get_arrow_filesystem(folder)
    names = (
        f"{layout.prefix}-{shard:06d}-{sequence:05d}.warc.gz" for sequence in count()
    )
    uri, member = next(members)
    while member:
        name = next(names)
        warcinfo_member = _compress(warcinfo(name, date), layout.compression_level)
        entry = {
            "file": name,
            "shard": shard,
            "records": 0,
            "bytes": len(warcinfo_member),
            "first_uri": uri,
        }
        digest = hashlib.sha256(warcinfo_member)
        temp_path = f"{root}/.{name}.{uuid4().hex}.open"
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=MB
        ) as stream:
            stream.write(warcinfo_member)
            while member and (
                not entry["records"]
                or entry["bytes"] + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                digest.update(member)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(member),
                    last_uri=uri,
                )
                uri, member = next(members, (None, None))
        arrow_fs.move(temp_path, f"{root}/{name}")
        yield {**entry, "sha256": digest.hexdigest()}


def _compress(record: bytes, level: int) -> bytes:
    return gzip.compress(record, level, mtime=0)
