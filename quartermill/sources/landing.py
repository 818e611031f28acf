"""Access to the landing folder, a flat directory of source files and the only state ingestion and refresh share.

Spark cannot write files with specific names, and its file listing skips empty and hidden files and is
held in a single process. Files are therefore listed, read and written on executors using PyArrow
filesystems. The folder can be on a shared mount, HDFS, S3, GCS or Azure.
"""

import math
import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from quartermill.functions.files import KB, MB, basename, matches
from quartermill.session import limited_sizes
from quartermill.sources import filesystem
from quartermill.sources.filesystem import get_arrow_filesystem
from quartermill.sources.scratch import new_scratch_path, stage

# Characters that are percent-encoded in stored file names because they are invalid in paths or are glob syntax.
_ESCAPED_CHARS = "%/:\0*?[]{}\\"

# Prefix for in-progress writes. It cannot collide with an escaped file name.
_TEMP_FILE_PREFIX = ".%unfinished-"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BATCH_FILES = 10_000
# Files are read and written one at a time, so larger batches would only waste worker memory.
_BATCH_BYTES = 2 * MB
_LISTING_TASKS = 32
_TASK_BYTES = 128 * MB
# Estimated cost of opening a file, expressed in bytes read.
_OPEN_BYTES = 256 * KB
_WRITE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}


class LandingFolder:
    """A landing folder at ``path``. It must already exist, so a mistyped path is not treated as an empty source.

    Data files larger than ``split_bytes`` are read in multiple splits, which does not affect the result.
    """

    def __init__(self, spark: SparkSession, path: str, split_bytes: int = 16 * MB):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.split_bytes = split_bytes
        if not filesystem.exists(spark, self.path):
            raise FileNotFoundError(f"there is no landing folder at {self.path}")

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "LandingFolder":
        """Return the landing folder at ``path``, creating it if needed."""
        filesystem.make_folder(spark, path)
        return cls(spark, path)

    @classmethod
    def restore(
        cls, snapshot_df: DataFrame, path: str | None = None
    ) -> "LandingFolder":
        """Write a snapshot of ``name`` and ``content`` rows as files in ``path`` (default: a new scratch folder)."""
        spark = snapshot_df.sparkSession
        landing = cls.create(spark, path or new_scratch_path(spark, "landing"))
        with limited_sizes(spark, _WRITE_SETTINGS):
            error = landing._receipts(snapshot_df).agg(F.max("error")).first()[0]
        if error:
            raise OSError(f"cannot restore {landing.path}: {error}")
        return landing

    def manifest(self, pattern: str = "*") -> DataFrame:
        """List the ``name`` and ``size`` of files currently matching ``pattern``, including empty and hidden files.

        The result is materialized, so later writes cannot change it and Spark knows its size before a broadcast.
        On a mounted folder, multiple tasks scan the file names and each looks up the sizes for its own shard.
        On other filesystems, Arrow returns names and sizes in a single call.
        """
        num_shards = (
            min(self.spark.sparkContext.defaultParallelism, _LISTING_TASKS)
            if self.path.startswith("file:")
            else 1
        )
        shards_df = self.spark.range(num_shards, numPartitions=num_shards)
        files_df = shards_df.mapInArrow(
            partial(_list_files, self.path, num_shards), "name string, size bigint"
        )
        return stage(
            files_df.withColumn("name", _unescape_name()).where(
                matches(col("name"), pattern)
            ),
            "manifest",
        )

    def with_sizes(self, names: DataFrame) -> DataFrame:
        """Add ``landed_size`` for each ``name`` without listing the folder. Missing files get null."""
        return names.mapInArrow(
            partial(_find_sizes, self.path),
            f"{names.schema.toDDL()}, landed_size bigint",
        )

    def files(self, pattern: str) -> DataFrame:
        """Return the ``name`` and ``content`` of files matching ``pattern``."""
        return self.read(self.manifest(pattern))

    def stream(self, pattern: str, max_files_per_trigger: int = 100_000) -> DataFrame:
        """Return a streaming DataFrame with the ``name`` and ``size`` of new non-empty files.

        Each file appears in only one micro-batch, but callers should deduplicate within it: Spark returns
        duplicates for a batch if an external tool has written a file whose name looks like a glob.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        # The default maxFileAge ignores files more than a week older than the newest file.
        reader = reader.options(
            pathGlobFilter=pattern,
            maxFilesPerTrigger=max_files_per_trigger,
            maxFileAge="36500d",
        )
        name = _unescape_name(basename(col("path")))
        return reader.load(self.path).select(
            name.alias("name"), col("length").alias("size")
        )

    def read(self, files_df: DataFrame, missing_ok: bool = False) -> DataFrame:
        """Return the ``name`` and ``content`` of the given files. With ``missing_ok``, unreadable files get null."""
        size = col("size") if "size" in files_df.columns else lit(0)
        return self.read_parts(
            files_df.select("name", size.alias("length")), _read_all_bytes, missing_ok
        ).drop("length")

    def read_parts(
        self,
        parts_df: DataFrame,
        read_fn: Callable[..., bytes],
        missing_ok: bool = False,
    ) -> DataFrame:
        """Add a ``content`` column by calling ``read_fn`` with each open file and its row as a dict.

        ``parts_df`` must have a ``name`` and an expected ``length``, which determines the number of partitions.
        """
        estimated_bytes = (
            parts_df.agg(F.sum(col("length") + _OPEN_BYTES)).first()[0] or 0
        )
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(estimated_bytes / _TASK_BYTES),
        )
        read_batches = partial(
            _read_files, self.path, partial(_read_file, read_fn, missing_ok)
        )
        return parts_df.repartition(num_partitions).mapInArrow(
            read_batches, f"{parts_df.schema.toDDL()}, content binary"
        )

    def write(self, files_df: DataFrame) -> DataFrame:
        """Write each row's ``content`` to the file ``name`` and return ``name``, ``size`` and ``error``.

        Each file is written atomically, so failed or retried tasks are safe.
        A failed write keeps the existing content, is reported in ``error``, and does not block other files.
        """
        with limited_sizes(files_df.sparkSession, _WRITE_SETTINGS):
            return stage(self._receipts(files_df), "receipts")

    def _receipts(self, files_df: DataFrame) -> DataFrame:
        write_batches = partial(_write_files, self.path)
        return files_df.select("name", "content").mapInArrow(
            write_batches, "name string, size bigint, error string"
        )


def _unescape_name(escaped_name: Column | str = "name") -> Column:
    """Decode ``_ESCAPED_CHARS`` in a file name, preserving plus signs and any other percent signs."""
    hex_codes = "|".join(f"{ord(char):02X}" for char in _ESCAPED_CHARS)
    return url_decode(
        replace(
            regexp_replace(escaped_name, f"%(?!{hex_codes})", "%25"),
            lit("+"),
            lit("%2B"),
        )
    )


def _resolve_file_path(arrow_fs: fs.FileSystem, folder: str, name: str) -> str:
    """Return the escaped path for ``name``, or the literal path if an external tool wrote the file unescaped."""
    escaped_name = "".join(
        quote(char, safe="") if char in _ESCAPED_CHARS else char for char in name
    )
    may_be_literal = escaped_name != name and "/" not in name and "\0" not in name
    is_literal = may_be_literal and arrow_fs.get_file_info(f"{folder}/{name}").is_file
    return f"{folder}/{name if is_literal else escaped_name}"


def _list_files(
    path: str, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        files = (
            file
            for file in _list_file_shard(path, shard, num_shards)
            if not file[0].startswith(_TEMP_FILE_PREFIX)
        )
        while chunk := list(islice(files, _BATCH_FILES)):
            yield pa.record_batch(list(zip(*chunk)), names=["name", "size"])


def _list_file_shard(
    path: str, shard: int, num_shards: int
) -> Iterator[tuple[str, int]]:
    arrow_fs, folder = get_arrow_filesystem(path)
    if isinstance(arrow_fs, fs.LocalFileSystem):
        shard_paths = (
            entry.path
            for entry in os.scandir(folder)
            if zlib.crc32(os.fsencode(entry.name)) % num_shards == shard
        )
        entries = map(arrow_fs.get_file_info, shard_paths)
    else:
        entries = arrow_fs.get_file_info(fs.FileSelector(folder))
    return ((entry.base_name, entry.size) for entry in entries if entry.is_file)


def _find_sizes(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, folder = get_arrow_filesystem(path)

    def get_file_size(name: str) -> int | None:
        try:
            return arrow_fs.get_file_info(
                _resolve_file_path(arrow_fs, folder, name)
            ).size
        except OSError:
            # Writing to this name will also fail, so the error is reported there.
            return None

    for batch in batches:
        yield batch.append_column(
            "landed_size",
            pa.array(map(get_file_size, batch["name"].to_pylist()), pa.int64()),
        )


def _read_files(
    path: str, read_fn: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, folder = get_arrow_filesystem(path)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, part in enumerate(batch.to_pylist(), start=1):
            contents.append(read_fn(arrow_fs, folder, part))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes > _BATCH_BYTES or end == batch.num_rows:
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _read_file(
    read_fn: Callable,
    missing_ok: bool,
    arrow_fs: fs.FileSystem,
    folder: str,
    part: dict,
) -> bytes | None:
    try:
        with arrow_fs.open_input_file(
            _resolve_file_path(arrow_fs, folder, part["name"])
        ) as file:
            return read_fn(file, part)
    except OSError:
        if missing_ok:
            return None
        raise


def _read_all_bytes(file: pa.NativeFile, _: dict) -> bytes:
    return file.read()


def _write_files(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    arrow_fs, folder = get_arrow_filesystem(path)
    for batch in batches:
        names = batch["name"].to_pylist()
        sizes = []
        errors = []
        for name, content in zip(
            names, (item.as_buffer() for item in batch["content"])
        ):
            sizes.append(content.size)
            errors.append(_write_file(arrow_fs, folder, name, content))
        arrays = [
            pa.array(names, batch["name"].type),
            pa.array(sizes, pa.int64()),
            pa.array(errors, pa.string()),
        ]
        yield pa.record_batch(arrays, names=["name", "size", "error"])


def _write_file(
    arrow_fs: fs.FileSystem, folder: str, name: str, content: pa.Buffer
) -> str | None:
    if name in ("", ".", ".."):
        return f"{name!r} is not a file name"
    temp_path = f"{folder}/{_TEMP_FILE_PREFIX}{uuid4().hex}"
    try:
        with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        arrow_fs.move(temp_path, _resolve_file_path(arrow_fs, folder, name))
    except OSError as error:
        if arrow_fs.get_file_info(temp_path).is_file:
            arrow_fs.delete_file(temp_path)
        return str(error)
    return None
