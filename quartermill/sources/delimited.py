"""Reader for tab-separated Latin-1 files that parses each file using its own header.

Spark's CSV reader applies the first file's header to all files, which silently misaligns the values of
a file with reordered columns. Files are therefore first parsed into *lines* that include their header:

- ``file_name``;
- ``header``: the column names from the file's first non-blank line, stripped of whitespace;
- ``line_no``: monotonically increasing within a file, but not necessarily consecutive;
- ``fields``: the line split on tabs. Blank lines are skipped.

Each file also has exactly one placeholder row with null ``fields``, so files without data still appear.

Landed files are read in chunks: byte ranges aligned to line boundaries, each prefixed with the file's header.
A small file is a single chunk, so files of all sizes go through the same parser.
"""

import io
import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    split,
    substring_index,
    transform,
    when,
)

from quartermill.functions.columns import let, evaluate_once
from quartermill.functions.text import (
    WHITE_SPACE,
    decode_latin1,
    is_blank,
    starts_with_printable_ascii,
    strip,
)
from quartermill.sources.landing import LandingFolder
from quartermill.sources.scratch import stage

LINE_COLUMNS = ("file_name", "header", "line_no", "fields")

_NON_WHITESPACE_BYTE = re.compile(f"[^{WHITE_SPACE}]".encode())


def parse_raw_header(content: Column) -> Column:
    """Return a file's untrimmed column names, or an empty array if the file is blank."""
    return let(substring_index(_decode_content(content), "\n", 1), _header_fields)


def parse_header(content: Column) -> Column:
    """Return a file's column names, stripped of whitespace."""
    return transform(parse_raw_header(content), strip)


def has_duplicate_columns(header: Column) -> Column:
    """Return whether the header has duplicate column names, which make lookup by name ambiguous."""
    return array_size(array_distinct(header)) < array_size(header)


def parse_lines(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse files (``name``, ``content``) into lines without a shuffle, passing through the ``keep`` columns."""
    return _explode_chunks(_split_files(files, keep).withColumn("offset", lit(0)), keep)


def parse_lines_in_chunks(
    files: DataFrame, keep: Sequence[str] = (), lines_per_piece: int = 20_000
) -> DataFrame:
    """Like ``parse_lines``, but stage the files in chunks first so that large files are parsed in parallel."""
    offsets = sequence(lit(0), array_size("lines") - 1, lit(lines_per_piece))
    chunks = (
        _split_files(files, keep)
        .withColumn("offset", explode(offsets))
        .withColumn("lines", F.slice("lines", col("offset") + 1, lines_per_piece + 1))
        .repartition("file_name", *keep, "offset")
    )
    return _explode_chunks(stage(chunks, "pieces"), keep)


def read_lines(landing: LandingFolder, pattern: str) -> DataFrame:
    """Read lines from the landed files that match ``pattern``."""
    return read_manifest_lines(landing, landing.manifest(pattern))


def read_manifest_lines(landing: LandingFolder, manifest: DataFrame) -> DataFrame:
    """Read lines from the landed files in a manifest (``name``, ``size``). Large files are split across tasks."""
    chunk_size = lit(max(landing.split_bytes, 1)).cast("bigint")
    offsets = explode(sequence(lit(0), greatest(col("size") - 1, lit(0)), chunk_size))
    ranges = manifest.select("name", "size", offsets.alias("offset"))
    ranges = ranges.withColumn("length", least(chunk_size, col("size") - col("offset")))
    return _explode_chunks(
        _split_files(landing.read_parts(ranges, _read_chunk), ["offset"]), ()
    )


def with_fields(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a string column per ``{column: header name}``, null where the field is empty, missing or not in the header."""

    def extract_field(name: str) -> Column:
        # A SQL expression needs only one JVM call per column, which matters when there are thousands.
        return expr(
            f"nullif(get(fields, int(array_position(header, string(x'{name.encode().hex()}'))) - 1), '')"
        )

    return lines.withColumns(
        {column: extract_field(name) for column, name in columns.items()}
    )


def is_data_line() -> Column:
    """Return whether a row is a data line rather than its file's placeholder row."""
    return col("fields").isNotNull()


def _split_files(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    lines = evaluate_once(lines=split(_decode_content(col("content")), "\n"))
    header = transform(let(get("lines", 0), _header_fields), strip)
    return files.select(col("name").alias("file_name"), *keep, lines).withColumn(
        "header", header
    )


def _explode_chunks(chunks: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode chunks into lines. A chunk's first line is not data: it is the header or overlaps the previous chunk."""
    passthrough_columns = ["file_name", *keep, "header"]
    is_data = col("position") > 0
    line_no = col("offset").cast("bigint") + col("position")
    fields = when(is_data, _split_fields(col("line")))
    return (
        chunks.select(
            *passthrough_columns,
            "offset",
            posexplode("lines").alias("position", "line"),
        )
        .where(when(is_data, ~is_blank(col("line"))).otherwise(col("offset") == 0))
        .select(*passthrough_columns, line_no.alias("line_no"), fields.alias("fields"))
    )


def _read_chunk(file: pa.NativeFile, piece: dict) -> bytes:
    """Read the header, followed by the data lines that start within the chunk's byte range."""
    start = piece["offset"]
    end = piece["offset"] + piece["length"]
    if piece["length"] == piece["size"]:
        return file.read()
    if file.size() != piece["size"]:
        raise OSError(f"{piece['name']} was replaced while its pieces were being read")
    reader = io.BufferedReader(file)
    header = next(filter(_NON_WHITESPACE_BYTE.search, reader), b"")
    if reader.tell() < start:
        reader.seek(start - 1)
        reader.readline()
    if reader.tell() >= end:
        return header
    return header + reader.read(end - 1 - reader.tell()) + reader.readline()


def _decode_content(content: Column) -> Column:
    """Decode the file as Latin-1 and drop any blank lines before the header."""

    def strip_leading_blank_lines(text: Column) -> Column:
        return when(starts_with_printable_ascii(text), text).otherwise(
            regexp_replace(text, rf"\A[{WHITE_SPACE}]*\n", "")
        )

    return let(decode_latin1(content), strip_leading_blank_lines)


def _header_fields(line: Column) -> Column:
    return when(is_blank(line), array().cast("array<string>")).otherwise(
        _split_fields(line)
    )


def _split_fields(line: Column) -> Column:
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return split(line_without_cr, "\t")
