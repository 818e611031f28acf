"""Column expressions for file names, paths and sizes."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, concat, lit, substring_index, when

# File naming conventions of the two sources.
LISTED_PREFIX = "pr."
DATA_FILE_GLOB = "pr.data.*"
API_DOCUMENT_GLOB = "population*.json"

KB = 1024
MB = 1024 * KB


def matches(name: Column, pattern: str) -> Column:
    """Check whether a name matches a case-sensitive glob pattern. Only the ``*`` wildcard is supported."""
    escaped = pattern.replace("\\", "\\\\").replace("%", r"\%").replace("_", r"\_")
    return name.like(escaped.replace("*", "%"))


def basename(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has none. Null is treated as empty."""
    return substring_index(coalesce(path, lit("")), "/", -1)


def join_path(base_path: Column, name: Column) -> Column:
    """Append a name to a directory path or URL, with or without a trailing slash."""
    return concat(base_path, when(base_path.endswith("/"), "").otherwise("/"), name)


def source_label(name: Column) -> Column:
    """Return the source label used to report a landed file."""
    return when(matches(name, API_DOCUMENT_GLOB), "Population").otherwise("BLS")


def bytes_to_unit(size_bytes: Column, unit: int) -> Column:
    """Convert bytes to ``KB`` or ``MB``, rounded half-even to two decimal places."""
    return bround(size_bytes / unit, 2)
