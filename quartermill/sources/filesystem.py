"""Folder operations for any Hadoop-compatible file system, using the session's Hadoop configuration."""

import re
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    if not hadoop_fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create folder {path}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders, or an empty list if the path does not exist."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in hadoop_fs.listStatus(hadoop_path)
        if entry.isDirectory()
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``, relative to ``folder``, using a single glob call."""
    hadoop_fs, hadoop_path = _resolve(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + f"/{pattern}"
    )
    paths = (
        entry.getPath().toString() for entry in hadoop_fs.globStatus(hadoop_path) or ()
    )
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def is_empty(spark: SparkSession, folder: str) -> bool:
    hadoop_fs, hadoop_path = _resolve(spark, folder)
    return len(hadoop_fs.listStatus(hadoop_path)) == 0


def get_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and a path within it. For executors, which have no session."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
