"""A table-backed file mirror that detects changes by content hash rather than by size.

Rewriting all contents to update a few files would cost as much as the initial load. Instead, each merge
writes only the changed contents to a new generation partition, then updates a narrow index that maps each
file name to its generation. Readers use the ``file_mirror`` view, which always reflects the current index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, when

from quartermill.sources.scratch import stage
from quartermill.sources.warehouse import Table, View, Warehouse

CONTENTS = Table(
    "file_contents",
    "Every content that a mirrored file has had",
    partition_by="generation",
)
INDEX = Table(
    "file_index", "Size, digest and generation of every mirrored file's current content"
)
MIRROR = View(
    "file_mirror",
    "The latest fetched content of every source file",
    query="SELECT name, content FROM {contents} LEFT SEMI JOIN {index} USING (name, generation)",
    tables={"contents": CONTENTS, "index": INDEX},
)


def with_digests(files: DataFrame) -> DataFrame:
    """Return ``name``, ``content``, ``size`` and ``sha256`` for files with non-null content."""
    return files.where(col("content").isNotNull()).select(
        "name",
        "content",
        octet_length("content").cast("bigint").alias("size"),
        sha2("content", 256).alias("sha256"),
    )


def compare_contents(fetched: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify each fetched file as new, unchanged, edited (same size, different content) or resized.

    Both inputs come from ``with_digests``, so the join shuffles digests rather than file contents.
    """
    landed = existing.select(
        "name", col("size").alias("landed_bytes"), col("sha256").alias("landed_sha256")
    )
    remote = fetched.select("name", col("size").alias("remote_bytes"), "sha256")
    change = (
        when(col("landed_bytes").isNull(), "new")
        .when(col("sha256") == col("landed_sha256"), "unchanged")
        .when(col("remote_bytes") == col("landed_bytes"), "edited")
        .otherwise("resized")
    )
    return remote.join(landed, "name", "left").select(
        "name", change.alias("change"), "remote_bytes", "landed_bytes"
    )


def apply_changes(warehouse: Warehouse, remote: DataFrame) -> DataFrame:
    """Upsert new and changed files. Rows with null content are failed downloads and are ignored.

    Returns every mirrored file with its ``action`` (added, replaced or kept), ``size`` and ``sha256``.
    """
    fetched = with_digests(remote)
    if warehouse.exists(INDEX):
        previous = warehouse.read(INDEX)
        changes = stage(
            compare_contents(fetched, previous).where(col("change") != "unchanged"),
            "changes",
        )
        generation = (previous.agg(F.max("generation")).first()[0] or 0) + 1
        index = _write_generation(
            warehouse, fetched.join(changes, "name", "left_semi"), generation
        )
    else:
        index = _write_generation(warehouse, fetched, 1)
        previous = index.limit(0)

    old_digest = col("previous_sha256")
    action = (
        when(old_digest.isNull(), "added")
        .when(old_digest != col("sha256"), "replaced")
        .otherwise("kept")
    )
    compared = index.join(
        previous.select("name", col("sha256").alias("previous_sha256")), "name", "left"
    )
    return compared.select("name", action.alias("action"), "size", "sha256")


def _write_generation(
    warehouse: Warehouse, files: DataFrame, generation: int
) -> DataFrame:
    # An interrupted merge may have left orphaned rows in this partition; no index entry references them.
    versioned = files.withColumn("generation", lit(generation))
    contents = warehouse.replace_partitions(CONTENTS, versioned, clear=[generation])
    index = warehouse.upsert(
        INDEX, contents.where(col("generation") == generation).drop("content"), ["name"]
    )
    warehouse.define(MIRROR)
    return index
