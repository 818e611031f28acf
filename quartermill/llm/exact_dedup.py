"""Exact deduplication by Grace hashing.

Records are written to spill files and partitioned into buckets by content hash. A bucket that fits the
memory budget is deduplicated in one open-addressing hash table, which compares full contents, so a hash
collision cannot merge different texts. Oversized buckets are spilled again and repartitioned by a new hash.

Rehashing cannot split a group of duplicates, so duplicates are pre-aggregated before each spill into one
representative with a count. A group of any size therefore shrinks at every level until it fits.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from quartermill.functions.files import MB
from quartermill.llm.columns import null_to_empty
from quartermill.llm.survivors import select_retained_docs
from quartermill.operators.skew import skew_join_with_size_check, get_shuffle_partitions
from quartermill.sources.scratch import stage

_RECORD_COLUMNS = ["record", "doc_id", "copies", "content"]
_MERGED_SCHEMA = (
    "record long, doc_id {id}, copies long, content binary, merged_into long"
)
_RESOLVED_SCHEMA = (
    "record long, keep_record long, keep_id {id}, group_size long, text_sha256 string"
)

_RECORD_OVERHEAD = 128
# A hash table always fits this many records, whatever their size. Otherwise huge duplicates would never be merged.
_MIN_RECORDS = 8
_BUCKETS_PER_TASK = 8


def find_exact_duplicates(
    docs: DataFrame, text: Column | str = "text", bucket_bytes: int = 32 * MB
) -> DataFrame:
    """Assign each row to a duplicate group by ``text``, which may be any normalising expression.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and ``text_sha256``.
    Null text is treated as empty. Exactly one row per group is kept, even if its id is duplicated, and null
    ids rank lowest. ``bucket_bytes`` limits the size of each hash table and does not affect the result.
    """
    if bucket_bytes < _MIN_RECORDS:
        raise ValueError(f"bucket_bytes must be at least {_MIN_RECORDS}")
    records = docs.select(
        monotonically_increasing_id().alias("record"),
        "doc_id",
        lit(1).cast("long").alias("copies"),
        null_to_empty(text).cast("binary").alias("content"),
    )
    resolved = _partition(
        records.mapInArrow(_merge_batches, _format_schema(_MERGED_SCHEMA, records)),
        bucket_bytes,
        level=0,
    )
    is_kept = col("record") == col("keep_record")
    return resolved.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, text: Column | str = "text", bucket_bytes: int = 32 * MB
) -> DataFrame:
    """Return the row with the largest ``doc_id`` in each duplicate group, unchanged.

    See ``select_retained_docs`` for how null and duplicate ids are handled.
    """
    return select_retained_docs(
        docs, find_exact_duplicates(docs, text, bucket_bytes), col("kept")
    )


def _partition(merged: DataFrame, bucket_bytes: int, level: int) -> DataFrame:
    """Spill the records, resolve the buckets that fit in memory, and recurse on the oversized ones."""
    record_size = least(
        length("content") + _RECORD_OVERHEAD, lit(bucket_bytes // _MIN_RECORDS)
    )
    spilled = stage(
        merged.withColumns(
            {"hash": xxhash64(lit(level), "content"), "size": record_size}
        ),
        f"spill{level}",
    )
    records = spilled.where(col("record") == col("merged_into"))

    buckets_at_half_load = math.ceil(
        2 * (records.agg(F.sum("size")).first()[0] or 0) / bucket_bytes
    )
    num_buckets = max(
        buckets_at_half_load,
        _BUCKETS_PER_TASK * get_shuffle_partitions(spilled.sparkSession),
    )
    records = records.withColumn("bucket", pmod("hash", lit(num_buckets)))
    tables_per_bucket = records.groupBy("bucket").agg(
        ceil(F.sum("size") / bucket_bytes).alias("tables")
    )
    oversized_buckets = stage(tables_per_bucket.where(col("tables") > 1), "overfull")
    records = skew_join_with_size_check(records, oversized_buckets, ["bucket"])

    within_budget = records.where(col("tables").isNull()).select(
        "bucket", *_RECORD_COLUMNS
    )
    resolved = within_budget.groupBy("bucket").applyInArrow(
        _resolve_bucket, _format_schema(_RESOLVED_SCHEMA, spilled)
    )
    if not oversized_buckets.isEmpty():
        salt = pmod(xxhash64(lit(level), "record"), "tables").alias("piece")
        salted = records.where(col("tables").isNotNull()).select(
            "bucket", salt, *_RECORD_COLUMNS
        )
        pre_aggregated = salted.groupBy("bucket", "piece").applyInArrow(
            _merge_duplicates, _format_schema(_MERGED_SCHEMA, spilled)
        )
        resolved = resolved.unionByName(
            _partition(pre_aggregated, bucket_bytes, level + 1).drop("doc_id")
        )
    members = spilled.select("record", "doc_id", "merged_into")
    return members.join(
        resolved.withColumnRenamed("record", "merged_into"), "merged_into"
    ).drop("merged_into")


def _format_schema(template: str, records: DataFrame) -> str:
    return template.format(id=records.schema["doc_id"].dataType.simpleString())


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_duplicates(pa.table(batch)).to_batches()


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Map each record to its group's representative. Only representatives keep their content."""
    representatives, group_sizes = _probe_table(records)
    row_indices = np.arange(len(representatives))
    return pa.table(
        {
            "record": records["record"],
            "doc_id": records["doc_id"],
            "copies": group_sizes,
            "content": records["content"].take(
                pa.array(row_indices, mask=representatives != row_indices)
            ),
            "merged_into": records["record"].take(representatives),
        }
    )


def _resolve_bucket(bucket: pa.Table) -> pa.Table:
    """Compute the final duplicate groups for a bucket, which must contain every duplicate of its records."""
    representatives, group_sizes = _probe_table(bucket)
    return pa.table(
        {
            "record": bucket["record"],
            "keep_record": bucket["record"].take(representatives),
            "keep_id": bucket["doc_id"].take(representatives),
            "group_size": group_sizes,
            "text_sha256": [
                hashlib.sha256(content.as_buffer()).hexdigest()
                for content in bucket["content"]
            ],
        }
    )


def _probe_table(records: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's representative and the size of its duplicate group.

    Uses a linear-probing hash table with a load factor of at most 0.5. Rows are inserted in descending id
    order, so the row with the largest id claims the slot and becomes the representative.
    """
    contents = records["content"].to_pylist()
    slots: list[int | None] = [None] * (2 * len(contents))
    representatives = np.empty(len(contents), np.int64)
    for row in pc.sort_indices(
        records, [("doc_id", "descending"), ("record", "ascending")]
    ).to_pylist():
        slot = hash(contents[row]) % len(slots)
        while slots[slot] is not None and contents[slots[slot]] != contents[row]:
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = row
        representatives[row] = slots[slot]
    group_sizes = np.zeros(len(contents), np.int64)
    np.add.at(group_sizes, representatives, records["copies"].to_numpy())
    return representatives, group_sizes[representatives]
