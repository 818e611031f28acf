"""Range-partition rows into shards of roughly equal byte size, each covering a contiguous key range.

Keys are sampled with weights proportional to row size. The sample quantiles become the boundaries of many
small ranges, whose exact sizes are then computed. A range that is oversized, because it must contain a shard
boundary or is too large to sort in one task, is split again in the same way. Finally, whole ranges are
assigned to shards. Sampling is hash-based, so the result does not depend on the input partitioning.

The sort key consists of a group and a member. Ranges are split between groups unless a single group is oversized.
"""

import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, IntegerType, LongType

from quartermill.functions.columns import let, named_struct
from quartermill.llm.columns import array_constant, pack_row, deterministic_uniform
from quartermill.sources.scratch import stage

# Row keys always sort inside their group. A boundary may also sort before or after all of the group's members.
_BEFORE, _INSIDE, _AFTER = range(3)

_RANGES_PER_CUT = 16
_SAMPLES_PER_RANGE = 16
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RangePlan:
    """Column expressions that map a row to its ``range``, and a range to its shard and first slot, without a join."""

    key: Column
    range: Column
    shards: Column
    first_slots: Column

    @property
    def shard(self) -> Column:
        return get(self.shards, self.range)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    member_key: Column,
    tolerance: float = 0.01,
    range_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both numbered consecutively from 0 in key order.

    A shard's byte size deviates from the mean by at most ``tolerance`` times the mean or the largest row size,
    whichever is greater. Only groups larger than that bound can span shards. No shard is empty unless there are
    fewer groups than shards. Null keys sort first, a null or zero size counts as 1, and rows with equal keys
    are kept together as if they were one row. Existing ``shard`` and ``slot`` columns are replaced.
    """
    plan = plan_ranges(
        df, num_shards, size, group_key, member_key, tolerance, range_rows
    )
    packed = pack_row(df, ("shard", "slot"), key=plan.key, range=plan.range)
    offset_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    shard = get(plan.shards, "range")
    slot = get(plan.first_slots, "range") + offset_in_range
    return packed.withColumns({"shard": shard, "slot": slot}).select(
        "row.*", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str, file_rows: int = 250_000) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each file holds up to ``file_rows`` consecutive slots in order and is written by its own task, so no task
    has to sort a whole shard. Empty input produces no partition directories.
    """
    if file_rows < 1:
        raise ValueError("file_rows must be at least 1")
    row_counts = dict(sharded.groupBy("shard").count().collect())
    file_counts = (
        math.ceil(row_counts.get(shard, 0) / file_rows)
        for shard in range(max(row_counts, default=0) + 1)
    )
    *file_offsets, num_files = accumulate(file_counts, initial=0)
    file_id = get(
        array_constant(map(str, file_offsets), IntegerType()), "shard"
    ) + floor(col("slot") / file_rows)
    repartitioned = sharded.repartitionById(max(1, num_files), file_id.cast("int"))
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def plan_ranges(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    member_key: Column,
    tolerance: float = 0.01,
    range_rows: int = 1_000_000,
) -> RangePlan:
    """Compute the key ranges used by ``assign_shards``.

    The number of ranges scales with ``num_shards`` and with the row count divided by ``range_rows``.
    """
    if num_shards < 1 or range_rows < 1:
        raise ValueError("shards and range_rows must be at least 1")
    key = named_struct(group=group_key, side=lit(_INSIDE), member=member_key)
    keys = stage(
        df.select(key.alias("key"), greatest(size, lit(1)).cast("long").alias("size")),
        "keys",
    )
    key_type = keys.schema["key"].dataType

    boundaries: set[str] = set()
    while True:
        keys_with_range = keys.withColumn(
            "range", _find_range_index(col("key"), boundaries, key_type)
        )
        range_stats = _collect_range_stats(keys_with_range)
        oversized = _find_oversized_ranges(
            range_stats, num_shards, tolerance, range_rows
        )
        if not oversized:
            break
        new_boundaries = _find_split_boundaries(
            keys_with_range, oversized, len(boundaries) + 1
        ) | {stats.sure_cut for stats in oversized}
        if new_boundaries <= boundaries:
            raise ValueError(
                f"keys of type {key_type.simpleString()} cannot serve as boundaries"
            )
        boundaries |= new_boundaries

    shard_by_range, first_slot_by_range = _assign_ranges_to_shards(
        range_stats, num_shards, len(boundaries) + 1
    )
    return RangePlan(
        key,
        _find_range_index(key, boundaries, key_type),
        array_constant(map(str, shard_by_range), IntegerType()),
        array_constant(map(str, first_slot_by_range), LongType()),
    )


def _find_range_index(
    key: Column, boundaries: Collection[str], key_type: DataType
) -> Column:
    """Return the number of boundaries less than or equal to the key, using binary search."""
    sorted_boundaries = sort_array(array_constant(sorted(boundaries), key_type))
    steps = array_constant(
        (str(2**bit) for bit in reversed(range(len(boundaries).bit_length()))),
        IntegerType(),
    )

    def binary_search(search_key: Column) -> Column:
        def advance(low: Column, step: Column) -> Column:
            return when(
                get(sorted_boundaries, low + step - 1) <= search_key, low + step
            ).otherwise(low)

        return aggregate(steps, lit(0), advance)

    return let(key, binary_search)


def _encode_boundary(key: Column, inside_group: Column, side: int) -> Column:
    """Serialize a boundary as JSON: just below the key if ``inside_group``, otherwise on ``side`` of its group."""
    group_boundary = named_struct(group=key["group"], side=lit(side), member=lit(None))
    return to_json(
        when(inside_group, key).otherwise(group_boundary), _JSON_TIMESTAMP_OPTIONS
    )


def _collect_range_stats(keys_with_range: DataFrame) -> list[Row]:
    """Collect statistics for each non-empty range, in range order.

    ``sure_cut`` is a fallback boundary that splits the range regardless of the sample, or null if the range
    cannot be split.
    """
    min_key, max_key = F.min("key"), F.max("key")
    is_single_group = min_key["group"].eqNullSafe(max_key["group"])
    fallback_boundary = _encode_boundary(
        when(is_single_group, max_key).otherwise(min_key), is_single_group, _AFTER
    )
    range_stats = keys_with_range.groupBy("range").agg(
        count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
        is_single_group.alias("one_group"),
        when(min_key != max_key, fallback_boundary).alias("sure_cut"),
    )
    return sorted(range_stats.collect())


def _find_oversized_ranges(
    range_stats: Sequence[Row], num_shards: int, tolerance: float, range_rows: int
) -> dict[Row, int]:
    """Map each range that needs splitting to its target number of subranges."""
    total_bytes = sum(stats.bytes for stats in range_stats)
    max_row_bytes = max((stats.largest for stats in range_stats), default=0)
    oversized, byte_offset = {}, 0
    for stats in range_stats:
        num_shard_boundaries = (
            (byte_offset + stats.bytes) * num_shards - 1
        ) // total_bytes - byte_offset * num_shards // total_bytes
        max_range_bytes = max(
            tolerance * total_bytes / num_shards,
            max_row_bytes if stats.one_group else 0,
        )
        balance_splits = (
            _RANGES_PER_CUT * num_shard_boundaries
            if stats.bytes > max_range_bytes
            else 0
        )
        sort_splits = (
            math.ceil(2 * stats.rows / range_rows) if stats.rows > range_rows else 0
        )
        empty_shard_splits = (
            num_shards if len(range_stats) < num_shards and not stats.one_group else 0
        )
        if stats.sure_cut and (
            num_splits := max(balance_splits, sort_splits, empty_shard_splits)
        ):
            oversized[stats] = num_splits
        byte_offset += stats.bytes
    return oversized


def _find_split_boundaries(
    keys_with_range: DataFrame, oversized: Mapping[Row, int], num_ranges: int
) -> set[str]:
    """Return boundaries that split each oversized range into subranges of roughly equal byte size."""
    steps = ["null"] * num_ranges
    single_group_flags = ["null"] * num_ranges
    for stats, num_splits in oversized.items():
        steps[stats.range], single_group_flags[stats.range] = json.dumps(
            stats.bytes / num_splits
        ), json.dumps(stats.one_group)
    step = col("step")
    bytes_per_sample = step / _SAMPLES_PER_RANGE
    weight = greatest("size", bytes_per_sample)
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quantiles = (
        keys_with_range.withColumn(
            "step", get(array_constant(steps, DoubleType()), "range")
        )
        .where(
            deterministic_uniform("key", seed=num_ranges) * bytes_per_sample
            < col("size")
        )
        # Rows with equal keys are sampled together, so aggregate them to stop a hot key from inflating the sample.
        .groupBy("range", "step", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn("reached", F.sum(weight).over(cumulative_window))
        .where(floor(col("reached") / step) > floor((col("reached") - weight) / step))
        .select(
            _encode_boundary(
                col("key"),
                get(array_constant(single_group_flags, BooleanType()), "range"),
                _BEFORE,
            )
        )
    )
    return {boundary for (boundary,) in quantiles.collect()}


def _assign_ranges_to_shards(
    range_stats: Sequence[Row], num_shards: int, num_ranges: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its byte midpoint, without skipping any shard."""
    total_bytes = sum(stats.bytes for stats in range_stats)
    shard_by_range = [0] * num_ranges
    first_slot_by_range = [0] * num_ranges
    shard, slot, byte_offset = -1, 0, 0
    for i, stats in enumerate(range_stats):
        midpoint_shard = (
            (2 * byte_offset + stats.bytes) * num_shards // (2 * total_bytes)
        )
        if max(midpoint_shard, num_shards - (len(range_stats) - i)) > shard:
            shard, slot = shard + 1, 0
        shard_by_range[stats.range], first_slot_by_range[stats.range] = shard, slot
        slot = slot + stats.rows
        byte_offset = byte_offset + stats.bytes
    return list(accumulate(shard_by_range, max)), first_slot_by_range
