"""Digests of formatted conversations for validating a training set against its source."""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quartermill.sources.scratch import stage

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def compute_conversation_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute one row of digests and counts per conversation from ``chat.decode_conversations`` output.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the text included in the loss. Lengths are in code points.
    """
    transcript = array_join(
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))),
        "",
    )
    loss_text = array_join("learned", "")
    # Per-part digests cannot be merged, so the parts of a long conversation keep their text for hashing later.
    turns, loss = (
        when(col("is_whole"), sha2(text, 256)).otherwise(text)
        for text in (transcript, loss_text)
    )
    parts_df = decoded_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        turns.alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        loss.alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "part",
        "is_whole",
    )
    parts_df = stage(parts_df, "digests")
    whole_df = parts_df.where("is_whole").drop("part", "is_whole")
    sorted_df = (
        parts_df.where(~col("is_whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return whole_df.unionByName(
        sorted_df.mapInArrow(
            partial(_digest_parts, to_arrow_schema(whole_df.schema)), whole_df.schema
        )
    )


def _digest_parts(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally, one part at a time, and sum its counts."""
    rows = (
        batch.slice(idx, 1).to_pylist()[0]
        for batch in batches
        for idx in range(len(batch))
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _DIGEST_COLUMNS
        }
        for part in parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        row = {
            "conv_id": conv_id,
            **counts,
            **{name: digest.hexdigest() for name, digest in digests.items()},
        }
        yield pa.RecordBatch.from_pylist([row], schema)
