"""Encode conversations as ChatML token IDs and loss masks, and decode them back to text.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. The role and text are tokenized separately and the two
special tokens are inserted by ID, so no token spans a boundary and content cannot inject a turn. Special
token strings in content are also escaped, so the decoded text is unambiguous too.
"""

import base64
import re
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    floor,
    instr,
    length,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    url_encode,
)

from quartermill.functions.columns import named_struct
from quartermill.functions.files import MB
from quartermill.llm.columns import null_to_empty
from quartermill.operators.ordered import OrderedGroups

START, END = "<|im_start|>", "<|im_end|>"
_SPECIAL_TOKENS = ("<|endoftext|>", START, END)

# Standard pre-tokenization regex for byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The tokenizer cannot handle arbitrarily long runs. Chunks end at a pre-tokenization boundary where possible.
_CHUNK_PATTERN = re.compile(r".{1,16384}(?:\Z|(?<=\S)(?= ))|.{16384}", re.DOTALL)

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text", "copy"]
_TURN_OVERHEAD_BYTES = len(f"{START}\n{END}\n")
_BATCH_ROWS = 256


def load_encoding(
    ranks_file: str | Path, split_pattern: str = _SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding from a ``.tiktoken`` file, adding special tokens after the highest rank."""
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {
        token: rank
        for rank, token in enumerate(_SPECIAL_TOKENS, start=max(ranks.values()) + 1)
    }
    return tiktoken.Encoding(
        "chat",
        pat_str=split_pattern,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def escape_special_tokens(text: Column) -> Column:
    """Insert a backslash after every ``<`` that is followed by zero or more backslashes and a ``|``."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(
    turns_df: DataFrame,
    encoding: tiktoken.Encoding,
    trainable_roles: Collection[str] = ("assistant",),
    learn_end: bool = True,
    part_bytes: int = 4 * MB,
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``input_ids`` and a ``loss_mask``.

    The mask covers the text of turns from ``trainable_roles``, plus their end tokens if ``learn_end`` is set.
    A conversation smaller than ``part_bytes`` produces one row, flagged ``is_whole``. Longer ones are split
    at turn boundaries into rows with ascending ``part``, so no task has to hold the entire conversation.

    Null roles and text are treated as empty, and rows with a null ``conv_id`` form one conversation. Null
    turn numbers sort last, ties are broken by role and text, and duplicate rows are kept as separate turns.
    """
    df = turns_df.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        monotonically_increasing_id().alias("copy"),
    )
    turn_bytes = (
        octet_length("role").cast("long") + octet_length("text") + _TURN_OVERHEAD_BYTES
    )
    df = (
        OrderedGroups.of(df, ["conversation"], _TURN_SORT_COLUMNS)
        .with_running_sums(reached=turn_bytes)
        .rows()
    )

    def prepare_turn(turn: Column) -> Column:
        is_trainable = turn.role.isin(list(trainable_roles))
        return named_struct(
            role=url_encode(turn.role),
            text=escape_special_tokens(turn.text),
            is_learned=is_trainable,
        )

    parts_df = df.groupBy(
        "conversation", floor((col("reached") - turn_bytes) / part_bytes).alias("part")
    ).agg(
        (F.max("reached") < part_bytes).alias("is_whole"),
        transform(
            sort_array(collect_list(struct(*_TURN_SORT_COLUMNS))), prepare_turn
        ).alias("turns"),
    )
    parts_df = parts_df.select("conversation.conv_id", "part", "is_whole", "turns")
    schema = f"{parts_df.drop('turns').schema.toNullable().toDDL()}, input_ids array<int>, loss_mask array<boolean>"
    return parts_df.mapInArrow(
        partial(
            _encode_batches,
            turns_df.sparkSession.sparkContext.broadcast(encoding),
            learn_end,
        ),
        schema,
    )


def decode_conversations(
    encoded_df: DataFrame, encoding: tiktoken.Encoding
) -> DataFrame:
    """Decode the output of ``format_conversations`` using only the token IDs and loss mask.

    Return ``conv_id``, ``part`` and ``is_whole`` along with the ``formatted`` text, the parsed ``turns`` with
    their original role and text, and ``learned``: the unescaped text of each span included in the loss.
    """
    df = encoded_df.select("conv_id", "part", "is_whole", "input_ids", "loss_mask")
    keys_df = df.drop("input_ids", "loss_mask")
    decode = partial(
        _decode_batches, encoded_df.sparkSession.sparkContext.broadcast(encoding)
    )
    decoded_df = df.mapInArrow(
        decode,
        f"{keys_df.schema.toNullable().toDDL()}, formatted string, learned array<string>",
    )

    def parse_turn(turn: Column) -> Column:
        role_end = instr(turn, "\n")
        text = turn.substr(role_end + 1, length(turn) - role_end - len(f"{END}\n"))
        return named_struct(
            role=url_decode(substring_index(turn, "\n", 1)), text=unescape(text)
        )

    turns = transform(
        array_remove(split("formatted", re.escape(START)), ""), parse_turn
    )
    loss_spans = transform("learned", unescape)
    return decoded_df.select(
        *keys_df.columns, "formatted", turns.alias("turns"), loss_spans.alias("learned")
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _BATCH_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_ROWS)
    )


def _encode_batches(
    encoding_bc: Broadcast, learn_end: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoding = encoding_bc.value
    start, end, newline = (
        [encoding.encode_single_token(token)] for token in (START, END, "\n")
    )

    def encode(text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(encoding.encode_ordinary, _CHUNK_PATTERN.findall(text))
            )
        )

    def encode_turns(turns: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        segments, loss_flags = [], []
        for turn in turns:
            segments += (
                start + encode(turn["role"]) + newline,
                encode(turn["text"]),
                end,
                newline,
            )
            loss_flags += (
                False,
                turn["is_learned"],
                turn["is_learned"] and learn_end,
                False,
            )
        return np.fromiter(chain.from_iterable(segments), np.int32), _build_loss_mask(
            list(map(len, segments)), loss_flags
        )

    for batch in _slice_batches(batches):
        ids, masks = zip(*(encode_turns(turns.as_py()) for turns in batch["turns"]))
        batch = batch.drop_columns("turns").append_column(
            "input_ids", pa.array(ids, pa.list_(pa.int32()))
        )
        yield batch.append_column("loss_mask", pa.array(masks, pa.list_(pa.bool_())))


def _build_loss_mask(segment_lengths: list[int], loss_flags: list[bool]) -> np.ndarray:
    """Expand per-segment flags into a per-token mask using segment offsets and a difference array."""
    offsets = np.cumsum([0, *segment_lengths])
    starts = offsets[:-1][loss_flags]
    ends = offsets[1:][loss_flags]
    deltas = np.bincount(starts, minlength=offsets[-1] + 1) - np.bincount(
        ends, minlength=offsets[-1] + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def _decode_batches(
    encoding_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decode = encoding_bc.value.decode
    for batch in _slice_batches(batches):
        texts, loss_spans = [], []
        for sequence, mask in zip(batch["input_ids"], batch["loss_mask"]):
            ids = sequence.values.to_numpy().tolist()
            boundaries = np.flatnonzero(
                np.diff(
                    mask.values.to_numpy(zero_copy_only=False),
                    prepend=False,
                    append=False,
                )
            )
            texts.append(decode(ids))
            loss_spans.append(
                [decode(ids[start:end]) for start, end in boundaries.reshape(-1, 2)]
            )
        batch = batch.drop_columns(["input_ids", "loss_mask"]).append_column(
            "formatted", pa.array(texts, pa.string())
        )
        yield batch.append_column(
            "learned", pa.array(loss_spans, pa.list_(pa.string()))
        )
