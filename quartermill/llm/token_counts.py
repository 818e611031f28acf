"""Count unigram tokenizer tokens without materializing them.

Spark splits each text into pre-tokens. The distinct pre-tokens of each batch are inserted into a trie, and the
Viterbi forward pass (the best segmentation of a prefix) runs once per node, however many pre-tokens share it.
A pre-token's terminal node stores its token count, which is then looked up for every occurrence.
The trie is built and scored level by level on arrays. There is no shuffle, so frequent words cause no skew.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    when,
)
from sentencepiece import SentencePieceProcessor

# A pre-token is a word with its leading spaces. Runs over the length limits continue in the next pre-token.
_PRE_TOKEN = " {0,64}+[^ ]{1,256}| {1,64}"
_SPACE_MARK = "▁"

# A score packs the cost (in millionths of a nat) into its high bits and the token count into its low bits.
# A single minimum therefore selects the most probable segmentation and breaks ties by fewest tokens.
_LOG_PROB_SCALE = 1_000_000
_COUNT_BITS = 12
_INFINITE_COST = 2**61
_UNKNOWN_BYTE_PENALTY = 10.0

_ROOT, _DEAD = 0, -1


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces as an automaton. ``edges[i]`` encodes ``state * 256 + byte`` and leads to state ``i + 1``."""

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> "UnigramVocabulary":
        """Build a vocabulary from plain-text pieces. Unknown bytes fall back to low-probability single-byte tokens."""
        unknown_log_prob = (
            min(log_probabilities.values(), default=0.0) - _UNKNOWN_BYTE_PENALTY
        )
        pieces = {bytes([byte]): unknown_log_prob for byte in range(256)}
        pieces |= {
            piece.encode(): log_prob
            for piece, log_prob in log_probabilities.items()
            if piece
        }
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        scores = np.full(len(states) + 1, _INFINITE_COST)
        for piece, log_prob in pieces.items():
            scores[states[piece]] = (
                round(-log_prob * _LOG_PROB_SCALE) << _COUNT_BITS
            ) + 1
        return cls(
            np.array(
                [states[prefix[:-1]] * 256 + prefix[-1] for prefix in states if prefix]
            ),
            scores,
        )

    def step(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte."""
        active = np.flatnonzero(states != _DEAD)
        edge_keys = states[active] * 256 + next_bytes[active]
        positions = np.searchsorted(self.edges, edge_keys, side="right")
        next_states = np.full(len(states), _DEAD)
        next_states[active] = np.where(
            self.edges[positions - 1] == edge_keys, positions, _DEAD
        )
        return next_states


def read_pieces(model_file: str | Path) -> dict[str, float]:
    """Read the non-special pieces of a SentencePiece model and their log probabilities.

    Unigram models store log probabilities. BPE models store only merge ranks, so theirs are estimated with Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = [model.get_score(piece_id) for piece_id in ids]
    if all(score.is_integer() for score in scores):
        harmonic = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * harmonic) for rank in range(1, len(ids) + 1)]
    return {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): score
        for piece_id, score in zip(ids, scores)
    }


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each full text's best segmentation.

    As in SentencePiece, a space is prepended to the text; no normalization is applied. Null or empty text has
    zero tokens. Rows are processed independently, so null and duplicate ids pass through.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.edges, vocabulary.scores)
    )

    def count(pre_tokens: pa.Array) -> pa.Array:
        return _count_batch(pre_tokens, UnigramVocabulary(*broadcast_vocab.value))

    count_udf = arrow_udf(
        count, "n_pre_tokens long, n_tokens long, log_probability double"
    )
    return docs.select(
        "doc_id", count_udf(pre_tokenize("text")).alias("counts")
    ).select("doc_id", "counts.*")


def pre_tokenize(text: Column | str) -> Column:
    """Split text into pre-tokens. Tokens never cross a pre-token boundary."""
    prefixed = when(octet_length(text) > 0, concat(lit(" "), text)).otherwise("")
    return regexp_extract_all(prefixed, lit(_PRE_TOKEN), 0)


def _count_batch(
    pre_tokens: pa.ListArray, vocabulary: UnigramVocabulary
) -> pa.StructArray:
    encoded = pre_tokens.flatten().dictionary_encode()
    costs, counts = np.divmod(
        _terminal_scores(encoded.dictionary, vocabulary), 1 << _COUNT_BITS
    )
    lengths = pre_tokens.value_lengths().to_numpy().astype(np.int64)
    start_offsets = (np.cumsum(lengths) - lengths)[lengths > 0]

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(pre_tokens), np.int64)
        totals[lengths > 0] = np.add.reduceat(
            values[encoded.indices.to_numpy()], start_offsets
        )
        return totals

    columns = [lengths, sum_per_doc(counts), -sum_per_doc(costs) / _LOG_PROB_SCALE]
    return pa.StructArray.from_arrays(
        columns, ["n_pre_tokens", "n_tokens", "log_probability"]
    )


def _terminal_scores(pre_tokens: pa.Array, vocabulary: UnigramVocabulary) -> np.ndarray:
    """Return the score at each pre-token's terminal trie node. Pre-tokens must be distinct and non-empty."""
    terminal_scores = np.zeros(len(pre_tokens), np.int64)
    if not len(pre_tokens):
        return terminal_scores
    _, offsets, data = pre_tokens.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)
    data = np.frombuffer(data, np.uint8)

    # Sorting makes pre-tokens that share a trie node adjacent.
    indices = pc.sort_indices(pre_tokens).to_numpy().astype(np.int64)
    cursors = offsets[indices]
    ends = offsets[indices + 1]
    nodes = np.zeros(len(indices), np.int64)
    best_scores = np.zeros(1, np.int64)
    # One entry per depth where a piece may start, holding each node's automaton state and the score before the piece.
    candidates: list[tuple[np.ndarray, np.ndarray]] = []
    while len(indices):
        edges = nodes * 256 + data[cursors]
        is_new = np.diff(edges, prepend=-1) != 0
        parents, next_bytes = np.divmod(edges[is_new], 256)
        nodes = np.cumsum(is_new) - 1

        candidates.append((np.full(len(best_scores), _ROOT), best_scores))
        advanced = (
            (vocabulary.step(states[parents], next_bytes), scores)
            for states, scores in candidates
        )
        candidates = [
            (states, scores[parents])
            for states, scores in advanced
            if states.max() != _DEAD
        ]
        best_scores = reduce(
            np.minimum,
            (scores + vocabulary.scores[states] for states, scores in candidates),
        )

        has_next = cursors + 1 < ends
        terminal_scores[indices[~has_next]] = best_scores[nodes[~has_next]]
        indices = indices[has_next]
        cursors = cursors[has_next] + 1
        ends = ends[has_next]
        nodes = nodes[has_next]
    return terminal_scores
