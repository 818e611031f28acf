import math
import random

import pytest
from tokenizers.models import Unigram

from quartermill.llm import queries
from quartermill.llm.token_counts import UnigramVocabulary, count_tokens, read_pieces
from quartermill.llm.tokenizer_files import resolve_tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import documents, read_parquet_rows, with_conflicting_columns

PIECE_LOG_PROBS = {
    " ": -3.0,
    "a": -2.0,
    "b": -2.5,
    "ab": -4.5,
    " a": -6.0,
    "bab": -3.0,
    "abab": -4.0,
    "  ": -3.5,
    "é": -1.0,
}
UNKNOWN_LOG_PROB = -16.0


def enumerate_segmentations(text):
    """Yield the log probability and negated token count of every segmentation of `text`."""
    if not text:
        yield 0.0, 0
    for end in range(1, len(text) + 1):
        piece = text[:end]
        num_bytes = len(text[:end].encode())
        if piece in PIECE_LOG_PROBS or end == 1:
            log_prob, count = (
                (PIECE_LOG_PROBS[piece], 1)
                if piece in PIECE_LOG_PROBS
                else (UNKNOWN_LOG_PROB * num_bytes, num_bytes)
            )
            yield from (
                (log_prob + suffix_log_prob, neg_count - count)
                for suffix_log_prob, neg_count in enumerate_segmentations(text[end:])
            )


def test_token_counts_match_most_likely_segmentation(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabbb é😀\n", k=rng.randint(1, 11))) for _ in range(500)
    ]
    best_scores = [max(enumerate_segmentations(f" {text}")) for text in texts]
    counts_df = count_tokens(
        documents(spark, texts), UnigramVocabulary.of(PIECE_LOG_PROBS)
    ).drop("n_pre_tokens")
    assert_rows_equal(
        counts_df,
        [
            (doc_id, -neg_count, log_prob)
            for doc_id, (log_prob, neg_count) in enumerate(best_scores)
        ],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, " "),
        (3, " "),
        (4, "bab " * 200_000),
        (5, "é" * 500_000),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "counts", "n_tokens")
    vocabulary = UnigramVocabulary.of(PIECE_LOG_PROBS)
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 1, 2),
        (3, 1, 1),
        (3, 1, 1),
        (4, 200_001, 400_001),
        (5, 1_954, 500_001),
    ]
    assert_rows_equal(
        count_tokens(docs_df, vocabulary).drop("log_probability"), expected
    )
    assert_rows_equal(
        count_tokens(documents(spark, [None]), vocabulary), [(0, 0, 0, 0.0)]
    )
    assert count_tokens(docs_df.limit(0), vocabulary).collect() == []


def test_document_tokens_matches_reference_unigram_tokenizer(spark, data_dir):
    pieces = read_pieces(resolve_tokenizer_path("piece_bpe_32k.model"))
    assert sum(map(math.exp, pieces.values())) == pytest.approx(1)
    fallback_pieces = [
        ("<unk>", -99.0),
        *((f"<0x{byte:02X}>", -99.0) for byte in range(256)),
    ]
    tokenizer = Unigram(
        [*fallback_pieces, *pieces.items()], unk_id=0, byte_fallback=True
    )
    expected = [
        (doc["doc_id"], len(tokenizer.tokenize(f" {doc['text']}")))
        for doc in read_parquet_rows(data_dir, "documents")
    ]
    assert_rows_equal(
        queries.document_tokens(spark, data_dir).select("doc_id", "n_tokens"), expected
    )
